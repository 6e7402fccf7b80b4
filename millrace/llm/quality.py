"""Quality rules: an isolation forest on rule statistics.

Fixed rules judge length and repetition. For the rest each document is described by
what simple rules look at: word length, symbols, capitals and punctuation. Random splits isolate a document
that is unlike the usual ones after few steps. The forest is grown on documents
labelled good, so a short path marks a document that good ones don't resemble;
the path length below which a document goes is chosen on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bytescan import BYTE_CODE, U64, Texts, mixed, running_hash, scans, span_hash, turns, window_hashes, word_spans
from millrace.llm.storage import saved, table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_upper", "n_letters", "n_marks"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARKS = np.isin(np.arange(256), list(b"!?,.;:()[]{}'\"/\\=+_@^~`-"))
UPPER = np.isin(np.arange(256), range(65, 91))
LETTERS = UPPER | np.isin(np.arange(256), range(97, 123)) | (np.arange(256) >= 0xC0)

TREES = 100
TREE_ROWS = 256
DEPTH = 8
MIN_WORDS = 50
BINS = 2000


def repeated(code: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row: whether its text has the code more than once, and whether it has it earlier."""
    key = mixed(code + text.astype(U64) * U64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    new = turns(key[order])
    group = np.cumsum(new) - 1
    often, later = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    often[order] = (np.bincount(group) > 1)[group] if len(key) else False
    later[order] = ~new
    return often, later


def counts_of(texts: Texts) -> np.ndarray:
    """One row a text, columns as in COUNTS and MORE_COUNTS."""
    n, data = len(texts), texts.data
    text_of_byte = np.repeat(np.arange(n), np.diff(texts.bounds))
    per_text = lambda marked: np.bincount(text_of_byte[marked], minlength=n)
    starts, ends, bounds = word_spans(texts)
    n_words = np.diff(bounds)
    text = np.repeat(np.arange(n), n_words)
    run = running_hash(data, BYTE_CODE)
    words = span_hash(run, starts, ends)

    leading = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    word_chars = np.bincount(text, weights=leading[ends] - leading[starts], minlength=n)

    windows = window_hashes(words, 3)
    inside = text[: len(windows)] == text[len(words) - len(windows) :]
    place = np.flatnonzero(inside)
    often, _ = repeated(windows[place], text[place])
    covered = np.zeros(len(words) + 2, dtype=bool)
    for k in range(3):
        covered[place[often] + k] = True

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate((texts.bounds[:-1], breaks + 1)))
    line_start = line_start[line_start < len(data)]
    # A line ends at its break or where its text ends.
    line_text = text_of_byte[line_start]
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, line_start)]
    line_end = np.minimum(next_break, texts.bounds[line_text + 1])
    # A break that is a text's last byte opens an empty line, which has no word.
    full = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    _, later = repeated(span_hash(run, line_start[full], line_end[full]), line_text[full])

    columns = [
        n_words, word_chars, per_text(SYMBOLS[data]), np.bincount(line_text[full][later], minlength=n),
        np.bincount(text[covered[: len(words)]], minlength=n),
        per_text(UPPER[data]), per_text(LETTERS[data]), per_text(MARKS[data]),
    ]
    return np.stack(columns, axis=1).astype(np.int64)


def statistics_of(counts: np.ndarray) -> np.ndarray:
    """Shares that don't depend on a document's length."""
    count = dict(zip(COUNTS + MORE_COUNTS, counts.astype(float).T))
    words, letters = np.maximum(count["n_words"], 1), np.maximum(count["n_letters"], 1)
    return np.stack(
        [count["word_chars"] / words, count["n_symbols"] / words, count["n_upper"] / letters, count["n_marks"] / words], axis=1
    )


@dataclass
class Forest:
    """Complete binary trees as arrays: node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    threshold: float = -1.0

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean steps until each row is isolated."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] >= split[node])
            total += path[node]
        return total / max(1, len(self.feature))


def usual_path(n: int) -> float:
    """Mean path length in a random tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7, trees: int = TREES) -> Forest:
    """Isolation trees on random parts of ``rows``, split anywhere between ``low`` and ``high``.

    The bounds span all documents, not only ``rows``. A split may so leave one side
    empty: what falls there later is unlike every row, and isolated at once.
    """
    rng = np.random.default_rng(seed)
    inner, nodes = 2**DEPTH - 1, 2 ** (DEPTH + 1) - 1
    feature, split, path = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, nodes))
    for t in range(trees if len(rows) else 0):
        stack = [(0, 0, rng.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False), low, high)]
        while stack:
            node, depth, part, low_, high_ = stack.pop()
            if depth == DEPTH or len(part) < 2:
                # A finished node hands its length down to all leaves below it.
                below = [node]
                for _ in range(depth, DEPTH):
                    below = [c for b in below for c in (2 * b + 1, 2 * b + 2)]
                path[t, below] = depth + usual_path(len(part))
                continue
            f = rng.integers(rows.shape[1])
            at = rng.uniform(low_[f], high_[f])
            feature[t, node], split[t, node] = f, at
            right = rows[part, f] >= at
            upto, since = high_.copy(), low_.copy()
            upto[f] = since[f] = at
            stack += [(2 * node + 1, depth + 1, part[~right], low_, upto), (2 * node + 2, depth + 1, part[right], since, high_)]
    return Forest(feature, split, path)


def fails_rules() -> Column:
    """Too few words, or over half of them in three-word windows that the document repeats."""
    return (F.col("_n_words") < MIN_WORDS) | (100 * F.col("_n_repeat_words") > 50 * F.col("_n_words"))


def rule_counts(documents: DataFrame, id_col: str, text_col: str, forest: Forest | None = None, keep: list[str] = []) -> DataFrame:
    """(_id, counts..., _path) of every row, before them the columns named in ``keep``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [counts_of(texts) for texts in scans(batch.column(1))]
            counts = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS + MORE_COUNTS)), dtype=np.int64)
            path = forest.path_lengths(statistics_of(counts)) if forest else np.zeros(len(counts))
            arrays = [*batch.columns[2:], batch.column(0), *map(pa.array, counts.T.copy()), pa.array(path)]
            yield pa.RecordBatch.from_arrays(arrays, names=[f"c{i}" for i in range(len(arrays))])

    kept = documents.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)])
    own = [F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text")]
    source = documents.select(*own, *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)])
    fields = [f"c{i} {kind}" for i, (_, kind) in enumerate(kept.dtypes)] + ["_id long"]
    fields += [f"_{c} long" for c in COUNTS + MORE_COUNTS] + ["_path double"]
    return source.mapInArrow(scan, ", ".join(fields))


def with_paths(counts: DataFrame, forest: Forest) -> DataFrame:
    """Set ``_path`` of counted rows."""
    names, columns = [f"_{c}" for c in COUNTS + MORE_COUNTS], counts.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch[c].to_numpy() for c in names], axis=1)
            path = pa.array(forest.path_lengths(statistics_of(rows)))
            yield pa.RecordBatch.from_arrays([path if c == "_path" else batch[c] for c in columns], names=columns)

    return counts.mapInArrow(score, counts.schema)


def fit(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality") -> Forest:
    """Grow a forest on counted rows with good labels and choose its threshold on all labelled ones.

    The forest grows on at most ``TREES * TREE_ROWS`` labelled documents, taken by a
    hash of their ids. The threshold makes the fewest errors, good documents
    turned away or bad ones let through, over all labelled documents that pass the
    fixed rules. Without labels of both kinds nothing is turned away. Null
    ids and null labels are not used.
    """
    known = labels.where(F.col(good_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("_id")).agg(
        (F.min(good_col) > 0).alias("good")
    )
    usable = saved(counts.where(~fails_rules()).join(known, "_id"), "labelled-counts")
    names = [f"_{c}" for c in COUNTS + MORE_COUNTS]
    # A hash draws about half as many rows again as are wanted, so each task sends only its share.
    draw, most = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)), TREES * TREE_ROWS
    drawn = usable.where(draw < F.lit(int(1.5 * most / max(1, usable.count()) * (1 << 30))))
    sample = drawn.orderBy(draw, "_id").limit(most).select(*names, "good").toPandas()
    if sample.good.nunique() < 2:
        return grow(np.zeros((0, 1)), np.zeros(1), np.zeros(1))
    rows, good = statistics_of(sample[names].to_numpy()), sample.good.to_numpy(dtype=bool)
    forest = grow(rows[good], rows.min(axis=0), rows.max(axis=0))
    top = float(forest.path.max())
    place = F.least(F.floor(F.col("_path") / top * BINS), F.lit(BINS - 1))
    found = with_paths(usable, forest).groupBy(place.alias("bin")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    ).toPandas().sort_values("bin")
    # What falls in the bins up to the chosen one goes.
    errors = found.good.cumsum() - found.bad.cumsum()
    if errors.min() < 0:
        forest.threshold = (found.bin[errors.idxmin()] + 1) * top / BINS
    return forest


def judged(counts: DataFrame, forest: Forest) -> DataFrame:
    """Add the verdict ``_kept``, and ``_failed`` for the fixed rules, to rows with their path lengths.

    Fixed rules reject a document of fewer than 50 words, or with over half of its
    words in three-word windows that it repeats; the forest rejects what is isolated
    sooner than its threshold. Null and empty texts have no words and are rejected.
    Every row is judged by itself, so repeated rows and ids get equal verdicts.
    """
    usual = F.col("_path") >= F.lit(float(forest.threshold))
    return counts.withColumn("_failed", fails_rules()).withColumn("_kept", ~F.col("_failed") & usual)


def good_documents(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns."""
    names = documents.columns
    forest = fit(rule_counts(documents, id_col, text_col), labels, id_col)
    passed = judged(rule_counts(documents, id_col, text_col, forest, keep=names), forest).where("_kept")
    return passed.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(names)])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is good enough to train on."""
    counts = saved(rule_counts(table(spark, data_dir, "documents"), "doc_id", "text"), "rule-counts")
    forest = fit(counts, table(spark, data_dir, "labels"))
    found = judged(with_paths(counts, forest), forest)
    return found.select(
        F.col("_id").alias("doc_id"), *[F.col(f"_{c}").alias(c) for c in COUNTS],
        F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"), F.col("_path").alias("path_length"),
    )
