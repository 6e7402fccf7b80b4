"""How far the sources of a language differ in their terms.

Each source has a share for every term of its language, with a count of 2 added to
all. Two sources differ by the sum of ``(p - q)^2 / (p + q)`` over all terms. Most
terms stand in few sources, so the sum starts from what two sources would have
without any occurrence, and is corrected where there are some.

For terms that both sources have, the corrections come from a frequent-pattern
tree. Every term is a row of its sources, in order, with their shares. Equal rows
are inserted once, with their number, and rows with an equal start share a path, so
a pair of sources is corrected once for each node and each node above it. Rows
reach a task sorted, and only what one batch of them shares is held at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.storage import saved, table

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Letters of ASCII in lower case and all bytes above it; anything else parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
HELD_TERMS = 400_000


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) over (lang, source, text), added up only within parts of a task."""

    def flush(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, within) in held.items():
            terms = list(found)
            for i in range(0, len(terms), 50_000):
                some = terms[i : i + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(some), pa.string()),
                        pa.array([source] * len(some), pa.string()),
                        pa.array(some, pa.binary()).cast(pa.string()),
                        pa.array([found[t] for t in some], pa.int64()),
                        pa.array([within[t] for t in some], pa.int64()),
                    ],
                    names=["lang", "source", "term", "n", "documents"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                found, within = held.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(TERM_BYTES).split()
                size -= len(found)
                found.update(terms)
                within.update(set(terms))
                size += len(found)
                if size > HELD_TERMS:
                    yield from flush(held)
                    held, size = {}, 0
        yield from flush(held)

    return documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term string, n long, documents long"
    )


def share(n: str, total: str) -> Column:
    """A term's share in billionths, rounded down, plus 1; null where a language keeps no term."""
    return F.expr(f"1 + (1000000000BD * ({n} + 2)) div nullif({total}, 0)")


def gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def shared_path_corrections(number: np.ndarray, p: np.ndarray, unseen: np.ndarray, length: np.ndarray, times: np.ndarray):
    """Yield (first source, second source, correction) over the tree of sorted rows.

    Row ``r`` has ``length[r]`` places in the flat arrays and stands for ``times[r]`` terms.
    """
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(number)) - start[row]
    above = np.where((row > 0) & (depth < length[row - 1]), start[row - 1] + depth, -1)
    same = (above >= 0) & (number == number[above]) & (p == p[above])
    # How much of its path a row shares with the row before it.
    shared = np.minimum.reduceat(np.where(same, length[row], depth), start)
    weight = np.zeros(len(number), dtype=np.int64)
    for d in range(length.max()):
        begins = np.flatnonzero(shared <= d)
        terms = np.add.reduceat(times, begins)
        node = length[begins] > d
        weight[start[begins[node]] + d] = terms[node]
    nodes = np.flatnonzero(weight)
    for up in range(1, length.max()):
        node = nodes[depth[nodes] >= up]
        other = node - up

        def apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return (x - y) ** 2 // (x + y)

        value = apart(p[other], p[node]) - apart(p[other], unseen[node]) - apart(unseen[other], p[node]) + apart(unseen[other], unseen[node])
        pairs, place = np.unique(np.stack([number[other], number[node]]), axis=1, return_inverse=True)
        sums = np.zeros(pairs.shape[1], dtype=np.int64)
        np.add.at(sums, place.reshape(-1), value * weight[node])
        yield pairs[0], pairs[1], sums


def both_seen(entries: DataFrame) -> DataFrame:
    """(a, b, value), a before b: corrections for terms that both sources have."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            flat = [column.to_numpy(zero_copy_only=False) for column in rows.flatten().flatten()]
            length = rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(length):
                for part in shared_path_corrections(*flat, length, batch.column(1).to_numpy()):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in part], names=["a", "b", "value"])

    rows = entries.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "p", "unseen"))).alias("row"))
    distinct = saved(rows.where(F.size("row") > 1).groupBy("row").agg(F.count(F.lit(1)).alias("times")), "term-rows")
    return distinct.repartitionByRange("row").sortWithinPartitions("row").mapInArrow(walk, "a long, b long, value long")


def source_divergence(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_documents: int = LEAST_DOCUMENTS,
    top: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): how sources differ from each other and which terms mark them.

    Part ``pair`` compares a source with each other source of its language; part
    ``term`` has the ``top`` terms that it uses more than the language as a whole.
    Terms are runs of letters and of characters beyond ASCII; a language keeps those
    in at least ``least_documents`` of its documents. Sources without any of them
    take part, too; in a language that keeps none all values are 0. Nulls in the
    three columns are read as empty. Repeated rows count each; ties are ranked by
    item. An empty table, or a language with one source and no marked term, gives no
    row. Other columns are not read.
    """
    rows = documents.select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text")))
    )
    by_term = term_counts(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )
    kept = saved(
        by_term.groupBy("lang", "term").agg(
            F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources")
        ).where(F.col("documents") >= least_documents),
        "kept-terms",
    )
    counts = kept.select("lang", "term", "lang_n", F.inline("sources"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    numbered = rows.select("lang", "source").distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("lang", "source")).cast("long")
    )
    zero = F.lit(0).cast("long")
    groups = saved(
        numbered.join(sizes, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", "number", *(F.coalesce(c, zero).alias(c) for c in ("terms", "total", "lang_total")))
        .selectExpr("*", "total + 2 * terms AS parts", "lang_total + 2 * terms AS lang_parts")
        .withColumn("unseen", share("0", "parts")),
        "term-sources",
    )
    entries = saved(
        counts.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "number", "unseen", share("n", "parts").alias("p"), share("lang_n", "lang_parts").alias("q")
        ),
        "term-shares",
    )
    others = groups.select("lang", F.col("number").alias("b"), F.col("unseen").alias("unseen_b"))
    unlike = F.col("a") != F.col("b")
    unseen = groups.withColumnRenamed("number", "a").join(others, "lang").where(unlike)
    neither = unseen.select("a", "b", F.coalesce(F.col("terms") * gap("unseen", "unseen_b"), zero).alias("value"))
    shares = entries.groupBy("lang", F.col("number").alias("a"), "p", "unseen").agg(F.count(F.lit(1)).alias("times"))
    one = (
        shares.join(others, "lang")
        .where(unlike)
        .select("a", "b", (F.col("times") * (gap("p", "unseen_b") - gap("unseen", "unseen_b"))).alias("value"))
        .groupBy("a", "b")
        .agg(F.sum("value").alias("value"))
    )
    corrections = one.unionByName(both_seen(entries))
    mirrored = corrections.select(F.col("b").alias("a"), F.col("a").alias("b"), "value")
    sums = neither.unionByName(corrections).unionByName(mirrored).groupBy("a", "b").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "source", "number")
    pairs = sums.join(names.withColumnRenamed("number", "a"), "a").join(
        names.select(F.col("number").alias("b"), F.col("source").alias("item")), "b"
    ).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    marked = entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value"))
    order = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(marked.withColumn("rank", order).where(F.col("rank") <= top))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their terms."""
    return source_divergence(table(spark, data_dir, "documents"))
