"""Exact removal of repeated passages.

A passage is a string of ``length`` bytes (100). Comparing all of them would move
many times the input, as one begins at every byte. Neighbouring passages are
therefore handled in stretches, chosen by content: a passage belongs to its
``DIGIT``-byte string with the smallest hash, so equal passages belong to equal
strings wherever they stand.

1. Stretches with equal strings meet. Where a whole stretch equals an earlier one,
   all its passages are repeats; where no other stretch has the string, none is.
2. Only stretches that share the string but differ elsewhere, at the edges of
   repeats, are compared passage by passage, by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bytescan import POWERS, U64, Texts, mixed, running_hash, scans, span_hash, turns
from millrace.llm.storage import saved, table

DIGIT = 32
GROUP_ROWS = 20_000
MANY = 32
LOW = U64((1 << 32) - 1)

OPEN, REPEATED, SHARED, MARK = range(4)
STRETCH = "digit long, whole long, id long, at long, n int, state int"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """(text, start, passages, digit, whole) of every stretch of passages that share their chosen string."""
    n = len(texts.data)
    if n < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, U64, U64))
    run = running_hash(texts.data)
    _, down = POWERS.upto(n + 1)
    strings = mixed((run[DIGIT:] - run[:-DIGIT]) * down[: n - DIGIT + 1])
    # The place in the low bits makes the first of equal strings win.
    chosen = sliding_min((strings & ~LOW) | np.arange(len(strings), dtype=U64), length - DIGIT + 1)
    chosen = (chosen & LOW).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))[: len(chosen)]
    within = np.arange(len(chosen)) + length <= texts.bounds[text + 1]
    change = (chosen[1:] != chosen[:-1]) | (within[1:] != within[:-1]) | (text[1:] != text[:-1])
    edge = np.concatenate(([0], np.flatnonzero(change) + 1, [len(chosen)]))
    start, end = edge[:-1], edge[1:]
    start, end = start[within[start]], end[within[start]]
    return (
        text[start] + texts.first,
        start - texts.bounds[text[start]],
        end - start,
        strings[chosen[start]],
        span_hash(run, start, end - 1 + length),
    )


def joined_runs(ids: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge passages that follow one another in a document."""
    order = np.lexsort((at, ids))
    ids, at, n = ids[order], at[order], n[order]
    gap = at.copy()
    gap[1:] -= np.cumsum(n)[:-1]  # the same all through a run
    first = np.flatnonzero(turns(ids, gap))
    return ids[first], at[first], np.add.reduceat(n, first) if len(first) else n


def batch_of(digit, whole, ids, at, n, state) -> pa.RecordBatch:
    columns = [
        pa.array(digit.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids.astype(np.int64)),
        pa.array(at.astype(np.int64)), pa.array(n.astype(np.int32)), pa.array(state.astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["digit", "whole", "id", "at", "n", "state"])


def first_digit(documents: DataFrame, length: int) -> DataFrame:
    """Stretches of every text. What a batch can settle by itself is settled before anything is shuffled."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [stretches(texts, length) for texts in scans(batch.column(1))]
            if not parts:
                continue
            row, at, n, digit, whole = (np.concatenate(c) for c in zip(*parts))
            ids = batch.column(0).to_numpy()[row]
            order = np.lexsort((at, ids, whole, digit))
            ids, at, n, digit, whole = (x[order] for x in (ids, at, n, digit, whole))
            new_digit = turns(digit)
            new_whole = turns(digit, whole)
            first = np.flatnonzero(new_whole)
            origin = first[np.cumsum(new_whole) - 1]
            again = (ids != ids[origin]) | (at != at[origin])
            yield settled(*joined_runs(ids[again], at[again], n[again]))
            # A string with many surroundings goes straight on to full depth, and leaves a mark for the other batches.
            group = np.cumsum(new_digit)[first] - 1
            many = np.bincount(group)[group] > MANY if len(first) else new_digit
            yield batch_of(*(x[first] for x in (digit, whole, ids, at, n)), np.where(many, SHARED, OPEN))
            marked = first[many & new_digit[first]]
            zero = np.zeros(len(marked), dtype=np.int64)
            yield batch_of(digit[marked], zero.view(U64), zero, zero, zero, zero + MARK)

    return documents.select("id", "text").mapInArrow(scan, STRETCH)


def settled(ids: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    none = np.zeros(len(ids), dtype=U64)
    return batch_of(none, none, ids, at, n, np.full(len(ids), REPEATED))


def compared(found: DataFrame) -> DataFrame:
    """Settle the first digit over all documents: REPEATED or SHARED stretches remain."""
    waits = F.col("state").isin(OPEN, MARK)
    placed = found.repartition(F.when(waits, F.xxhash64("digit")).otherwise(F.xxhash64("id", "at")))
    ordered = placed.sortWithinPartitions(F.when(waits, 0).otherwise(1), "digit", "whole", "id", "at")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last first-of-its-kind stretch waits until the next one shows whether it has company.
        held = None
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(6)]
            done = (columns[5] == REPEATED) | (columns[5] == SHARED)
            if done.any():
                yield batch.filter(pa.array(done))
            columns = [c[~done] for c in columns]
            if held is not None:
                columns = [np.concatenate((h, c)) for h, c in zip(held[:6], columns)]
            digit, whole, ids, at, n, state = columns
            if not len(ids):
                continue
            new = turns(digit, whole, state)
            first = np.flatnonzero(new)
            origin = first[np.cumsum(new) - 1]
            again = ((ids != ids[origin]) | (at != at[origin])) & (state == OPEN)
            yield settled(ids[again], at[again], n[again])
            same = digit[first][1:] == digit[first][:-1]
            company = np.concatenate(([held[6] if held is not None else False], same)) | np.concatenate((same, [False]))
            keep = company & (state[first] == OPEN)
            keep[-1] = False
            chosen = first[keep]
            yield batch_of(*(x[chosen] for x in (digit, whole, ids, at, n)), np.full(len(chosen), SHARED))
            last = first[-1:]
            held = [x[last] for x in (digit, whole, ids, at, n, state)] + [bool(company[-1])]
        if held is not None and held[6] and held[5][0] == OPEN:
            yield batch_of(*held[:5], np.array([SHARED]))

    return ordered.mapInArrow(settle, STRETCH)


def full_depth(documents: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """(id, at, n): repeated passages among stretches that share their first digit only in part."""
    counts = shared.groupBy("digit").agg(F.count(F.lit(1)).alias("size"))
    sized = shared.join(counts, "digit").groupBy("id").agg(
        F.collect_list(F.struct("digit", "at", "n", (F.col("size") > GROUP_ROWS).alias("hot"))).alias("parts")
    )
    raw = F.col("text").cast("binary")
    cut = lambda p: F.struct(
        p["digit"].alias("digit"), p["at"].alias("at"), p["n"].alias("n"), p["hot"].alias("hot"),
        F.substring(raw, (p["at"] + 1).cast("int"), p["n"] + (length - 1)).alias("bytes"),
    )
    pieces = saved(
        documents.join(sized, "id").select("id", F.explode(F.transform("parts", cut)).alias("p")).select("id", "p.*"),
        "passages",
    )
    groups = max(1, -(-shared.count() // GROUP_ROWS))

    def sort(rows: pa.Table) -> pa.Table:
        column = rows["bytes"].combine_chunks()
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        run = running_hash(data)
        n = rows["n"].to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(n)), n)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start = (offsets[:-1] - offsets[0])[row] + step
        ids, at = rows["id"].to_numpy()[row], rows["at"].to_numpy()[row] + step
        code = span_hash(run, start, start + length)
        order = np.lexsort((at, ids, code))
        code, ids, at = code[order], ids[order], at[order]
        new = turns(code)
        origin = np.flatnonzero(new)[np.cumsum(new) - 1]
        again = (ids != ids[origin]) | (at != at[origin])
        ids, at, n = joined_runs(ids[again], at[again], np.ones(int(again.sum()), dtype=np.int64))
        return pa.table({"id": ids, "at": at, "n": pa.array(n, pa.int32())})

    usual = (
        pieces.where("NOT hot").withColumn("bucket", F.pmod(F.xxhash64("digit"), F.lit(groups)))
        .select("bucket", "id", "at", "n", "bytes").groupBy("bucket").applyInArrow(sort, "id long, at long, n int")
    )
    # Strings with very many surroundings: one row a passage, reduced to its first place before the shuffle.
    passages = pieces.where("hot").select("id", "at", "bytes", F.posexplode(F.sequence(F.lit(1), "n")).alias("k", "from")).select(
        "id", (F.col("at") + F.col("k")).alias("at"), F.substring(F.col("bytes"), F.col("from"), F.lit(length)).alias("passage")
    ).select("id", "at", F.xxhash64("passage").alias("a"), F.hash("passage").alias("b"))
    origins = passages.groupBy("a", "b").agg(F.min(F.struct("id", "at")).alias("origin"), F.count(F.lit(1)).alias("size"))
    crowded = passages.join(origins.where("size > 1"), ["a", "b"]).where(F.struct("id", "at") != F.col("origin"))
    return usual.unionByName(crowded.select("id", "at", F.lit(1).alias("n")))


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """(id, at, n) over (id, text): ``n`` passages from byte ``at`` on that also start earlier."""
    found = saved(compared(first_digit(documents, length)), "stretches")
    shared = found.where(F.col("state") == SHARED)
    return found.where(F.col("state") == REPEATED).select("id", "at", "n").unionByName(full_depth(documents, shared, length))


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): every text without the bytes of repeated passages.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller id, or further ahead in the same one.
    ``kept`` holds the remaining bytes. Null texts count as empty, shorter texts
    stay whole, and so do texts with a null id, which are not searched. Equal rows
    that repeat an id stay as one document would; if the texts of one id differ, what
    is found in one is cut from all. An empty table gives an empty result. Other
    columns are not read.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    searched = rows.where(F.col("id").isNotNull() & (F.octet_length("text") >= length))
    spans = repeated_spans(searched, length).groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                if not found.is_valid:
                    removed.append(0)
                    runs.append(0)
                    kept.append(data.tobytes())
                    continue
                at = found.values.field("at").to_numpy()
                end = np.minimum(at + found.values.field("n").to_numpy() + length - 1, len(data))
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(depth, np.minimum(at, len(data)), 1)
                np.add.at(depth, end, -1)
                gone = np.cumsum(depth)[:-1] > 0
                removed.append(int(gone.sum()))
                runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r + len(k) for r, k in zip(removed, kept)], pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return rows.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to passages of 100 bytes that stand earlier, and a digest of the rest."""
    rest = without_repeats(table(spark, data_dir, "documents"))
    return rest.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
