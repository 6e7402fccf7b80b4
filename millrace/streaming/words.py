"""Running word counts over corpus lines arriving as files of ``text_lines`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import words
from millrace.session import fresh_dir
from millrace.sources import stream_table, table_path
from millrace.streaming.sinks import read_latest, run_to_completion, upsert_log


def running_counts(lines: DataFrame) -> DataFrame:
    return (
        lines.select(words(F.col("line")).alias("ws"))
        .select(F.explode("ws").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def start_word_count(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None):
    """Update mode: each batch logs the words whose totals changed."""
    counts = running_counts(stream_table(spark, source, "text_lines", max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_log(f"{work}/counts", ["word"]))
    return run_to_completion(writer, f"{work}/checkpoint")


def current_counts(spark: SparkSession, work: str) -> DataFrame:
    return read_latest(spark, f"{work}/counts", ["word"]).select("word", "n")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-words")
    start_word_count(spark, table_path(data_dir, "text_lines"), work)
    return current_counts(spark, work)
