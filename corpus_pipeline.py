"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the last
return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.byte_pairs import MULTILINGUAL_RANKS, encoded
from millrace.llm.mixing import mixed_documents
from millrace.llm.near_duplicates import near_duplicates
from millrace.llm.personal_data import without_personal_data
from millrace.llm.quality import good_documents
from millrace.llm.storage import saved, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, table(spark, data_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if its row is repeated with the same text."""
    groups = saved(near_duplicates(docs), "groups")
    others = groups.where("id != component_id").select(F.col("id").alias("doc_id")).distinct()
    kept = docs.join(others.hint("merge"), "doc_id", "left_anti")
    repeated = groups.groupBy(F.col("id").alias("doc_id")).count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target weights of its source ask for."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that the mix holds."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    return encoded(docs, ranks).select(F.col("id").alias("doc_id"), "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
