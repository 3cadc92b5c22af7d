"""Clean a document corpus for training: each stage reads what the one before it kept.

``run`` applies the stages to the ``documents`` table of a folder. Every stage but the last returns
documents with the columns they came with; the last returns their places in training sequences.
Results of stages are stored in the shared work folder, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import host_quality, jaccard_join, packing, private_data, repeated_passages
from postlens.llm.jobs import LOWER_CASE, SEQUENCE_TOKENS
from postlens.llm.storage import stored


def _row_key(docs: DataFrame) -> F.Column:
    """A key made of all columns: ids may be missing or repeated, and only whole copies share a key."""
    return F.xxhash64(*docs.columns, *(F.col(x).isNull() for x in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or come from a host that mostly does."""
    return host_quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, or one without if none has any."""
    keys = docs.select(_row_key(docs).alias("row_key"), F.col("doc_id").cast("long").alias("id"))
    groups = jaccard_join.near_duplicate_groups(docs.select(_row_key(docs).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    order = F.struct(F.col("id").isNull().alias("without_id"), "id", "row_key")
    first = keys.join(groups, "row_key").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key")
    # Whole copies of a kept row have its key too.
    rows = docs.select(_row_key(docs).alias("row_key"), F.struct(*docs.columns).alias("row"))
    return rows.join(first.hint("shuffle_hash"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that stand elsewhere in the corpus too."""
    return repeated_passages.remove_repeated_passages(docs).select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind."""
    return private_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], LOWER_CASE), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("private_data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
