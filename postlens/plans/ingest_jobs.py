"""Ingest jobs: raw posts to the company-partitioned archive, and the single ingest steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import ingest as ops
from postlens.plans.inputs import archive, raw_posts
from postlens.sources.archive import read_archive, write_archive
from postlens.session import fresh_path

# Parameters of the sample searches run against these tables.
SEARCH_KEYWORD = "huelga"
SEARCH_BEFORE = "2024-07-01"
CHOSEN_COMPANIES = ("lumetra", "tecnova")
# Archive snapshot boundary used to split history from a newer batch.
SNAPSHOT_BOUNDARY = "2024-07-01"


def ingest_raw_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land raw posts in the archive table; quarantine rows with a bad creation time."""
    raw = raw_posts(spark, root)
    out = out or fresh_path(spark, "archive")
    write_archive(ops.ingest_posts(raw), f"{out}/posts")
    ops.ingest_quarantine(raw).write.mode("append").parquet(f"{out}/quarantine")
    return read_archive(spark, f"{out}/posts")


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    """Raw posts projected onto the flat archive columns, nothing dropped or cleaned."""
    return ops.flatten_posts(raw_posts(spark, root))


def filter_languages(spark: SparkSession, root: str) -> DataFrame:
    """Raw posts outside the blocked languages."""
    return ops.filter_languages(raw_posts(spark, root))


def filter_handles(spark: SparkSession, root: str) -> DataFrame:
    """Raw posts not written by accounts impersonating or promoting the blocked firm."""
    return ops.filter_handles(raw_posts(spark, root))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw and archive-cleaned text of every raw post, to audit the cleaning."""
    return ops.clean_texts(raw_posts(spark, root))


def parse_created_at(spark: SparkSession, root: str) -> DataFrame:
    """Parsed creation time and a validity flag for every raw post."""
    return ops.parse_created_times(raw_posts(spark, root))


def keyword_search(spark: SparkSession, root: str) -> DataFrame:
    """Archived posts mentioning the sample keyword before the sample day."""
    return ops.keyword_search(archive(spark, root), SEARCH_KEYWORD, SEARCH_BEFORE)


def union_companies(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows of the chosen companies, processed together."""
    return ops.union_companies(archive(spark, root), CHOSEN_COMPANIES)


def archive_append(spark: SparkSession, root: str) -> DataFrame:
    """Build the archive from earlier fetches, then append the newer batch to it."""
    raw = raw_posts(spark, root)
    boundary = F.to_timestamp(F.lit(SNAPSHOT_BOUNDARY))
    path = f"{fresh_path(spark, 'archive-append')}/posts"
    write_archive(ops.ingest_posts(raw.filter(F.col("fetched_at") < boundary)), path)
    batch = ops.ingest_posts(raw.filter(~(F.col("fetched_at") < boundary)))
    write_archive(batch, path, mode="append")
    return read_archive(spark, path)


def latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest posts of each company."""
    from postlens.plans.inputs import posts

    return ops.latest_posts(posts(spark, root), 20)
