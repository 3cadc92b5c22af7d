"""Shared inputs of the jobs, derived from the landed tables with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.dedup import dedup_posts_by_id
from postlens.operators.ingest import ingest_posts
from postlens.operators.warehouse import warehouse_tuits
from postlens.schemas import ARCHIVE
from postlens.session import configure, cut_lineage
from postlens.sources.archive import read_archive
from postlens.sources.tables import read_table


def raw_posts(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw posts, spread over all task slots when the table scans as few splits."""
    return read_table(spark, root, "raw_posts")


# Session setting naming a maintained archive table (as written by ingest_raw_posts).
ARCHIVE_SETTING = "postlens.archive.path"


def archive(spark: SparkSession, root: str) -> DataFrame:
    """The flat post archive: the table named by ``postlens.archive.path`` when set, else the
    ingest applied to the landed raw posts."""
    path = spark.conf.get(ARCHIVE_SETTING, None)
    if path:
        configure(spark)
        return read_archive(spark, path)
    return ingest_posts(raw_posts(spark, root))


# Session setting naming a maintained post table (as written by the post-table merge).
POSTS_SETTING = "postlens.posts.path"


def posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per (company, id): the latest state of each archived post.

    Read from the table named by ``postlens.posts.path`` when set, else deduplicated from the
    archive."""
    path = spark.conf.get(POSTS_SETTING, None)
    if path:
        configure(spark)
        return spark.read.schema(ARCHIVE).option("basePath", path).parquet(path).select(*ARCHIVE.fieldNames())
    return dedup_posts_by_id(archive(spark, root))


def shared(df: DataFrame) -> DataFrame:
    """Materialise an input a job reads more than once (a reliable checkpoint), so its scan,
    cleaning and shuffles run once instead of once per use."""
    return cut_lineage(df)


# Session setting naming a loaded warehouse folder (as written by the warehouse load).
WAREHOUSE_SETTING = "postlens.warehouse.path"


def tuits(spark: SparkSession, root: str, companies=None) -> DataFrame:
    """The warehouse post table for every company (or the listed ones): the loaded ``tuits``
    table under ``postlens.warehouse.path`` when set, else built from the landed tables."""
    path = spark.conf.get(WAREHOUSE_SETTING, None)
    if path:
        configure(spark)
        loaded = spark.read.parquet(f"{path.rstrip('/')}/tuits")
        if companies is not None:
            loaded = loaded.filter(loaded["company"].isin(sorted(set(companies))))
        return loaded
    return tuits_from(spark, root, archive(spark, root), companies)


def tuits_from(spark: SparkSession, root: str, archive_rows: DataFrame, companies=None) -> DataFrame:
    """The warehouse post table built from the given archive rows."""
    return warehouse_tuits(
        archive_rows,
        read_table(spark, root, "post_locations"),
        read_table(spark, root, "post_topics"),
        read_table(spark, root, "model_scores"),
        companies,
    )
