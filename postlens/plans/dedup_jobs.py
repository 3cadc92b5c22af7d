"""Deduplicated post table: build it, and merge newer batches into it by partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.dedup import dedup_posts_by_id as dedup, merge_posts
from postlens.operators.ingest import ingest_posts
from postlens.plans.ingest_jobs import SNAPSHOT_BOUNDARY
from postlens.plans.inputs import archive, raw_posts
from postlens.schemas import ARCHIVE, ARCHIVE_COLUMNS
from postlens.session import cut_lineage, fresh_path

# Posts are partitioned by company and id range. Ids grow with creation time, and one crawl
# fetches posts created close together, so a batch of fetches touches few ranges and a merge
# rewrites only those. 2^53 id units is about a month of posts for time-ordered 64-bit ids.
ID_RANGE_SHIFT = 53


def dedup_posts_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of every archived post, one row per company and id."""
    return dedup(archive(spark, root))


def _id_range() -> F.Column:
    """The id range a post belongs to (a function of the key, so a post never moves)."""
    return F.shiftright(F.col("id"), ID_RANGE_SHIFT).cast("int")


def _write_partitions(df: DataFrame, path: str) -> None:
    """Replace the (company, id range) partitions present in ``df``; large ones are split over tasks."""
    df.hint("rebalance", "company", "id_range").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("company", "id_range").parquet(path)


def write_post_table(posts: DataFrame, path: str) -> None:
    """Write a deduplicated post table, partitioned by company and id range."""
    _write_partitions(posts.withColumn("id_range", _id_range()), path)


def read_post_table(spark: SparkSession, path: str) -> DataFrame:
    """The post table with its id-range partition column."""
    schema = T.StructType(ARCHIVE.fields + [T.StructField("id_range", T.IntegerType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def upsert_posts(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge archive rows into the post table at ``path``, in place.

    Only the (company, id range) partitions the batch touches are read, merged and replaced
    (dynamic partition overwrite); the merged rows are checkpointed first, so the overwrite
    never reads the files it replaces. A re-run of the same batch rewrites identical rows.
    """
    incoming = batch.filter(F.col("id").isNotNull()).withColumn("id_range", _id_range())
    touched = incoming.select("company", "id_range").distinct()
    current = read_post_table(spark, path).join(touched, ["company", "id_range"], "left_semi")
    merged = merge_posts(current.select(*ARCHIVE_COLUMNS), incoming.select(*ARCHIVE_COLUMNS))
    merged = cut_lineage(merged.withColumn("id_range", _id_range()))
    _write_partitions(merged, path)


def upsert_posts_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Build the post table from earlier fetches, then merge in the newer batch."""
    raw = raw_posts(spark, root)
    boundary = F.to_timestamp(F.lit(SNAPSHOT_BOUNDARY))
    path = fresh_path(spark, "posts")
    write_post_table(dedup(ingest_posts(raw.filter(F.col("fetched_at") < boundary))), path)
    upsert_posts(spark, path, ingest_posts(raw.filter(~(F.col("fetched_at") < boundary))))
    return read_post_table(spark, path).select(*ARCHIVE_COLUMNS)
