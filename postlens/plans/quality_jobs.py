"""Data-quality jobs over the landed posts and legacy archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import quality as ops
from postlens.schemas import EXPORT_COLUMNS
from postlens.plans.inputs import archive, raw_posts
from postlens.session import fresh_path
from postlens.sources import csv as csv_io
from postlens.sources.tables import read_table


def null_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that arrived without a post id."""
    return ops.null_id_audit(raw_posts(spark, root))


def quarantine_invalid_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write rule violations to a quarantine table and return them."""
    out = out or fresh_path(spark, "quarantine")
    ops.quarantine_invalid_posts(raw_posts(spark, root)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, empty values and distinct values of every raw column."""
    return ops.data_quality_profile(raw_posts(spark, root))


def duplicate_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Posts the crawler fetched more than once, and how their likes grew."""
    return ops.duplicate_fetch_report(raw_posts(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How long after creation posts were first collected, per company."""
    return ops.late_arrivals(archive(spark, root))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without archived posts that a backfill should revisit."""
    return ops.coverage_gaps(archive(spark, root))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Language distribution of landed posts per company."""
    return ops.language_mix(raw_posts(spark, root))


def filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each ingest stage per company, down to scored posts."""
    return ops.filter_funnel(raw_posts(spark, root), read_table(spark, root, "model_scores"))


def import_legacy_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the legacy archive files; malformed records go to a quarantine table.

    The files are split once and the typed records stored; the rows returned and the quarantine
    are read from that table.
    """
    files = read_table(spark, root, "archive_files")
    out = out or fresh_path(spark, "legacy-import")
    staged = f"{out}/records"
    with csv_io.few_files_at_once(spark):
        csv_io.legacy_records(files).write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    parsed.filter("reason IS NOT NULL").select("path", "record_no", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return parsed.filter("reason IS NULL").select(*EXPORT_COLUMNS, "company", "path")
