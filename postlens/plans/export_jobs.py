"""Legacy export jobs: 'N/A' rendering and the '*'-separated archive folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.plans.inputs import archive
from postlens.session import fresh_path
from postlens.sources import csv as csv_io


def fill_missing_for_export(spark: SparkSession, root: str) -> DataFrame:
    """Language, location, hashtags and parent as the legacy export writes them."""
    return csv_io.export_frame(archive(spark, root)).select("id", "lang", "location", "hashtags", "in_reply_to")


def export_archive_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite one CSV folder per company and return the rows read back from them."""
    out = out or fresh_path(spark, "export")
    csv_io.write_archive_csv(archive(spark, root), out)
    return csv_io.read_archive_csv(spark, out)
