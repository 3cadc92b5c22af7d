"""Readers for the landed tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import TABLE_SCHEMAS
from postlens.session import configure


def table_path(root: str, name: str) -> str:
    """Path of a landed table inside its folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table from ``root`` with its declared schema (no inference).

    Days, weeks and hours are computed in UTC, so reading a table also sets the session's time
    zone to UTC (with the adaptive-execution settings the jobs are tuned for).
    """
    configure(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
