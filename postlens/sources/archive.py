"""The archive table: flat post rows in Parquet, partitioned by company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import ARCHIVE


def write_archive(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or overwrite) archive rows into a Parquet table partitioned by company."""
    df.write.mode(mode).partitionBy("company").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive table, columns in archive order."""
    return spark.read.schema(ARCHIVE).option("basePath", path).parquet(path).select(*ARCHIVE.fieldNames())


def company_scan(spark: SparkSession, path: str, company: str) -> DataFrame:
    """One company's archive rows; the filter on the partition column prunes the other folders."""
    return read_archive(spark, path).filter(F.col("company") == company)
