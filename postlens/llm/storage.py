"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from postlens.session import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared work folder and read it back.

    Unlike a checkpoint it has a known size, so Spark can broadcast it when small, and small
    files are read together. It stays until the work folder is cleared.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
