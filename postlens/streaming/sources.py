"""Streaming readers over folders where files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from postlens.schemas import TABLE_SCHEMAS
from postlens.session import configure


# Files per micro-batch, so that the first run over a long-filled folder proceeds in bounded steps.
MAX_FILES_PER_BATCH = 1000


def landed_stream(
    spark: SparkSession, folder: str, table: str, pattern: str | None = None, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files of one table landing in ``folder`` (optionally glob-filtered).

    ``folder`` may also be a pattern, which can match a single file.
    """
    configure(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.option("maxFilesPerTrigger", str(max_files)).parquet(folder)


def with_trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Process what has landed and stop (``available_now``), or keep polling every 30 s."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def batch_partition_writer(path: str, partition_cols=("batch_id",)):
    """Write one micro-batch under ``path/batch_id=N``, replacing only that partition.

    A replayed batch (after a failure between the write and the checkpoint commit) rewrites
    the same partition, so the sink holds each batch exactly once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F

        (
            df.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )

    return write
