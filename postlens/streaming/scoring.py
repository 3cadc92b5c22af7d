"""Continuous sentiment scoring of archive rows as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.scorers import Scorer
from postlens.operators.scoring import reject_rows, sentiment_scored_rows, strict_rows
from postlens.streaming.sources import batch_partition_writer, with_trigger


def start_scoring(archive_stream: DataFrame, scorer: Scorer, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Score each micro-batch once and write labelled rows and rejects under its batch id.

    The model pass of a batch is stored first (``scored_all/batch_id=N``); the labelled rows
    and the rejects are read from it. A replayed batch rewrites the same three partitions.
    """
    write_all = batch_partition_writer(f"{out}/scored_all")
    write_scored = batch_partition_writer(f"{out}/scored")
    write_rejects = batch_partition_writer(f"{out}/rejects")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_all(sentiment_scored_rows(batch, scorer), batch_id)
        spark = batch.sparkSession
        stored = spark.read.parquet(f"{out}/scored_all").filter(F.col("batch_id") == batch_id).drop("batch_id")
        write_scored(strict_rows(stored), batch_id)
        write_rejects(reject_rows(stored), batch_id)

    writer = archive_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()
