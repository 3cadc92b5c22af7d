"""Continuous archive ingest: the batch ingest applied to raw posts as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.ingest import ingest_posts, ingest_quarantine
from postlens.streaming.sources import with_trigger


def start_ingest(
    raw_stream: DataFrame, archive_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the archive and quarantine sinks (Parquet, append, archive partitioned by company).

    Both are stateless projections of the same landed files, each with its own checkpoint; the
    file sink's commit log makes each micro-batch visible exactly once.
    """
    archive = with_trigger(
        ingest_posts(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("company")
        .option("checkpointLocation", f"{checkpoint}/archive"),
        available_now,
    ).start(archive_path)
    quarantine = with_trigger(
        ingest_quarantine(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now,
    ).start(quarantine_path)
    return [archive, quarantine]
