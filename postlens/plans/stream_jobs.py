"""Streaming jobs over the landing folder: each processes what has landed (available-now
trigger), then returns the sink's content, which equals the batch job's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.ingest import ingest_posts
from postlens.sources.archive import read_archive
from postlens.plans.sentiment_jobs import session_scorer
from postlens.schemas import ARCHIVE_COLUMNS
from postlens.session import fresh_path
from postlens.streaming import counts, dedup, ingest, scoring, stalls
from postlens.streaming.sources import landed_stream


def _landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream a table stored as one file or as a folder of files; only a pattern may name both."""
    return landed_stream(spark, f"{root}/{table}.parque[t]", table)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root, "raw_posts")


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows produced by the streaming ingest over the landing folder."""
    out = fresh_path(spark, "stream-ingest")
    _wait(ingest.start_ingest(_raw(spark, root), f"{out}/posts", f"{out}/quarantine", f"{out}/_checkpoint"))
    return read_archive(spark, f"{out}/posts")


def stream_dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each raw post passed on once, at its first fetch, by the streaming dedup."""
    out = fresh_path(spark, "stream-dedup")
    _wait(dedup.start_dedup(_raw(spark, root), out, f"{out}/_checkpoint"))
    return dedup.read_dedup(spark, out)


def stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running rows and posts per company and day from the archive stream."""
    out = fresh_path(spark, "stream-counts")
    _wait(counts.start_daily_counts(ingest_posts(_raw(spark, root)), out, f"{out}/_checkpoint"))
    return counts.read_daily_counts(spark, out)


def stream_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Running backfill cursor per company from the archive stream."""
    out = fresh_path(spark, "stream-cursor")
    _wait(counts.start_cursor(ingest_posts(_raw(spark, root)), f"{out}/cursor", f"{out}/_checkpoint"))
    return counts.read_cursor(spark, f"{out}/cursor")


def stream_stall_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stall alerts raised while page logs stream in, closed after the last one."""
    out = fresh_path(spark, "stream-stalls")
    pages = _landed(spark, root, "page_log")
    _wait(stalls.start_stall_alerts(pages, f"{out}/alerts", f"{out}/_checkpoint"))
    stalls.close_stall_alerts(spark, f"{out}/alerts", f"{out}/_checkpoint")
    return stalls.read_alerts(spark, f"{out}/alerts")


def stream_score_posts(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Labelled rows written by the streaming scorer."""
    out = fresh_path(spark, "stream-scores")
    archive_stream = ingest_posts(_raw(spark, root))
    _wait(scoring.start_scoring(archive_stream, session_scorer(spark, scorer), out, f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/scored").select(*ARCHIVE_COLUMNS, "Sentimiento", "Polaridad")


