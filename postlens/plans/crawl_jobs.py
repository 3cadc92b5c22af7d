"""Crawl jobs: cursors, next searches, stall signals, request budget and crawl summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import crawl as ops
from postlens.plans.inputs import archive
from postlens.sources.tables import read_table


def backfill_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Day each tracked company's backwards crawl resumes from."""
    return ops.backfill_cursor(read_table(spark, root, "tracked_companies"), archive(spark, root))


def next_search_queries(spark: SparkSession, root: str) -> DataFrame:
    """Search strings the crawler runs next, one per active company."""
    return ops.next_search_queries(read_table(spark, root, "tracked_companies"), archive(spark, root))


def stall_detection(spark: SparkSession, root: str) -> DataFrame:
    """Crawl pages whose repeated last id tells the crawler to rotate credentials."""
    return ops.stall_detection(read_table(spark, root, "page_log"))


def rate_budget_windows(spark: SparkSession, root: str) -> DataFrame:
    """Requests per credential slot and 15-minute window, flagged over the budget."""
    return ops.rate_budget_windows(read_table(spark, root, "page_log"))


def crawl_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per crawl run: what it searched, how far it got and how often it stalled."""
    return ops.crawl_summary(read_table(spark, root, "page_log"))


def crawl_yield(spark: SparkSession, root: str) -> DataFrame:
    """How many returned posts each crawl landed and kept after the ingest filters."""
    from postlens.operators.ingest import filter_handles, filter_languages
    from postlens.plans.inputs import raw_posts

    raw = raw_posts(spark, root)
    return ops.crawl_yield(read_table(spark, root, "page_log"), filter_handles(filter_languages(raw)), raw)
