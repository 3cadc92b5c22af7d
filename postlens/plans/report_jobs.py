"""Reporting jobs over deduplicated posts and the warehouse post table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import reports as ops
from postlens.operators.dedup import dedup_posts_by_id
from postlens.plans.inputs import archive, posts, shared, tuits, tuits_from
from postlens.plans.warehouse_jobs import _jdbc_properties, derby_url, export_to_database
from postlens.session import fresh_path
from postlens.sources import jdbc

TOP_K = 10


def report_daily_activity(spark: SparkSession, root: str, companies: Iterable[str] | None = None) -> DataFrame:
    """Posts, authors and engagement per company and day, of the listed companies or all."""
    return ops.report_daily_activity(posts(spark, root), companies)


def report_topics(spark: SparkSession, root: str) -> DataFrame:
    """Posts, share and mean polarity per company and conversation topic."""
    return ops.report_topics(tuits(spark, root))


def report_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Posts, share and mean polarity per company and sentiment label."""
    return ops.report_sentiment(tuits(spark, root))


def report_locations(spark: SparkSession, root: str, companies: Iterable[str] | None = None) -> DataFrame:
    """Posts, authors and label counts per location across the listed companies or all."""
    return ops.report_locations(tuits(spark, root, companies), companies)


def report_company_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per company and one for all companies together."""
    return ops.report_company_rollup(tuits(spark, root))


def sentiment_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily label counts and polarity per company with a seven-day mean."""
    return ops.sentiment_daily_trend(tuits(spark, root))


def polarity_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of polarity per company."""
    return ops.polarity_percentiles(tuits(spark, root))


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used hashtags per company."""
    return ops.top_hashtags(posts(spark, root), TOP_K)


def top_authors_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    """The ten authors per company whose posts drew the most engagement."""
    rows = shared(archive(spark, root))
    return ops.top_authors_by_engagement(dedup_posts_by_id(rows), rows, TOP_K)


def engagement_top_posts(spark: SparkSession, root: str) -> DataFrame:
    """The ten posts per company with the most engagement."""
    return ops.engagement_top_posts(posts(spark, root), TOP_K)


def engagement_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per company."""
    return ops.engagement_percentiles(posts(spark, root))


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per company and month."""
    return ops.approx_distinct_authors(archive(spark, root))


def user_handle_history(spark: SparkSession, root: str) -> DataFrame:
    """Handles each author used, in order, for authors who changed handle."""
    return ops.user_handle_history(archive(spark, root))


def new_authors_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Authors posting about each company for the first time, per week."""
    return ops.new_authors_weekly(posts(spark, root))


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and mean polarity per company and hashtag."""
    rows = shared(archive(spark, root))
    return ops.hashtag_sentiment(tuits_from(spark, root, rows), dedup_posts_by_id(rows))


def engagement_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Posts and engagement per company and hour of the day."""
    return ops.engagement_by_hour(posts(spark, root))


def topic_sentiment_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Posts per company and topic, split by sentiment label."""
    return ops.topic_sentiment_matrix(tuits(spark, root))


def author_company_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Authors who post about more than one tracked company, with their posts per company."""
    return ops.author_company_overlap(posts(spark, root))


def reply_sentiment_flow(spark: SparkSession, root: str) -> DataFrame:
    """How reply sentiment follows the sentiment of the post replied to, per company."""
    return ops.reply_sentiment_flow(shared(tuits(spark, root)))


def location_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean polarity per location and day."""
    return ops.location_daily_trend(tuits(spark, root))


def author_sentiment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of each author's warehouse posts per company."""
    return ops.author_sentiment_profile(tuits(spark, root))


def weekly_views(spark: SparkSession, root: str) -> DataFrame:
    """Reach per company and week: posts with a view count and their mean views."""
    return ops.weekly_views(posts(spark, root))


def report_from_database(spark: SparkSession, root: str, url: str | None = None,
                         company: str | None = None, materialize: bool = True) -> DataFrame:
    """Company roll-up of the given company, or all, from the warehouse as read back from the SQL database.

    ``materialize=True`` imports a copy (persisted) instead of querying the database live.
    """
    if url is None:
        url = derby_url(f"{fresh_path(spark, 'sqldb')}/db")
        export_to_database(spark, root, url, company)
    props = _jdbc_properties(url)
    lo, hi = jdbc.column_bounds(spark, url, "TUITS", '"id"', props)
    posts_db = jdbc.sql_source(
        spark, url, "TUITS", partition_column='"id"' if lo is not None else None, lower=lo, upper=hi,
        num_partitions=spark.sparkContext.defaultParallelism, materialize=materialize, properties=props,
    )
    renamed = posts_db.toDF(*[c.lower() if c.upper() in ("COMPANY", "ID", "USER_ID") else c for c in posts_db.columns])
    return ops.report_company_rollup(renamed)
