"""Jobs on the network of posts: replies, threads, quotes, and the influence of authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import network
from postlens.operators import threads as ops
from postlens.plans.inputs import archive, posts, shared


def reply_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each reply next to its parent post, collected or not."""
    return ops.reply_pairs(shared(posts(spark, root).select("company", "id", "user_id", "in_reply_to", "created_at_datetime")))


def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """Thread root and depth of every collected post."""
    return ops.reply_threads(posts(spark, root))


def thread_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size and shape of each conversation thread with two or more posts."""
    p = shared(posts(spark, root).select("company", "id", "user_id", "in_reply_to"))
    return ops.thread_sizes(ops.reply_threads(p), p)


def reply_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reported against collected replies per post, to judge crawl completeness."""
    return ops.reply_coverage(shared(posts(spark, root).select("company", "id", "in_reply_to", "reply_count")))


def quote_network(spark: SparkSession, root: str) -> DataFrame:
    """Which posts each company's posts quote, how often, and whether the quoted post was collected."""
    return network.quote_network(shared(archive(spark, root).select("company", "id", "quote")))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Authors by their influence in the network of replies and quotes."""
    return network.author_influence(shared(archive(spark, root).select("id", "user_id", "in_reply_to", "quote")))
