"""Customer-care jobs: answers to complaints, and surges of negative posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import care as ops
from postlens.operators.scoring import latest_sentiment_per_post
from postlens.plans.inputs import posts, shared
from postlens.sources.tables import read_table

# User ids of each company's own accounts.
OWN_ACCOUNTS = {"lumetra": [88412911], "corvanta": [88412912], "brisel": [88412913], "tecnova": [88412914]}

NEEDED = ("company", "id", "user_id", "created_at_datetime", "in_reply_to", "favorite_count", "retweet_count", "reply_count", "quote_count")


def complaint_responses(spark: SparkSession, root: str, own_accounts: dict[str, list[int]] | None = None) -> DataFrame:
    """Whether and how fast each company's own accounts answered the negative posts about it."""
    accounts = [(company, user) for company, users in (own_accounts or OWN_ACCOUNTS).items() for user in users]
    return ops.complaint_responses(
        shared(posts(spark, root).select(*NEEDED)), latest_sentiment_per_post(read_table(spark, root, "model_scores")),
        spark.createDataFrame(accounts, "company string, user_id long"))


def negative_surges(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days with unusually many negative posts about a company, with the post and topic behind each."""
    return ops.negative_surges(
        shared(posts(spark, root).select(*NEEDED)), latest_sentiment_per_post(read_table(spark, root, "model_scores")),
        read_table(spark, root, "post_topics"))
