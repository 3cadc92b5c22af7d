"""Customer care: which complaints were answered, and when complaints surge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.sentiment import NEGATIVE
from postlens.operators.reports import engagement
from postlens.operators.warehouse import with_normalized
from postlens.session import cut_lineage

# Days before a day that say what is usual, and how many standard deviations above that make a surge.
USUAL_DAYS = 28
SURGE_DEVIATIONS = 3


def negative_posts(posts: DataFrame, sentiments: DataFrame) -> DataFrame:
    """The posts of ``posts``, one row per company and id, whose current sentiment is negative."""
    return posts.join(sentiments.filter(F.col("label") == NEGATIVE).select("company", "id"), ["company", "id"], "left_semi")


def complaint_responses(posts: DataFrame, sentiments: DataFrame, own_accounts: DataFrame) -> DataFrame:
    """Per negative post: its engagement, the replies to it, and those written by the company's own accounts.

    ``own_accounts`` lists (company, user_id). Posts by a company's own accounts are no complaints about it. Only direct
    replies count, once each, whatever company they were collected for. ``response_seconds`` is negative if
    the first answer is dated before the complaint, and null without an answer.
    """
    accounts = own_accounts.select("company", "user_id").filter(F.col("user_id").isNotNull()).distinct()
    complaints = negative_posts(posts, sentiments).join(accounts, ["company", "user_id"], "left_anti")
    # Replies are counted before they meet the complaints, since one complaint may draw very many.
    replies = posts.filter(F.col("in_reply_to").isNotNull()).select(
        F.col("in_reply_to").alias("id"), F.col("id").alias("reply"), "user_id", "created_at_datetime")
    counted = replies.groupBy("id").agg(F.count_distinct("reply").alias("replies"))
    answers = replies.join(accounts, "user_id").groupBy("company", "id").agg(
        F.count_distinct("reply").alias("answers"), F.min("created_at_datetime").alias("first_answer_at"))
    joined = complaints.join(counted, "id", "left").join(answers, ["company", "id"], "left")
    return joined.select(
        "company", "id", "created_at_datetime", engagement().alias("engagement"), F.coalesce("replies", F.lit(0)).alias("replies"),
        F.coalesce("answers", F.lit(0)).alias("answers"), "first_answer_at",
        (F.unix_seconds("first_answer_at") - F.unix_seconds("created_at_datetime")).alias("response_seconds"))


def negative_surges(posts: DataFrame, sentiments: DataFrame, topics: DataFrame) -> DataFrame:
    """Runs of days on which a company drew far more negative posts than in the 28 days before each.

    A day surges when its count lies more than three standard deviations above the mean. The first 28 days of
    a company never do. Each run comes with its most engaging negative post and the topic that most of its negative posts have.
    """
    day = F.to_date("created_at_datetime")
    first = posts.groupBy("company").agg(F.min(day).alias("first_day"))
    negative = cut_lineage(negative_posts(posts, sentiments).select("company", "id", day.alias("day"), engagement().alias("engagement")))
    number = F.unix_date("day")
    before = Window.partitionBy("company").orderBy(number).rangeBetween(-USUAL_DAYS, -1)
    # Days without negative posts have no row, but they count in the mean, so sums are divided by all days.
    daily = negative.filter(F.col("day").isNotNull()).groupBy("company", "day").agg(F.count("*").alias("n"))
    daily = (daily.withColumn("total", F.coalesce(F.sum("n").over(before), F.lit(0)))
             .withColumn("squares", F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0))))
    # Both sides times the number of days and squared, so that whole numbers are compared.
    above = USUAL_DAYS * F.col("n") - F.col("total")
    spread = USUAL_DAYS * F.col("squares") - F.col("total") * F.col("total")
    surging = daily.join(first, "company").filter(
        (above > 0) & (above * above > SURGE_DEVIATIONS**2 * spread) & (F.datediff("day", "first_day") >= USUAL_DAYS))
    run = number - F.row_number().over(Window.partitionBy("company").orderBy("day"))
    days = cut_lineage(surging.select("company", "day", "n", (F.col("total") / USUAL_DAYS).alias("usual"), run.alias("run")))
    runs = days.groupBy("company", "run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.sum("n").alias("negative_posts"), F.sum("usual").alias("expected"))
    members = negative.join(days.select("company", "day", "run"), ["company", "day"])
    top = members.groupBy("company", "run").agg(F.max_by("id", F.struct("engagement", -F.col("id"))).alias("top_post"))
    named = with_normalized(topics.select("id", F.col("topic").alias("raw")), "raw", "topic").filter(F.col("topic").isNotNull()).select("id", "topic").distinct()
    counted = members.join(named, "id").groupBy("company", "run", "topic").agg(F.count("*").alias("tagged"))
    topic = counted.groupBy("company", "run").agg(F.min_by("topic", F.struct(-F.col("tagged"), F.col("topic"))).alias("top_topic"))
    return runs.join(top, ["company", "run"]).join(topic, ["company", "run"], "left").drop("run")
