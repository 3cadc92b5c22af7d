"""Keep the stored daily activity report up to date without computing it anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.dedup import dedup_posts_by_id
from postlens.operators.ingest import ingest_posts
from postlens.operators.reports import report_daily_activity
from postlens.plans.dedup_jobs import read_post_table, upsert_posts, write_post_table
from postlens.plans.ingest_jobs import SNAPSHOT_BOUNDARY
from postlens.plans.inputs import raw_posts
from postlens.schemas import ARCHIVE_COLUMNS
from postlens.session import cut_lineage, fresh_path

FIGURES = ("posts", "authors", "favorites", "retweets", "replies", "quotes", "views")
REPORT = "company string, " + ", ".join(f"{x} long" for x in FIGURES) + ", day date"


def _write_days(report: DataFrame, path: str) -> None:
    """Replace the days present in ``report``; a company without posts on a day has a row that says so."""
    report.select("company", *FIGURES, "day").hint("rebalance", "day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT).option("basePath", path).parquet(path)


def read_daily_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored report, as ``report_daily_activity`` returns it."""
    return _stored_rows(spark, f"{store}/daily").filter(F.col("posts") > 0).select("company", "day", *FIGURES)


def start_daily_report(posts: DataFrame, store: str) -> None:
    """Store the posts, one row per company and id, and their daily report under ``store``."""
    write_post_table(posts, f"{store}/posts")
    _write_days(report_daily_activity(read_post_table(posts.sparkSession, f"{store}/posts")), f"{store}/daily")


def refresh_report(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Merge archive rows into the stored posts and restate the days that they change.

    A post fetched again may move its figures, or itself, from one day to another, so the days of both its old and its new
    state are looked at. Returns one row per company and day whose figures differ from the stored ones. Merging the
    same rows again changes nothing.
    """
    batch = cut_lineage(batch.filter(F.col("id").isNotNull()))
    fetched = batch.select("company", "id").distinct()
    day = F.to_date("created_at_datetime").alias("day")

    def days_of(posts: DataFrame) -> DataFrame:
        return posts.select("company", "id", day).join(fetched, ["company", "id"], "left_semi").select("company", "day")

    # The old days must be known before the posts are merged in place.
    before = cut_lineage(days_of(read_post_table(spark, f"{store}/posts")).distinct())
    upsert_posts(spark, f"{store}/posts", batch)
    posts = read_post_table(spark, f"{store}/posts")
    touched = cut_lineage(before.unionByName(days_of(posts)).filter(F.col("day").isNotNull()).distinct())
    on_days = posts.withColumn("day", day).join(touched, ["company", "day"], "left_semi").select(*ARCHIVE_COLUMNS)
    fresh = report_daily_activity(on_days)
    stored = _stored_rows(spark, f"{store}/daily")
    old = stored.filter(F.col("posts") > 0).select("company", "day", F.struct(*FIGURES).alias("old"))
    new = fresh.select("company", "day", F.struct(*FIGURES).alias("new"))
    change = (F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added")
              .when(F.col("old") != F.col("new"), "changed"))
    compared = touched.join(old, ["company", "day"], "left").join(new, ["company", "day"], "left").withColumn("change", change)
    changed = cut_lineage(compared.filter(F.col("change").isNotNull()).select("company", "day", "change", *(F.col(f"new.{x}").alias(x) for x in FIGURES)))
    # A day is stored as a whole, so the companies that didn't change on it are written with those that did.
    restated = changed.select("company", "day", *(F.coalesce(x, F.lit(0)).alias(x) for x in FIGURES))
    same = stored.join(changed.select("day").distinct(), "day", "left_semi").join(changed.select("company", "day"), ["company", "day"], "left_anti")
    _write_days(cut_lineage(restated.unionByName(same)), f"{store}/daily")
    return changed


def refresh_daily_report(spark: SparkSession, root: str, store: str | None = None, boundary: str = SNAPSHOT_BOUNDARY) -> DataFrame:
    """Store the report over the posts fetched before ``boundary``, then refresh it with those fetched since.

    Returns the days that the later fetches add, change or remove.
    """
    store = store or fresh_path(spark, "daily-report")
    raw, earlier = raw_posts(spark, root), F.col("fetched_at") < F.to_timestamp(F.lit(boundary))
    start_daily_report(dedup_posts_by_id(ingest_posts(raw.filter(earlier))), store)
    return refresh_report(spark, store, ingest_posts(raw.filter(~earlier)))
