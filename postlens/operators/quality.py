"""Data-quality audits over landed posts: null ids, rule violations, column profiles,
repeated fetches, collection lateness, coverage holes, language mix and the ingest funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from postlens.functions.sentiment import null_id_flag
from postlens.functions.text import is_blank, parse_created_at
from postlens.operators.ingest import (
    ALLOWED_HANDLES,
    BLOCKED_HANDLE_TERM,
    BLOCKED_LANGUAGES,
    handle_passes,
    language_passes,
)

COUNTERS = ["reply_count", "retweet_count", "favorite_count", "view_count", "quote_count"]


def null_id_audit(raw: DataFrame) -> DataFrame:
    """Every row whose post id is missing, flagged 'Null'; no other column is shown."""
    return raw.filter(F.col("id").isNull()).select("id", null_id_flag(F.col("id")).alias("idNull"))


def quarantine_invalid_posts(raw: DataFrame) -> DataFrame:
    """One row per raw row and broken rule, located by crawl and page.

    Rules are evaluated in one pass and exploded, so the table is scanned once.
    """
    created = parse_created_at(F.col("created_at"))
    negative = None
    for c in COUNTERS:
        cond = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = cond if negative is None else (negative | cond)
    checks = [
        ("null_id", F.col("id").isNull()),
        ("bad_created_at", created.isNull()),
        ("null_user", F.col("user").isNull() | F.col("user.id").isNull()),
        ("negative_counter", negative),
        ("created_after_fetch", F.coalesce(created > F.col("fetched_at"), F.lit(False))),
        ("blank_text", is_blank(F.col("text"))),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return raw.select("crawl_id", "page_no", "id", F.explode(broken).alias("rule"))


def _profile_columns(raw: DataFrame):
    """(name, value column, kind) for each profiled column, nested user fields included."""
    cols = []
    for field in raw.schema.fields:
        cols.append((field.name, F.col(field.name), field.dataType))
        if field.name == "user" and isinstance(field.dataType, T.StructType):
            for sub in field.dataType.fields:
                cols.append((f"user.{sub.name}", F.col("user").getField(sub.name), sub.dataType))
    return cols


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """Rows, nulls, empty values and distinct values for every column, in one aggregation.

    The per-column distinct counts share one Expand + partial aggregation planned by Catalyst,
    so the table is read once whatever the number of columns.
    """
    exprs = []
    names = []
    for i, (name, col, dtype) in enumerate(_profile_columns(raw)):
        names.append(name)
        if isinstance(dtype, T.StringType):
            empty = F.count_if(F.coalesce(is_blank(col) & col.isNotNull(), F.lit(False)))
        elif isinstance(dtype, T.ArrayType):
            empty = F.count_if(F.coalesce(F.size(col) == 0, F.lit(False)))
        else:
            empty = F.lit(0).cast("long")
        exprs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            empty.alias(f"e{i}"),
            F.count_distinct(col).alias(f"d{i}"),
        ]
    wide = raw.agg(F.count(F.lit(1)).alias("rows"), *exprs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"n{i}").cast("long").alias("nulls"),
                    F.col(f"e{i}").cast("long").alias("empties"),
                    F.col(f"d{i}").cast("long").alias("distinct_values"),
                )
                for i, name in enumerate(names)
            ]
        )
    ).alias("p")
    return wide.select("rows", stacked).select(
        "p.column_name", F.col("rows").cast("long").alias("rows"), "p.nulls", "p.empties", "p.distinct_values"
    )


def duplicate_fetch_report(raw: DataFrame) -> DataFrame:
    """Posts fetched more than once: fetches, companies, fetch span, exact repeats, like growth.

    Per-id measures are partial aggregates. The whole-row distinct, the expensive part, runs
    only over rows of ids fetched twice or more; grouping by id plus every column reuses the
    id partitioning of the semi join, so it adds no shuffle of its own.
    """
    rows = raw.filter(F.col("id").isNotNull())
    latest = F.max_by("favorite_count", F.struct("fetched_at", "favorite_count"))
    earliest = F.min_by("favorite_count", F.struct("fetched_at", "favorite_count"))
    per_id = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("company").alias("companies"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        (latest - earliest).alias("favorite_growth"),
    ).filter(F.col("fetches") >= 2)
    refetched = rows.join(per_id.select("id"), "id", "left_semi")
    others = [c for c in rows.columns if c != "id"]
    distinct_rows = (
        refetched.groupBy("id", *others).agg(F.lit(1).alias("one"))
        .groupBy("id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return per_id.join(distinct_rows, "id").select(
        "id",
        "fetches",
        "companies",
        "first_fetch",
        "last_fetch",
        (F.col("fetches") - F.col("distinct_rows")).alias("exact_repeats"),
        F.col("favorite_growth").cast("long").alias("favorite_growth"),
    )


# Lateness buckets, lower bound inclusive, in seconds.
LATENESS_BUCKETS = [("<1d", None), ("1-7d", 86_400), ("7-30d", 7 * 86_400), (">=30d", 30 * 86_400)]


def late_arrivals(archive: DataFrame) -> DataFrame:
    """Posts per company by how long after creation they were first collected."""
    posts = archive.filter(F.col("id").isNotNull()).groupBy("company", "id").agg(
        (F.unix_micros(F.min("fetched_at")) - F.unix_micros(F.min("created_at_datetime"))).alias("late_us")
    )
    seconds = F.col("late_us") / F.lit(1_000_000)
    bucket = F.lit(LATENESS_BUCKETS[0][0])
    for name, lower in LATENESS_BUCKETS[1:]:
        bucket = F.when(seconds >= lower, F.lit(name)).otherwise(bucket)
    counted = posts.groupBy("company", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("posts"))
    per_company = Window.partitionBy("company")
    return counted.withColumn("share", F.col("posts") / F.sum("posts").over(per_company))


def coverage_gaps(archive: DataFrame) -> DataFrame:
    """Runs of calendar days without archived posts between a company's first and last day.

    The archive is first reduced to distinct (company, day) pairs, at most one per calendar
    day, so the ordered window sees a few hundred rows per company per year.
    """
    days = archive.select("company", F.to_date("created_at_datetime").alias("day")).filter(
        F.col("day").isNotNull()
    ).distinct()
    by_day = Window.partitionBy("company").orderBy("day")
    nxt = days.withColumn("next_day", F.lead("day").over(by_day))
    gaps = nxt.filter(F.datediff("next_day", "day") > 1)
    return gaps.select(
        "company",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "day") - 1).cast("int").alias("days"),
    )


def language_mix(raw: DataFrame, blocked=BLOCKED_LANGUAGES) -> DataFrame:
    """Rows per company and language as stored, with share and a blocked-language flag."""
    counted = raw.groupBy("company", "lang").agg(F.count(F.lit(1)).alias("rows"))
    per_company = Window.partitionBy("company")
    return counted.select(
        "company",
        "lang",
        "rows",
        (F.col("rows") / F.sum("rows").over(per_company)).alias("share"),
        F.coalesce(F.col("lang").isin(list(blocked)), F.lit(False)).alias("blocked"),
    )


def filter_funnel(
    raw: DataFrame,
    model_scores: DataFrame,
    blocked=BLOCKED_LANGUAGES,
    term: str = BLOCKED_HANDLE_TERM,
    allowed=ALLOWED_HANDLES,
) -> DataFrame:
    """Rows surviving each ingest stage per company, from landed rows to scored posts."""
    lang_ok = language_passes(F.col("lang"), blocked)
    handle_ok = lang_ok & handle_passes(F.col("user.screen_name"), term, allowed)
    archived = handle_ok & parse_created_at(F.col("created_at")).isNotNull()
    staged = raw.select("company", "id", lang_ok.alias("l"), handle_ok.alias("h"), archived.alias("a"))
    counts = staged.groupBy("company").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("l").alias("after_language"),
        F.count_if("h").alias("after_handle"),
        F.count_if("a").alias("archived"),
    )
    posts = staged.filter(F.col("a") & F.col("id").isNotNull()).select("company", "id").distinct()
    scored_keys = (
        model_scores.filter(F.col("scores").isNotNull()).select("company", "id").distinct()
    )
    post_counts = posts.join(scored_keys.withColumn("s", F.lit(True)), ["company", "id"], "left").groupBy(
        "company"
    ).agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("s").isNotNull()).alias("scored"))
    return counts.join(post_counts, "company", "left").select(
        "company",
        "raw_rows",
        "after_language",
        "after_handle",
        "archived",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
    )
