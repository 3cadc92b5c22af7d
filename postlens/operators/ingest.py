"""Ingest: project nested raw posts onto the flat archive, filter, clean and append.

All steps are narrow (no shuffle): filters and projections run inside one scan stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.functions.text import clean_text, parse_created_at
from postlens.schemas import ARCHIVE_COLUMNS

# Languages the crawler discards, compared exactly (case-sensitive).
BLOCKED_LANGUAGES = ("hi", "tl", "in")
# Handle filter for these tables: drop handles containing the term unless equal to the allowed one.
BLOCKED_HANDLE_TERM = "nexora"
ALLOWED_HANDLES = ("nexoranews",)


def language_passes(lang: Column, blocked: Iterable[str] = BLOCKED_LANGUAGES) -> Column:
    """True unless lang is exactly a blocked code; null and empty pass."""
    return lang.isNull() | ~lang.isin(list(blocked))


def handle_passes(
    handle: Column, term: str = BLOCKED_HANDLE_TERM, allowed: Iterable[str] = ALLOWED_HANDLES
) -> Column:
    """True unless the lower-cased handle contains the term and is not an allowed handle."""
    lowered = F.lower(handle)
    return handle.isNull() | ~lowered.contains(term) | lowered.isin(list(allowed))


def filter_languages(raw: DataFrame, blocked: Iterable[str] = BLOCKED_LANGUAGES) -> DataFrame:
    """Drop raw posts in a blocked language; posts with no language stay."""
    return raw.filter(language_passes(F.col("lang"), blocked))


def filter_handles(
    raw: DataFrame, term: str = BLOCKED_HANDLE_TERM, allowed: Iterable[str] = ALLOWED_HANDLES
) -> DataFrame:
    """Drop posts by handles containing the blocked term, except the allowed accounts."""
    return raw.filter(handle_passes(F.col("user.screen_name"), term, allowed))


def flatten_posts(raw: DataFrame) -> DataFrame:
    """Project nested raw posts onto the archive columns, parsing the creation time."""
    return raw.select(
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("username"),
        "id",
        parse_created_at(F.col("created_at")).alias("created_at_datetime"),
        "text",
        "lang",
        "reply_count",
        "retweet_count",
        "favorite_count",
        "view_count",
        F.col("user.location").alias("location"),
        "hashtags",
        "in_reply_to",
        "quote",
        "quote_count",
        "company",
        "fetched_at",
    )


def clean_texts(raw: DataFrame) -> DataFrame:
    """Raw and cleaned text side by side, located by crawl and page."""
    return raw.select("crawl_id", "page_no", "id", "text", clean_text("text").alias("clean_text"))


def parse_created_times(raw: DataFrame) -> DataFrame:
    """Parsed creation time and a validity flag for each raw post."""
    parsed = parse_created_at(F.col("created_at"))
    return raw.select(
        "crawl_id",
        "page_no",
        "id",
        "created_at",
        parsed.alias("created_at_datetime"),
        parsed.isNotNull().alias("valid"),
    )


def _passes_filters(blocked, term, allowed) -> Column:
    return language_passes(F.col("lang"), blocked) & handle_passes(F.col("user.screen_name"), term, allowed)


def ingest_posts(
    raw: DataFrame,
    blocked: Iterable[str] = BLOCKED_LANGUAGES,
    term: str = BLOCKED_HANDLE_TERM,
    allowed: Iterable[str] = ALLOWED_HANDLES,
) -> DataFrame:
    """Archive rows: parseable creation time, allowed language and handle, cleaned text.

    Repeated rows, repeated ids and null ids all stay; missing values stay null.
    """
    kept = raw.filter(_passes_filters(blocked, term, allowed))
    flat = flatten_posts(kept).withColumn("text", clean_text("text"))
    return flat.filter(F.col("created_at_datetime").isNotNull()).select(*ARCHIVE_COLUMNS)


def ingest_quarantine(raw: DataFrame) -> DataFrame:
    """Every row whose creation time is missing or unparseable, whatever its language and author."""
    parsed = parse_created_at(F.col("created_at"))
    reason = F.when(F.col("created_at").isNull(), F.lit("null_created_at")).otherwise(
        F.lit("bad_created_at")
    )
    return raw.filter(parsed.isNull()).select(
        "crawl_id", "page_no", "id", "company", "created_at", reason.alias("reason")
    )


def keyword_search(archive: DataFrame, keyword: str, before_day: str) -> DataFrame:
    """Archive rows whose text contains the keyword (both lower-cased) created before a day."""
    bound = F.to_timestamp(F.lit(before_day))
    return archive.filter(
        F.lower(F.col("text")).contains(keyword.lower()) & (F.col("created_at_datetime") < bound)
    ).select("id", "company", "created_at_datetime", "username", "text")


def union_companies(archive: DataFrame, companies: Iterable[str]) -> DataFrame:
    """Archive rows of the listed companies, tagged by their company column."""
    chosen = sorted(set(companies))
    if not chosen:
        return archive.limit(0)
    return archive.filter(F.col("company").isin(chosen))


def tag_company(df: DataFrame, company: str) -> DataFrame:
    """Add the company the rows belong to."""
    return df.withColumn("company", F.lit(company))


def archive_append(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union by column name: every row of both stays, duplicates included."""
    return archive.unionByName(batch)


def latest_posts(posts: DataFrame, n: int = 20) -> DataFrame:
    """The n newest posts of each company, newest first (ties: larger id first).

    ``row_number() <= n`` lets Spark insert a partial per-partition limit before the shuffle,
    so at most n rows per company and partition cross the network.
    """
    order = Window.partitionBy("company").orderBy(
        F.col("created_at_datetime").desc(), F.col("id").desc()
    )
    return (
        posts.filter(F.col("created_at_datetime").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select("company", "rank", "id", "created_at_datetime", "username", "text")
    )


def recover_undated_posts(raw: DataFrame, bounds: DataFrame) -> DataFrame:
    """Archive rows of posts without a readable creation time, dated by ``bounds`` (id, created_from, created_to).

    The language and handle filters apply as in ``ingest_posts``. The time given is the earlier bound, or the only one; rows
    without bounds are left out.
    """
    passing = _passes_filters(BLOCKED_LANGUAGES, BLOCKED_HANDLE_TERM, ALLOWED_HANDLES)
    undated = flatten_posts(raw.filter(passing)).filter(F.col("created_at_datetime").isNull()).withColumn("text", clean_text("text"))
    known = bounds.withColumn("created", F.coalesce("created_from", "created_to")).filter(F.col("created").isNotNull())
    return undated.drop("created_at_datetime").join(known, "id").withColumnRenamed("created", "created_at_datetime").select(
        *ARCHIVE_COLUMNS, "created_from", "created_to")
