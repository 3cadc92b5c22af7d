"""Collapse repeated fetches of a post to its latest state, and merge new batches into it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.schemas import ARCHIVE_COLUMNS, SURVIVOR_COUNTERS

POST_KEY = ("company", "id")


# Columns that break remaining ties, so the survivor never depends on partitioning.
TIE_BREAK_COLUMNS = ["user_id", "username", "created_at_datetime", "text", "lang", "location", "in_reply_to", "quote"]


def _null_safe(c: Column) -> Column:
    """(present, value): a missing value ranks lowest, and equally in every engine."""
    return F.struct(c.isNotNull(), c)


def survivor_order() -> Column:
    """Ranking of fetches of one post: latest fetch, then the larger counters (nulls lowest),
    then the other columns, so the choice among otherwise equal fetches is deterministic."""
    return F.struct(
        F.col("fetched_at"),
        *[F.col(c) for c in SURVIVOR_COUNTERS],
        *[_null_safe(F.col(c)) for c in TIE_BREAK_COLUMNS],
        _null_safe(F.array_join(F.col("hashtags"), "\u0001", "\u0002")),
    )


def pick_survivors(rows: DataFrame, keys=POST_KEY, columns=None) -> DataFrame:
    """One whole row per key: the row ranking highest under ``survivor_order``.

    ``max_by`` is a partial aggregate, so each map task combines its fetches of a post before
    the shuffle; a post fetched very many times never concentrates raw rows in one task.
    """
    columns = list(columns or rows.columns)
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), survivor_order()).alias("best")
    # The grouping columns themselves are returned, so that later joins on them need no new shuffle.
    return rows.groupBy(*keys).agg(best).select(*[F.col(c) if c in keys else F.col("best")[c].alias(c) for c in columns])


def dedup_posts_by_id(archive: DataFrame) -> DataFrame:
    """One row per (company, id), its latest state; rows with a null id are set aside."""
    return pick_survivors(archive.filter(F.col("id").isNotNull()), POST_KEY, ARCHIVE_COLUMNS)


def merge_posts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Result of merging a batch of archive rows into a deduplicated post table.

    A new (company, id) is inserted; an existing one is replaced when the batch's best row
    ranks above the stored row. Merging the same batch twice gives the same table.
    """
    candidates = target.select(*ARCHIVE_COLUMNS).unionByName(
        batch.filter(F.col("id").isNotNull()).select(*ARCHIVE_COLUMNS)
    )
    return pick_survivors(candidates, POST_KEY, ARCHIVE_COLUMNS)
