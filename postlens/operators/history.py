"""Jobs on everything stored about posts: merge old and new archives, and erase accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.dedup import POST_KEY, survivor_order
from postlens.schemas import ARCHIVE_COLUMNS
from postlens.session import cut_lineage

# Where each table keeps the author of a post; the others know posts only by their id.
AUTHOR_COLUMNS = {"raw_posts": "user.id", "legacy_archive": "user_id"}


def consolidate_archive(landed: DataFrame, legacy: DataFrame) -> DataFrame:
    """One current row per company and post id out of two archives with the columns of the archive.

    The latest state wins, as when repeated fetches are merged. The parent post is the smallest that any row of the
    post names, since some legacy files lost it. ``landed_rows`` and ``legacy_rows`` count the rows merged. Rows
    without an id are left out.
    """
    rows = landed.select(*ARCHIVE_COLUMNS, F.lit(False).alias("legacy")).unionByName(legacy.select(*ARCHIVE_COLUMNS, F.lit(True).alias("legacy")))
    merged = rows.filter(F.col("id").isNotNull()).groupBy(*POST_KEY).agg(
        F.max_by(F.struct(*(x for x in ARCHIVE_COLUMNS if x not in POST_KEY)), survivor_order()).alias("best"),
        F.min("in_reply_to").alias("parent"), F.count_if(~F.col("legacy")).alias("landed_rows"), F.count_if("legacy").alias("legacy_rows"))
    columns = [F.col(x) if x in POST_KEY else F.col("parent").alias(x) if x == "in_reply_to" else F.col("best")[x].alias(x) for x in ARCHIVE_COLUMNS]
    return merged.select(*columns, "landed_rows", "legacy_rows")


def without_accounts(tables: dict[str, DataFrame], accounts: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without what belongs to the ``user_id`` listed in ``accounts``.

    Their posts are found by author in the tables of ``AUTHOR_COLUMNS``. Every row with the id of such a post goes from
    all tables, whatever its company, and so does every row by a listed author. Missing ids match nothing.
    """
    listed = accounts.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    posts = None
    for name, author in AUTHOR_COLUMNS.items():
        if name in tables:
            own = tables[name].select("id", F.col(author).alias("user_id")).join(listed, "user_id", "left_semi").select("id")
            posts = own if posts is None else posts.unionByName(own)
    kept = dict(tables)
    if posts is not None:
        erased = cut_lineage(posts.filter(F.col("id").isNotNull()).distinct().withColumnRenamed("id", "erased_id"))
        for name, rows in tables.items():
            kept[name] = rows.join(erased, rows["id"] == erased["erased_id"], "left_anti")
            if name in AUTHOR_COLUMNS:
                kept[name] = kept[name].join(listed.withColumnRenamed("user_id", "erased_user"), F.col(AUTHOR_COLUMNS[name]) == F.col("erased_user"), "left_anti")
    return kept
