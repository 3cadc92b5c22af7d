"""Repair jobs: locations for posts that the geocoder missed, and dates for posts set aside without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import repair as ops
from postlens.operators.ingest import ingest_quarantine, recover_undated_posts as recover
from postlens.plans.inputs import archive, raw_posts
from postlens.schemas import ARCHIVE_COLUMNS
from postlens.session import cut_lineage, fresh_path
from postlens.sources.archive import write_archive
from postlens.sources.tables import read_table


def fill_missing_locations(spark: SparkSession, root: str) -> DataFrame:
    """A location for every archived post without one, learned from posts whose authors state the same profile location."""
    return ops.fill_missing_locations(archive(spark, root), read_table(spark, root, "post_locations"))


def recover_undated_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Date the posts that ingest set aside, by their other fetches or the ids next to them, and archive them.

    The recovered rows are appended to ``out/posts``, the archive that ``ingest_raw_posts`` writes. ``out/undatable`` lists the
    rows that stay in quarantine, since no post has a date to go by.
    """
    out = out or fresh_path(spark, "recovered")
    raw = raw_posts(spark, root)
    bounds = cut_lineage(ops.creation_bounds(raw))
    recovered = cut_lineage(recover(raw, bounds))
    write_archive(recovered.select(*ARCHIVE_COLUMNS), f"{out}/posts")
    dated = bounds.filter(F.coalesce("created_from", "created_to").isNotNull()).select("id")
    ingest_quarantine(raw).join(dated, "id", "left_anti").write.mode("overwrite").parquet(f"{out}/undatable")
    return recovered
