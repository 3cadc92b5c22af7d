"""Jobs on the whole history of posts: one archive out of legacy files and landed posts, and erasure on request."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import history as ops
from postlens.plans.inputs import archive, shared
from postlens.session import configure, fresh_path, path_exists
from postlens.sources import csv as csv_io
from postlens.sources.archive import write_archive
from postlens.sources.tables import read_table, table_path

# Accounts whose erasure was requested.
ERASED_ACCOUNTS = (88412907,)
ERASED_TABLES = ("raw_posts", "post_locations", "post_topics", "model_scores")
LEGACY_ARCHIVE = "legacy_archive"


def consolidate_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the legacy CSV archive and the landed posts into one archive with a current row per post.

    Writes the merged archive, partitioned by company, to ``out/posts`` and the path and reason of malformed legacy
    records to ``out/quarantine``.
    """
    out = out or fresh_path(spark, "consolidated")
    files = read_table(spark, root, "archive_files")
    with csv_io.few_files_at_once(spark):
        records = shared(csv_io.legacy_records(files))
    records.filter(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    written = files.select("path", F.col("written_at").alias("fetched_at"))
    merged = ops.consolidate_archive(archive(spark, root), records.filter(F.col("reason").isNull()).join(written, "path"))
    write_archive(merged, f"{out}/posts", mode="overwrite")
    return spark.read.schema(merged.schema).option("basePath", f"{out}/posts").parquet(f"{out}/posts").select(*merged.columns)


def erase_accounts(spark: SparkSession, root: str, out: str | None = None, accounts: Iterable[int] = ERASED_ACCOUNTS) -> DataFrame:
    """Write all stored tables without the posts of ``accounts`` and what is known about those posts.

    The tables go to ``out`` under their names; those in ``root`` stay as they are. The legacy archive is written as a
    table of posts, ``legacy_archive``, and read as such where ``root`` has one. Returns a receipt: rows of each table
    before, erased and left.
    """
    configure(spark)
    out = out or fresh_path(spark, "erased")
    # All columns are kept, also those that no job here knows.
    tables = {name: spark.read.parquet(table_path(root, name)) for name in ERASED_TABLES}
    if path_exists(spark, table_path(root, LEGACY_ARCHIVE)):
        tables[LEGACY_ARCHIVE] = spark.read.parquet(table_path(root, LEGACY_ARCHIVE))
    else:
        with csv_io.few_files_at_once(spark):
            tables[LEGACY_ARCHIVE] = shared(csv_io.import_legacy_archive(read_table(spark, root, "archive_files")))
    listed = spark.createDataFrame([(x,) for x in accounts], "user_id long")
    receipt = []
    for name, kept in ops.without_accounts(tables, listed).items():
        kept.write.parquet(table_path(out, name))
        before, left = tables[name].count(), spark.read.parquet(table_path(out, name)).count()
        receipt.append((name, before, before - left, left))
    return spark.createDataFrame(receipt, "table_name string, rows_before long, rows_erased long, rows_left long")
