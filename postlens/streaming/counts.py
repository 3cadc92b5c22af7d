"""Running aggregates over the archive stream: daily counts per company, and the backfill cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.text import format_day
from postlens.streaming.sources import with_trigger


def _snapshot_writer(path: str):
    """Write the complete result of each micro-batch over the previous snapshot.

    The state of these aggregations is one row per company (and day), so the complete table is
    small and rewriting it is idempotent when a batch is replayed.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    return write


def start_daily_counts(archive_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Rows and distinct posts per company and creation day, updated every micro-batch.

    Two stateful queries share the input: a count of rows, and a count after a streaming
    de-duplication of (company, day, id), which holds the ids seen per day in the state store.
    """
    day = F.to_date("created_at_datetime").alias("day")
    rows = archive_stream.groupBy("company", day).agg(F.count(F.lit(1)).alias("rows"))
    posts = (
        archive_stream.filter(F.col("id").isNotNull())
        .select("company", day, "id")
        .dropDuplicates(["company", "day", "id"])
        .groupBy("company", "day")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    queries = []
    for name, df in (("rows", rows), ("posts", posts)):
        writer = (
            df.writeStream.outputMode("complete")
            .foreachBatch(_snapshot_writer(f"{out}/{name}"))
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        queries.append(with_trigger(writer, available_now).start())
    return queries


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current rows and posts per company and day from the two count snapshots."""
    rows = spark.read.parquet(f"{out}/rows")
    posts = spark.read.parquet(f"{out}/posts")
    return rows.join(posts, ["company", "day"], "left").select(
        "company", "day", "rows", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")
    )


def start_cursor(archive_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Earliest creation day per company; late and older rows lower it (no watermark)."""
    cursor = archive_stream.groupBy("company").agg(F.min("created_at_datetime").alias("earliest"))
    writer = (
        cursor.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(out))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now).start()


def read_cursor(spark: SparkSession, out: str) -> DataFrame:
    """Current cursor day per company from the cursor snapshot."""
    return spark.read.parquet(out).select("company", format_day("earliest").alias("cursor_day"))
