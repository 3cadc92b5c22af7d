"""Pass each post on once, at its earliest fetch, from the raw post stream.

A streaming aggregation keyed by post id keeps, in the state store, where the earliest fetch
seen for the id is stored (file and row index) and the timestamps of the first and the latest
micro-batch that contained the id. In update mode each micro-batch outputs only the ids it
touched; those whose first batch is this batch are new, and their rows are read back from this
batch's own files. Work per batch follows the batch's rows, however long the history grows,
and the state is a small locator per id rather than a copy of the post.

Rows with a null id carry no key, so they bypass the aggregation (one null group would gather
them all) and go through a stateless file sink.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.schemas import RAW_POSTS
from postlens.streaming.sources import batch_partition_writer, with_trigger


# Columns that break ties among fetches at the same instant, so the choice is deterministic.
TIE_BREAK_COLUMNS = [
    "crawl_id", "page_no", "created_at", "text", "lang", "user.id", "user.screen_name", "user.location",
    "company", "favorite_count", "retweet_count", "reply_count", "quote_count", "view_count", "in_reply_to", "quote",
]


def first_fetch_order():
    """Earliest fetch first; then, missing values last, crawl position, content and counters."""
    return F.struct(F.col("fetched_at"), *[F.struct(F.col(c).isNull(), F.col(c)) for c in TIE_BREAK_COLUMNS])


def start_dedup(raw_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the keyed first-fetch query and the null-id pass-through, each with a checkpoint.

    The batch timestamp (``current_timestamp()`` in a stream) is fixed per micro-batch and
    recorded in the offset log, so a replayed batch makes the same decisions; its output is
    written to its own batch partition, replaced on replay.
    """
    cols = RAW_POSTS.fieldNames()
    located = raw_stream.filter(F.col("id").isNotNull()).select(
        "id",
        first_fetch_order().alias("order"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("loc"),
        F.current_timestamp().alias("batch_ts"),
    )
    firsts = located.groupBy("id").agg(
        F.min_by("loc", "order").alias("loc"),
        F.min("batch_ts").alias("first_batch"),
        F.max("batch_ts").alias("last_batch"),
    )
    write = batch_partition_writer(f"{out}/posts")

    def emit_new(updated: DataFrame, batch_id: int) -> None:
        # Kept for both actions below, as each one would otherwise run the stateful step again.
        new = updated.filter(F.col("first_batch") == F.col("last_batch")).select("loc.file", "loc.row").persist()
        files = [r.file for r in new.select("file").distinct().collect()]  # this batch's files only
        spark = updated.sparkSession
        if files:
            # File metadata holds encoded paths; readers take plain ones.
            stored = spark.read.schema(RAW_POSTS).parquet(*map(unquote, files)).select(
                *cols, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
            )
            write(stored.join(new, ["file", "row"], "left_semi").select(*cols), batch_id)
        else:
            write(spark.createDataFrame([], RAW_POSTS), batch_id)
        new.unpersist()

    keyed = with_trigger(
        firsts.writeStream.outputMode("update").foreachBatch(emit_new).option("checkpointLocation", f"{checkpoint}/keyed"),
        available_now,
    ).start()
    nulls = with_trigger(
        raw_stream.filter(F.col("id").isNull())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/null_ids"),
        available_now,
    ).start(f"{out}/null_ids")
    return [keyed, nulls]


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    """The emitted posts: one row per id plus every null-id row."""
    cols = RAW_POSTS.fieldNames()
    posts = spark.read.parquet(f"{out}/posts").select(*cols)
    nulls = spark.read.schema(RAW_POSTS).parquet(f"{out}/null_ids").select(*cols)
    return posts.unionByName(nulls)
