"""Reply graph: reply/parent pairs, thread roots by pointer jumping, thread shapes, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import cut_lineage


def reply_pairs(posts: DataFrame) -> DataFrame:
    """Each reply with its parent, which may never have been collected.

    When the parent exists under several companies, the reply's own company is preferred, else
    the smallest company name. Both lookups are joins against one row per key, never a fan-out.
    """
    replies = posts.filter(F.col("in_reply_to").isNotNull()).select(
        "company", F.col("id").alias("reply_id"), F.col("user_id").alias("reply_user_id"),
        F.col("in_reply_to").alias("parent_id"),
    )
    same = posts.select(
        "company", F.col("id").alias("parent_id"),
        F.struct(F.col("user_id"), F.col("created_at_datetime")).alias("same"),
    )
    smallest = posts.groupBy(F.col("id").alias("parent_id")).agg(
        F.min_by(F.struct("user_id", "created_at_datetime"), F.col("company")).alias("other")
    )
    joined = replies.join(same, ["company", "parent_id"], "left").join(smallest, "parent_id", "left")
    parent = F.coalesce(F.col("same"), F.col("other"))
    collected = F.col("other").isNotNull()
    return joined.select(
        "company",
        "reply_id",
        "reply_user_id",
        "parent_id",
        collected.alias("parent_collected"),
        parent.getField("user_id").alias("parent_user_id"),
        parent.getField("created_at_datetime").alias("parent_created_at"),
        F.when(collected, F.col("reply_user_id") == parent.getField("user_id")).alias("self_reply"),
    )


def reply_threads(posts: DataFrame) -> DataFrame:
    """Thread root, depth and root_is_reply for every collected post id (companies merged).

    Pointer jumping: every id keeps a pointer down its reply chain and the distance covered;
    each round replaces the pointer with the pointer's pointer, so a chain of length d is
    resolved in about log2(d) rounds, each one distributed join. An id whose distance exceeds
    the number of ids is on, or leads into, a cycle and gets nulls. Each round's state is
    checkpointed so the lineage stays short and a lost executor recomputes one round only.
    """
    nodes = posts.groupBy("id").agg(F.min("in_reply_to").alias("parent"))
    nodes = cut_lineage(nodes)
    total = nodes.count()
    present = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("parent_in"))
    linked = nodes.join(present, "parent", "left").select(
        "id", "parent", F.when(F.col("parent_in"), F.col("parent")).alias("nxt")
    )
    linked = cut_lineage(linked)
    # ptr: node reached; dist: steps taken; done: ptr has no collected parent.
    state = linked.alias("x").join(
        linked.select(F.col("id").alias("nid"), F.col("nxt").alias("nxt2")).alias("y"),
        F.col("x.nxt") == F.col("y.nid"),
        "left",
    ).select(
        F.col("x.id").alias("id"),
        F.coalesce(F.col("x.nxt"), F.col("x.id")).alias("ptr"),
        F.when(F.col("x.nxt").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        (F.col("x.nxt").isNull() | F.col("y.nxt2").isNull()).alias("done"),
    )
    state = cut_lineage(state)
    while True:
        moving = ~F.col("done") & (F.col("dist") <= total)
        active = state.filter(moving)
        if active.limit(1).count() == 0:
            break
        look = state.select(
            F.col("id").alias("lid"), F.col("ptr").alias("lptr"), F.col("dist").alias("ldist"),
            F.col("done").alias("ldone"),
        )
        moved = active.join(look, F.col("ptr") == F.col("lid"), "left").select(
            "id",
            F.col("lptr").alias("ptr"),
            (F.col("dist") + F.col("ldist")).alias("dist"),
            F.col("ldone").alias("done"),
        )
        # Resolved ids (and ids already known to be on a cycle) pass through unchanged.
        state = cut_lineage(state.filter(~moving).unionByName(moved))
    roots = linked.select(F.col("id").alias("ptr"), F.col("parent").isNotNull().alias("root_is_reply"))
    resolved = state.join(roots, "ptr", "left")
    ok = F.col("done")
    return resolved.select(
        "id",
        F.when(ok, F.col("ptr")).alias("root_id"),
        F.when(ok, F.col("dist")).cast("int").alias("depth"),
        F.when(ok, F.col("root_is_reply")).alias("root_is_reply"),
    )


def thread_sizes(threads: DataFrame, posts: DataFrame) -> DataFrame:
    """Per thread root shared by two or more ids: posts, max depth, authors and companies."""
    members = threads.filter(F.col("root_id").isNotNull())
    joined = members.join(posts.select("id", "user_id", "company"), "id", "left")
    sized = joined.groupBy("root_id").agg(
        F.count_distinct("id").alias("posts"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_distinct("user_id").alias("authors"),
        F.count_distinct("company").alias("companies"),
    )
    return sized.filter(F.col("posts") >= 2)


def reply_coverage(posts: DataFrame) -> DataFrame:
    """Reported reply count against replies actually collected (distinct ids, any company)."""
    collected = (
        posts.filter(F.col("in_reply_to").isNotNull())
        .groupBy(F.col("in_reply_to").alias("id"))
        .agg(F.count_distinct("id").alias("collected"))
    )
    joined = posts.select("company", "id", "reply_count").join(collected, "id", "left")
    got = F.coalesce(F.col("collected"), F.lit(0)).cast("long")
    return joined.filter((F.col("reply_count") > 0) | (got > 0)).select(
        "company",
        "id",
        F.col("reply_count").alias("reported"),
        got.alias("collected"),
        F.when(F.col("reply_count") != 0, got / F.col("reply_count")).cast("double").alias("coverage"),
    )
