"""Fill gaps in what is known about posts: where they were written, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import parse_created_at
from postlens.operators.warehouse import matchable, with_normalized
from postlens.session import cut_lineage


def fill_missing_locations(archive: DataFrame, locations: DataFrame) -> DataFrame:
    """For each post that has no location: the one most posts with the same profile location have.

    ``profile`` is the smallest normalized location that the author stated in any fetch of the post. ``support`` counts
    the posts with that profile placed under ``location_name``, and ``share`` relates them to all placed posts with it.
    Names are compared without regard to case and white space; the smallest name wins a tie.
    """
    stated = with_normalized(archive.filter(F.col("id").isNotNull()).select("id", "location"), "location", "profile")
    posts = stated.groupBy("id").agg(F.min("profile").alias("profile"))
    names = with_normalized(locations.select("id", "location_name"), "location_name", "name").filter(F.col("name").isNotNull())
    posts = cut_lineage(posts.join(names.groupBy("id").agg(F.collect_set("name").alias("names")), "id", "left"))
    placed = posts.filter(F.col("names").isNotNull() & F.col("profile").isNotNull())
    counted = placed.select("profile", F.explode("names").alias("name")).groupBy("profile", "name").agg(F.count("*").alias("support"))
    best = counted.groupBy("profile").agg(F.min_by(F.struct("name", "support"), F.struct(-F.col("support"), F.col("name"))).alias("best"))
    known = best.join(placed.groupBy("profile").agg(F.count("*").alias("placed")), "profile")
    known = known.withColumnRenamed("profile", "known_profile")
    same = (matchable(F.col("profile"), F.col("id")) == F.col("known_profile")) & F.col("profile").isNotNull()
    return posts.filter(F.col("names").isNull()).join(known, same, "left").select(
        "id", "profile", F.col("best.name").alias("location_name"), F.coalesce("best.support", F.lit(0)).alias("support"),
        (F.col("best.support") / F.col("placed")).alias("share"))


def creation_bounds(raw: DataFrame) -> DataFrame:
    """(id, created_from, created_to) of posts that have a fetch without a readable creation time.

    Both are the earliest creation time of the post's other fetches, if any has one. Otherwise they are those of the nearest
    smaller and greater ids, since ids grow with creation time; null where there is none.
    """
    created = parse_created_at(F.col("created_at"))
    points = raw.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min(created).alias("created"), F.max(created.isNull()).alias("undated"))
    # Ranges of ids are searched side by side; the nearest times outside a range come from its neighbours' first and last.
    ranges = cut_lineage(cut_lineage(points).repartitionByRange("id").withColumn("id_range", F.spark_partition_id()))
    dated = F.when(F.col("created").isNotNull(), F.col("id"))
    edges = ranges.groupBy("id_range").agg(F.min_by("created", dated).alias("first"), F.max_by("created", dated).alias("last"))

    def nearest(column: str, ranged: bool, order: Column) -> Column:
        window = Window.partitionBy("id_range") if ranged else Window  # there is one row per range
        return F.last(column, True).over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    edges = edges.select("id_range", nearest("last", False, F.col("id_range")).alias("earlier"), nearest("first", False, F.col("id_range").desc()).alias("later"))
    near = ranges.withColumn("before", nearest("created", True, F.col("id"))).withColumn("after", nearest("created", True, F.col("id").desc()))
    return near.filter("undated").join(edges, "id_range").select(
        "id", F.coalesce("created", "before", "earlier").alias("created_from"), F.coalesce("created", "after", "later").alias("created_to"))
