"""Warehouse: enrich scored posts with location, topic and sentiment, and split them into the
five related tables (tuits, users, ubicaciones, temas_conversacion, sentimientos)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import normalize_name
from postlens.operators.dedup import dedup_posts_by_id
from postlens.operators.scoring import latest_sentiment_per_post
from postlens.schemas import ARCHIVE_COLUMNS
from postlens.session import path_exists

WAREHOUSE_TABLES = ("tuits", "users", "ubicaciones", "temas_conversacion", "sentimientos")


def surrogate_key(*cols) -> Column:
    """Stable string key of a natural key: MD5 of its parts; null when the first part is null."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    key = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    return F.when(parts[0].isNull(), F.lit(None).cast("string")).otherwise(key)


def join_location(archive: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join on post id alone; each matching location row gives one output row."""
    loc = locations.select("id", "location_name")
    return archive.join(loc, "id", "left").select(*ARCHIVE_COLUMNS, "location_name")


def join_topic(archive: DataFrame, topics: DataFrame) -> DataFrame:
    """Left join on post id alone; each matching topic row gives one output row."""
    top = topics.select("id", "topic")
    return archive.join(top, "id", "left").select(*ARCHIVE_COLUMNS, "topic")


def matchable(value: Column, *others: Column) -> Column:
    """``value`` as a key for a left join on text: where it is missing, a text made of the other columns.

    Rows without a value match nothing, but under one key they would all meet in one task. The join must still ask
    that the value is there.
    """
    return F.coalesce(value, F.xxhash64(*others).cast("string"))


def with_normalized(df: DataFrame, raw_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the normalized form of ``raw_col``, computed once per distinct spelling.

    Spellings repeat across many rows, so the normaliser (whose NFC step runs in Python) sees
    only the distinct values; the mapping is joined back on the raw value. Spark broadcasts the
    mapping when its measured size is under the broadcast threshold, else sort-merges.
    """
    spellings = df.select(F.col(raw_col).alias("_raw")).filter(F.col("_raw").isNotNull()).distinct()
    mapping = spellings.select("_raw", normalize_name(F.col("_raw")).alias(out_col))
    key = matchable(df[raw_col], *[df[c] for c in df.columns])
    return df.join(mapping, (key == mapping["_raw"]) & df[raw_col].isNotNull(), "left").drop("_raw")


def _normalized_dim(df: DataFrame, raw_col: str, out_col: str) -> DataFrame:
    rows = with_normalized(df.select("id", F.col(raw_col).alias("raw")), "raw", out_col)
    return rows.filter(F.col(out_col).isNotNull()).groupBy(out_col).agg(
        F.count_distinct("id").alias("posts"), F.count_distinct("raw").alias("variants")
    )


def build_locations_dim(locations: DataFrame) -> DataFrame:
    """One row per normalized location name: distinct posts and raw spellings merged into it."""
    return _normalized_dim(locations, "location_name", "location_name")


def build_topics_dim(topics: DataFrame) -> DataFrame:
    """One row per normalized topic: distinct posts and raw spellings merged into it."""
    return _normalized_dim(topics, "topic", "topic")


def build_users_dim(archive: DataFrame) -> DataFrame:
    """One row per author: current handle and location, handle count, posts, first and last post.

    The current handle comes from the latest post (ties: latest fetch, then greatest handle).
    All measures are partial aggregates, so the busiest account is combined map-side.
    """
    rows = archive.filter(F.col("user_id").isNotNull())
    current = F.max_by(
        F.struct("username", "location"), F.struct("created_at_datetime", "fetched_at", "username")
    )
    return rows.groupBy("user_id").agg(
        current.alias("cur"),
        F.count_distinct("username").alias("handles"),
        F.count_distinct("id").alias("posts"),
        F.min("created_at_datetime").alias("first_post"),
        F.max("created_at_datetime").alias("last_post"),
    ).select(
        "user_id",
        F.col("cur.username").alias("username"),
        F.col("cur.location").alias("location"),
        "handles",
        "posts",
        "first_post",
        "last_post",
    )


def _smallest_normalized(df: DataFrame, raw_col: str, out_col: str) -> DataFrame:
    """Per post id, the smallest normalized value among its rows (any company)."""
    rows = with_normalized(df.select("id", F.col(raw_col).alias("raw")), "raw", "v")
    return rows.groupBy("id").agg(F.min("v").alias(out_col))


def warehouse_tuits(
    archive: DataFrame,
    locations: DataFrame,
    topics: DataFrame,
    model_scores: DataFrame,
    companies: Iterable[str] | None = None,
) -> DataFrame:
    """The tuits table for the given companies (all when None), keyed by (company, id).

    Scored ids come from each company's model runs with stored scores; the sentiment is the
    latest such run. Archive columns come from the surviving fetch of that company's post
    (all null when the archive lacks it). Location and topic are the smallest normalized
    name per id. Every join is on post id against a table reduced to one row per key.
    """
    scores = model_scores
    posts = archive
    if companies is not None:
        chosen = sorted(set(companies))
        scores = scores.filter(F.col("company").isin(chosen))
        posts = posts.filter(F.col("company").isin(chosen))
    sentiment = latest_sentiment_per_post(scores).select(
        "company", "id", F.col("label").alias("Sentimiento"), F.col("polarity").alias("Polaridad")
    )
    survivors = dedup_posts_by_id(posts)
    loc = _smallest_normalized(locations, "location_name", "location_name")
    top = _smallest_normalized(topics, "topic", "topic")
    joined = (
        sentiment.join(survivors, ["company", "id"], "left")
        .join(loc, "id", "left")
        .join(top, "id", "left")
    )
    return joined.select(
        *ARCHIVE_COLUMNS,
        "location_name",
        "topic",
        "Sentimiento",
        "Polaridad",
        surrogate_key("user_id").alias("user_key"),
        surrogate_key("location_name").alias("location_key"),
        surrogate_key("topic").alias("topic_key"),
        surrogate_key("Sentimiento").alias("sentiment_key"),
    )


def warehouse_dimensions(tuits: DataFrame, users_dim: DataFrame) -> dict[str, DataFrame]:
    """The four dimension tables, per company, holding exactly the keys its tuits use."""
    users = (
        tuits.filter(F.col("user_key").isNotNull())
        .select("company", "user_id", "user_key")
        .distinct()
        .join(users_dim, "user_id")
        .select("company", "user_key", "user_id", "username", "location", "handles", "posts", "first_post", "last_post")
    )

    def dim(key: str, value: str) -> DataFrame:
        return tuits.filter(F.col(key).isNotNull()).select("company", key, value).distinct()

    return {
        "users": users,
        "ubicaciones": dim("location_key", "location_name"),
        "temas_conversacion": dim("topic_key", "topic"),
        "sentimientos": dim("sentiment_key", "Sentimiento").withColumnRenamed("Sentimiento", "label"),
    }


def write_warehouse(tables: dict[str, DataFrame], root: str, companies: Iterable[str] | None = None) -> None:
    """Write each table under ``root/<name>``, partitioned by company, in place of the last load of ``companies``.

    Other companies keep theirs; without a list, the whole table is replaced. A company without rows ends up
    with none, even if its last load had some.
    """
    for name, df in tables.items():
        spark, path = df.sparkSession, f"{root.rstrip('/')}/{name}"
        if companies is None:
            df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("company").parquet(path)
            continue
        before = _company_files(df, root, name, companies)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("company").parquet(path)
        # Dynamic overwriting leaves alone what has no new rows, so a load that became empty is still there.
        stale = {company for company, _ in before & _company_files(df, root, name, companies)} if before else ()
        for company in stale:
            folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(company)
            df.drop("company").limit(0).write.mode("overwrite").parquet(f"{path}/company={folder}")


def _company_files(df: DataFrame, root: str, name: str, companies: Iterable[str]) -> set[tuple[str, str]]:
    """(company, file) of all files with rows of the companies in a written table."""
    if not path_exists(df.sparkSession, f"{root.rstrip('/')}/{name}"):
        return set()
    rows = read_warehouse(df.sparkSession, root, name).filter(F.col("company").isin(list(companies)))
    return {tuple(x) for x in rows.select("company", "_metadata.file_path").distinct().collect()}


def read_warehouse(spark, root: str, name: str) -> DataFrame:
    """One warehouse table as written under ``root``, all company partitions. Company names stay text."""
    path = f"{root.rstrip('/')}/{name}"
    found = spark.read.parquet(path).schema
    named = T.StructType([T.StructField(x.name, T.StringType()) if x.name == "company" else x for x in found])
    return spark.read.schema(named).parquet(path)


def join_users(tuits: DataFrame, users: DataFrame) -> DataFrame:
    """Each post's author through its user key: username and location of the users row."""
    u = users.select("company", "user_key", F.col("username").alias("u_name"), F.col("location").alias("u_loc"))
    return tuits.join(u, ["company", "user_key"], "left").select(
        "company",
        "id",
        "user_id",
        F.col("u_name").alias("username"),
        F.col("u_loc").alias("user_location"),
    )


def join_sentiment_dim(tuits: DataFrame, sentimientos: DataFrame) -> DataFrame:
    """Each post's sentiment key resolved to its label.

    The sentiment dimension holds at most one row per label value of the rule (three) per
    company, so broadcasting it is safe at any data size.
    """
    dim = sentimientos.select("company", "sentiment_key", "label")
    return tuits.join(F.broadcast(dim), ["company", "sentiment_key"], "left").select(
        "company", "id", "sentiment_key", "label"
    )
