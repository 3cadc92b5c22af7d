"""Reports over posts and the warehouse: activity, topics, sentiment, locations, company
roll-ups, trends, top-k lists, percentiles and author histories.

Aggregations are partial (map-side combined) before their shuffle; windows only run over
already aggregated rows, and top-k windows let Spark limit each partition before shuffling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from postlens.operators.warehouse import build_users_dim


def _restrict(df: DataFrame, companies: Iterable[str] | None) -> DataFrame:
    if companies is None:
        return df
    return df.filter(F.col("company").isin(sorted(set(companies))))


def usable_polarity() -> Column:
    """Polaridad when it is a number (neither null nor NaN), else null."""
    pol = F.col("Polaridad")
    return F.when(~F.isnan(pol), pol)


def mean_polarity() -> Column:
    """Mean of the numeric polarities of a group (null and NaN skipped)."""
    return F.avg(usable_polarity())


def label_counts() -> list[Column]:
    """Rows per sentiment label, as positivo, neutral and negativo columns."""
    s = F.col("Sentimiento")
    return [
        F.count_if(s == POSITIVE).alias("positivo"),
        F.count_if(s == NEUTRAL).alias("neutral"),
        F.count_if(s == NEGATIVE).alias("negativo"),
    ]


def engagement() -> Column:
    """Likes, retweets, replies and quotes of a post added together."""
    return F.col("favorite_count") + F.col("retweet_count") + F.col("reply_count") + F.col("quote_count")


def _share(count_col: str, *part: str) -> Column:
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*part))


def report_daily_activity(posts: DataFrame, companies: Iterable[str] | None = None) -> DataFrame:
    """Posts, authors and engagement sums per company and creation day."""
    rows = _restrict(posts, companies).filter(F.col("created_at_datetime").isNotNull())
    return rows.groupBy("company", F.to_date("created_at_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.sum("favorite_count").cast("long").alias("favorites"),
        F.sum("retweet_count").cast("long").alias("retweets"),
        F.sum("reply_count").cast("long").alias("replies"),
        F.sum("quote_count").cast("long").alias("quotes"),
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("views"),
    )


def report_topics(tuits: DataFrame) -> DataFrame:
    """Posts, share and mean polarity per company and topic (null topic is its own group)."""
    counted = tuits.groupBy("company", "topic").agg(
        F.count(F.lit(1)).alias("posts"), mean_polarity().alias("mean_polarity")
    )
    return counted.select("company", "topic", "posts", _share("posts", "company").alias("share"), "mean_polarity")


def report_sentiment(tuits: DataFrame) -> DataFrame:
    """Posts, share and mean polarity per company and sentiment label.

    Polarity adds the neutral score, so purely neutral text scores near +1: the mean is not a
    measure of positivity.
    """
    counted = tuits.groupBy("company", "Sentimiento").agg(
        F.count(F.lit(1)).alias("posts"), mean_polarity().alias("mean_polarity")
    )
    return counted.select(
        "company", "Sentimiento", "posts", _share("posts", "company").alias("share"), "mean_polarity"
    )


def report_locations(tuits: DataFrame, companies: Iterable[str] | None = None) -> DataFrame:
    """Posts, authors and label counts per location name, across companies."""
    return _restrict(tuits, companies).groupBy("location_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        *label_counts(),
    )


def report_company_rollup(tuits: DataFrame) -> DataFrame:
    """One row per company and one total row (company null, all_companies true).

    A roll-up on company: authors in the total are distinct across companies, not summed.
    """
    rolled = tuits.rollup("company").agg(
        F.grouping("company").alias("g"),
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        *label_counts(),
        mean_polarity().alias("mean_polarity"),
    )
    return rolled.select(
        F.when(F.col("g") == 0, F.col("company")).alias("company"),
        (F.col("g") == 1).alias("all_companies"),
        "posts",
        "authors",
        "positivo",
        "neutral",
        "negativo",
        "mean_polarity",
    )


def sentiment_daily_trend(tuits: DataFrame) -> DataFrame:
    """Daily label counts and mean polarity per company, with a trailing seven-day mean.

    Rows are first reduced to one per company and day (sums and counts), and the seven-day
    mean is a range window over those daily rows: a mean over posts, not over daily means.
    """
    rows = tuits.filter(F.col("created_at_datetime").isNotNull())
    pol = usable_polarity()
    daily = rows.groupBy("company", F.to_date("created_at_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        *label_counts(),
        F.sum(pol).alias("pol_sum"),
        F.count(pol).alias("pol_n"),
    )
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("company").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "company",
        "day",
        "posts",
        "positivo",
        "neutral",
        "negativo",
        (F.col("pol_sum") / F.when(F.col("pol_n") > 0, F.col("pol_n"))).alias("mean_polarity"),
        (
            F.sum("pol_sum").over(trailing) / F.when(F.sum("pol_n").over(trailing) > 0, F.sum("pol_n").over(trailing))
        ).alias("mean_polarity_7d"),
    )


def _top_k(df: DataFrame, k: int, order: list[Column], part: str = "company") -> DataFrame:
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most used lower-cased hashtags per company; a post counts once per tag."""
    tags = posts.select(
        "company", F.explode(F.array_distinct(F.transform("hashtags", lambda t: F.lower(t)))).alias("tag")
    ).filter(F.col("tag").isNotNull() & (F.col("tag") != ""))
    counted = tags.groupBy("company", "tag").agg(F.count(F.lit(1)).alias("posts"))
    return _top_k(counted, k, [F.col("posts").desc(), F.col("tag").asc()]).select("company", "rank", "tag", "posts")


def top_authors_by_engagement(posts: DataFrame, archive: DataFrame, k: int = 10) -> DataFrame:
    """The k authors per company whose posts drew the most engagement (ties: smaller user_id).

    Handles come from the users dimension, built only over the archive rows of the chosen
    authors: the chosen ids (at most k per company) are broadcast to filter the archive first.
    """
    per_author = posts.filter(F.col("user_id").isNotNull()).groupBy("company", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(engagement()).cast("long").alias("engagement")
    )
    top = _top_k(per_author, k, [F.col("engagement").desc(), F.col("user_id").asc()])
    chosen = top.select("user_id").distinct()
    names = build_users_dim(archive.join(F.broadcast(chosen), "user_id", "left_semi")).select("user_id", "username")
    return top.join(names, "user_id", "left").select("company", "rank", "user_id", "username", "posts", "engagement")


def engagement_top_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k posts per company with the most engagement (ties: larger id)."""
    scored = posts.withColumn("engagement", engagement().cast("long"))
    return _top_k(scored, k, [F.col("engagement").desc(), F.col("id").desc()]).select(
        "company", "rank", "id", "user_id", "created_at_datetime", "engagement", "view_count"
    )


# Rank accuracy of the percentile sketch: relative rank error about 1 / ACCURACY.
PERCENTILE_ACCURACY = 10_000


def engagement_percentiles(posts: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of likes per post per company (a mergeable sketch)."""
    q = F.percentile_approx("favorite_count", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return posts.groupBy("company").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "company",
        "posts",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def polarity_percentiles(tuits: DataFrame) -> DataFrame:
    """Approximate p10, p50 and p90 of polarity per company over numeric polarities."""
    rows = tuits.filter(F.col("Polaridad").isNotNull() & ~F.isnan("Polaridad"))
    q = F.percentile_approx("Polaridad", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return rows.groupBy("company").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "company", "posts", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_authors(archive: DataFrame) -> DataFrame:
    """Rows and an estimate of distinct authors per company and UTC month."""
    rows = archive.filter(F.col("user_id").isNotNull())
    return rows.groupBy("company", F.date_format("created_at_datetime", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("user_id", DISTINCT_RSD).alias("authors")
    )


def user_handle_history(archive: DataFrame) -> DataFrame:
    """For authors seen under two or more handles: each handle's period, posts and successor.

    Rows are reduced to one per (user_id, handle) before the per-author window, so the busiest
    account contributes only as many window rows as it has handles.
    """
    rows = archive.filter(F.col("user_id").isNotNull() & F.col("username").isNotNull())
    handles = rows.groupBy("user_id", "username").agg(
        F.min("created_at_datetime").alias("first_seen"),
        F.max("created_at_datetime").alias("last_seen"),
        F.count_distinct("id").alias("posts"),
    )
    per_user = Window.partitionBy("user_id")
    ordered = per_user.orderBy(F.col("first_seen").asc_nulls_last(), F.col("username").asc())
    return (
        handles.withColumn("n_handles", F.count(F.lit(1)).over(per_user))
        .filter(F.col("n_handles") >= 2)
        .withColumn("next_username", F.lead("username").over(ordered))
        .select("user_id", "username", "first_seen", "last_seen", "posts", "next_username")
    )


def new_authors_weekly(posts: DataFrame) -> DataFrame:
    """Authors posting about a company for the first time, per ISO week (Monday start, UTC)."""
    first = posts.filter(F.col("user_id").isNotNull()).groupBy("company", "user_id").agg(
        F.min("created_at_datetime").alias("first_post")
    )
    return first.filter(F.col("first_post").isNotNull()).groupBy(
        "company", F.to_date(F.date_trunc("week", "first_post")).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("new_authors"))


def hashtag_sentiment(tuits: DataFrame, posts: DataFrame) -> DataFrame:
    """Label counts and mean polarity per company and lower-cased hashtag of warehouse posts.

    Tags come from each post's surviving fetch (a post counts once per tag); the tag rows are
    a partial aggregation keyed by (company, tag), so a tag used by a third of all posts is
    combined map-side.
    """
    tags = posts.select(
        "company", "id", F.explode(F.array_distinct(F.transform("hashtags", lambda t: F.lower(t)))).alias("tag")
    ).filter(F.col("tag").isNotNull() & (F.col("tag") != ""))
    scored = tuits.select("company", "id", "Sentimiento", "Polaridad")
    return tags.join(scored, ["company", "id"]).groupBy("company", "tag").agg(
        F.count(F.lit(1)).alias("posts"), *label_counts(), mean_polarity().alias("mean_polarity")
    )


def engagement_by_hour(posts: DataFrame) -> DataFrame:
    """Posts and engagement per company and UTC hour of day of creation (0-23)."""
    rows = posts.filter(F.col("created_at_datetime").isNotNull())
    return rows.groupBy("company", F.hour("created_at_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(engagement()).cast("long").alias("engagement"),
        F.avg(engagement()).alias("mean_engagement"),
    )


def topic_sentiment_matrix(tuits: DataFrame) -> DataFrame:
    """Posts per company and topic split by label, one column per label (a pivot with the
    label values listed, so Spark needs no extra pass to find them)."""
    return (
        tuits.groupBy("company", "topic")
        .pivot("Sentimiento", ["Positivo", "Neutral", "Negativo"])
        .agg(F.count(F.lit(1)))
        .select(
            "company",
            "topic",
            F.coalesce(F.col("Positivo"), F.lit(0)).alias("positivo"),
            F.coalesce(F.col("Neutral"), F.lit(0)).alias("neutral"),
            F.coalesce(F.col("Negativo"), F.lit(0)).alias("negativo"),
        )
    )


def author_company_overlap(posts: DataFrame) -> DataFrame:
    """Authors posting about two or more companies: one row per author and company.

    Posts are first counted per (user_id, company), so the window per author sees at most one
    row per tracked company, however many posts the author wrote.
    """
    counted = posts.filter(F.col("user_id").isNotNull()).groupBy("user_id", "company").agg(
        F.count(F.lit(1)).alias("posts")
    )
    per_author = Window.partitionBy("user_id")
    return (
        counted.withColumn("companies", F.count(F.lit(1)).over(per_author))
        .filter(F.col("companies") >= 2)
        .select("user_id", "company", "posts", "companies")
    )


def reply_sentiment_flow(tuits: DataFrame) -> DataFrame:
    """Replies per company by their label and the label of their parent, when both are
    warehouse posts of the same company; the parent side is one row per (company, id)."""
    replies = tuits.filter(F.col("in_reply_to").isNotNull()).select(
        "company", F.col("in_reply_to").alias("parent_id"), F.col("Sentimiento").alias("reply_label")
    )
    parents = tuits.select("company", F.col("id").alias("parent_id"), F.col("Sentimiento").alias("parent_label"))
    return replies.join(parents, ["company", "parent_id"]).groupBy("company", "parent_label", "reply_label").agg(
        F.count(F.lit(1)).alias("replies")
    )


def location_daily_trend(tuits: DataFrame) -> DataFrame:
    """Posts and mean polarity per location name and UTC creation day, across companies."""
    rows = tuits.filter(F.col("created_at_datetime").isNotNull())
    return rows.groupBy("location_name", F.to_date("created_at_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), mean_polarity().alias("mean_polarity")
    )


def author_sentiment_profile(tuits: DataFrame) -> DataFrame:
    """Label counts and mean polarity per company and author of warehouse posts.

    A partial aggregation by (company, user_id): the busiest account is combined map-side.
    """
    return tuits.filter(F.col("user_id").isNotNull()).groupBy("company", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), *label_counts(), mean_polarity().alias("mean_polarity")
    )


def weekly_views(posts: DataFrame) -> DataFrame:
    """Posts with a view count and their mean views per company and ISO week (Monday, UTC)."""
    rows = posts.filter(F.col("view_count").isNotNull() & F.col("created_at_datetime").isNotNull())
    return rows.groupBy("company", F.to_date(F.date_trunc("week", "created_at_datetime")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("view_count").cast("long").alias("views"),
        F.avg("view_count").alias("mean_views"),
    )
