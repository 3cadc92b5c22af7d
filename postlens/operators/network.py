"""The network of replies and quotes: which posts are quoted, and whose posts draw attention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import quoted_id
from postlens.session import cut_lineage

# Share of an author's influence that comes from attention; the rest is the same for everyone.
DAMPING = 0.85
# Largest relative error of an author's influence.
TOLERANCE = 1e-9
# Steps of the solver in one job, between two tests of convergence.
STEPS_PER_JOB = 8


def quote_network(archive: DataFrame) -> DataFrame:
    """Per company and quoted post: distinct posts that quote it, and whether it was collected under any company.

    A quoting post without an id counts for nothing. Repeated fetches count once.
    """
    quotes = archive.select("company", "id", quoted_id("quote").alias("quoted_id"))
    quotes = quotes.filter(F.col("id").isNotNull() & F.col("quoted_id").isNotNull())
    counted = quotes.groupBy("company", "quoted_id").agg(F.count_distinct("id").alias("quotes"))
    collected = archive.filter(F.col("id").isNotNull()).select(F.col("id").alias("quoted_id"), F.lit(True).alias("found")).distinct()
    return counted.join(collected, "quoted_id", "left").select(
        "company", "quoted_id", "quotes", F.coalesce("found", F.lit(False)).alias("collected"))


def author_links(archive: DataFrame) -> DataFrame:
    """(source, target, links): how often posts of one author reply to or quote posts of another.

    A post belongs to its smallest author id, whatever the company. A pair of posts is one link, however often it was
    fetched and whether it is a reply, a quote or both. Posts of unknown authors and links to oneself don't count.
    """
    posts = archive.filter(F.col("id").isNotNull())
    authors = posts.groupBy("id").agg(F.min("user_id").alias("author")).filter(F.col("author").isNotNull())
    pairs = posts.select("id", F.explode(F.array("in_reply_to", quoted_id("quote"))).alias("to")).filter(F.col("to").isNotNull()).distinct()
    # Links of one author to one post are counted before the join, since a famous post draws many.
    by_author = pairs.join(authors, "id").groupBy(F.col("author").alias("source"), "to").agg(F.count("*").alias("links"))
    targets = authors.select(F.col("id").alias("to"), F.col("author").alias("target"))
    linked = by_author.join(targets, "to").filter(F.col("source") != F.col("target"))
    return linked.groupBy("source", "target").agg(F.sum("links").alias("links"))


def author_influence(archive: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Links received and influence of every author: attention from influential authors counts more.

    An author hands on ``damping`` of their influence to those whose posts they reply to or quote, in proportion to the
    links; what authors without such links hold is spread over everyone. Influence averages 1.
    """
    links = cut_lineage(author_links(archive))
    authors = cut_lineage(archive.filter(F.col("user_id").isNotNull()).select("user_id").distinct())
    given = links.groupBy("source").agg(F.sum("links").alias("given"))
    shares = cut_lineage(links.join(given, "source").select("source", "target", "links", (damping * F.col("links") / F.col("given")).alias("share")))
    standing = _standing(authors, shares, tolerance)
    # What is spread over everyone raises all authors alike, so it only scales their standing.
    totals = standing.agg(F.count("*").alias("authors"), F.sum("value").alias("value")).first()
    received = links.groupBy(F.col("target").alias("user_id")).agg(F.sum("links").alias("received"))
    return standing.join(received, "user_id", "left").select(
        "user_id", F.coalesce("received", F.lit(0)).cast("long").alias("received"),
        (F.col("value") * (totals.authors / totals.value if totals.authors else 1.0)).alias("influence"))


def _handed_on(authors: DataFrame, values: DataFrame, shares: DataFrame) -> DataFrame:
    """1 for each author, and what they get from the ``values`` of others."""
    got = values.join(shares, F.col("user_id") == F.col("source")).select(F.col("target").alias("user_id"), (F.col("value") * F.col("share")).alias("value"))
    own = authors.select("user_id", F.lit(1.0).alias("value"))
    return own.unionByName(got).groupBy("user_id").agg(F.sum("value").alias("value"))


def _standing(authors: DataFrame, shares: DataFrame, tolerance: float) -> DataFrame:
    """Solve value = 1 + the shares of others' values, by repetition from 1 upwards.

    Only links to authors who give links themselves lead any further, so only they take part in the repetition. Values
    grow towards the solution. Once no value grew by more than ``tolerance``, none is further from it than that
    part of itself.
    """
    givers = shares.select(F.col("source").alias("user_id")).distinct()
    inner = cut_lineage(shares.join(givers.withColumnRenamed("user_id", "target"), "target", "left_semi").select("source", "target", "share"))
    members = cut_lineage(inner.select(F.explode(F.array("source", "target")).alias("user_id")).distinct())
    values = members.select("user_id", F.lit(1.0).alias("value"))
    while True:
        later = values
        for _ in range(STEPS_PER_JOB):
            later = _handed_on(members, later, inner)
        later = cut_lineage(later)
        before = values.withColumnRenamed("value", "before")
        growth = later.join(before, "user_id").agg(F.max(F.col("value") - F.col("before"))).first()[0]
        values = later
        if (growth or 0.0) <= tolerance:
            break
    # Givers outside the repetition receive nothing, so their value is 1.
    known = givers.join(values, "user_id", "left").select("user_id", F.coalesce("value", F.lit(1.0)).alias("value"))
    return cut_lineage(_handed_on(authors, known, shares))
