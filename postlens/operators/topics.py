"""Conversation topics: learn words that mark them from tagged posts, and give untagged posts the likeliest one.

The model is a table of words. Each word has a weight for each topic: the logarithm of how much more often posts
of that topic hold it than posts of all topics do, or 0 where chance may be the cause. A post gets the topic whose
weights add up highest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import is_blank, words
from postlens.operators.warehouse import with_normalized
from postlens.session import cut_lineage

# One tagged post in this many is kept out of learning, to measure accuracy.
HELD_OUT_SHARE = 10
# Posts added to both sides of a word's ratio, so that it stays finite.
PRIOR_POSTS = 2.0
# Deviance (twice the log-likelihood ratio) that chance exceeds about once in 400 words.
CHANCE_DEVIANCE = 9.0
# Subjects looked for when posts have no topics, and how they are grouped.
SUBJECTS = 12
WORD_BUCKETS = 1 << 14
GROUPING_ROUNDS = 20


def post_words(archive: DataFrame) -> DataFrame:
    """(id, said, words): the distinct words in all texts and hashtags of a post, companies merged.

    ``said`` is false when every text of the post is null or blank; such a post has no words.
    """
    said = ~is_blank("text")
    own = F.when(said, F.concat(words("text"), F.coalesce(words(F.array_join("hashtags", " ")), F.array())))
    # Repeated fetches are combined before their words meet.
    rows = archive.filter(F.col("id").isNotNull()).select("id", said.alias("said"), F.array_sort(F.array_distinct(own)).alias("own")).distinct()
    return rows.groupBy("id").agg(
        F.max("said").alias("said"), F.array_distinct(F.flatten(F.collect_set("own"))).alias("words"))


def post_tags(topics: DataFrame) -> DataFrame:
    """(id, topic): the smallest normalized topic of each tagged post."""
    rows = with_normalized(topics.select("id", F.col("topic").alias("raw")), "raw", "topic")
    return rows.filter(F.col("topic").isNotNull() & F.col("id").isNotNull()).groupBy("id").agg(F.min("topic").alias("topic"))


def held_out() -> Column:
    """True for the posts kept out of learning, chosen by id."""
    return F.pmod(F.xxhash64("id"), F.lit(HELD_OUT_SHARE)) == 0


def _weight(posts: Column, expected: Column) -> Column:
    """Logarithm of posts that hold a word over those expected, or 0 if they differ no more than by chance."""
    deviance = 2 * (F.when(posts > 0, posts * F.log(posts / expected)).otherwise(0.0) - posts + expected)
    return F.when(deviance > CHANCE_DEVIANCE, F.log((posts + PRIOR_POSTS) / (expected + PRIOR_POSTS))).otherwise(0.0)


def learn_topics(tagged: DataFrame) -> DataFrame:
    """The model: (word, weights, topics), with one weight per topic, from (id, words, topic) rows.

    Topics weigh the same, however many posts they have. One row without a word lists the topics, so that they are known
    even if no post has words. Without tagged posts the model is empty.
    """
    sizes = {x.topic: x["count"] for x in tagged.groupBy("topic").count().collect()}
    topics = sorted(sizes)
    names = F.array(*map(F.lit, topics)).cast("array<string>")
    counts = tagged.select("topic", F.explode("words").alias("word")).groupBy("word", "topic").agg(F.count("*").alias("posts"))
    held = counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("topic", "posts"))).alias("held"))
    posts = [F.coalesce(F.try_element_at("held", F.lit(x)), F.lit(0)) for x in topics]
    usual = sum((n / sizes[x] for x, n in zip(topics, posts)), F.lit(0.0)) / max(len(topics), 1)
    weights = [_weight(n, sizes[x] * F.col("usual")) for x, n in zip(topics, posts)]
    known = held.withColumn("usual", usual).select("word", F.array(*weights).cast("array<double>").alias("weights"), F.lit(None).cast("array<string>").alias("topics"))
    known = known.filter(F.exists("weights", lambda x: x != 0))
    listed = tagged.sparkSession.range(1 if topics else 0).select(
        F.lit(None).cast("string").alias("word"), F.lit(None).cast("array<double>").alias("weights"), names.alias("topics"))
    return known.unionByName(listed)


def save_topics(model: DataFrame, path: str) -> None:
    """Store a model, replacing one at the same place."""
    model.write.mode("overwrite").parquet(path)


def load_topics(spark: SparkSession, path: str) -> DataFrame:
    """A stored model."""
    return spark.read.schema("word string, weights array<double>, topics array<string>").parquet(path)


def assign_topics(model: DataFrame, posts: DataFrame) -> DataFrame:
    """(id, topic, confidence) of (id, said, words) rows, ids being distinct.

    Confidence is the topic's probability if all topics are equally common. Posts whose words say nothing get the
    first topic at a low confidence. Both are null for posts that say nothing at all, and without topics.
    """
    listed = model.filter(F.col("topics").isNotNull()).first()
    if listed is None:
        return posts.select("id", F.lit(None).cast("string").alias("topic"), F.lit(None).cast("double").alias("confidence"))
    topics = listed.topics
    spoken = posts.select("id", F.explode("words").alias("word")).join(model.filter(F.col("word").isNotNull()).select("word", "weights"), "word")
    sums = spoken.groupBy("id").agg(*(F.sum(F.get("weights", i)).alias(f"weight{i}") for i in range(len(topics))))
    scored = posts.select("id", "said").join(sums, "id", "left").select(
        "id", "said", F.array(*(F.coalesce(f"weight{i}", F.lit(0.0)) for i in range(len(topics)))).alias("scores"))
    best = F.array_max("scores")
    share = 1 / F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    topic = F.get(F.array(*map(F.lit, topics)), (F.array_position("scores", best) - 1).cast("int"))
    return scored.select("id", F.when(F.col("said"), topic).alias("topic"), F.when(F.col("said"), share).alias("confidence"))


def topic_accuracy(model: DataFrame, tagged: DataFrame) -> DataFrame:
    """Per topic, the tagged posts with words and how many of them the model gives their own topic."""
    given = assign_topics(model, tagged).filter(F.col("topic").isNotNull()).select("id", F.col("topic").alias("given"))
    return tagged.select("id", "topic").join(given, "id").groupBy("topic").agg(
        F.count("*").alias("posts"), F.count_if(F.col("topic") == F.col("given")).alias("right"))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tagged posts to learn from and to measure accuracy with."""
    return tagged.filter(~held_out()), tagged.filter(held_out())


def discover_subjects(posts: DataFrame, subjects: int = SUBJECTS, seed: int = 7) -> DataFrame:
    """A model as ``learn_topics`` makes it, whose topics are groups of posts with like words, numbered from 0.

    Posts, (id, said, words) rows, are grouped by the angle between their words, rare ones counting more. The model then
    says what marks each group. Without posts that have words it is empty.
    """
    spoken = posts.filter(F.size("words") > 0)
    if spoken.isEmpty():
        return learn_topics(spoken.withColumn("topic", F.lit("0")))
    steps = [HashingTF(inputCol="words", outputCol="held", numFeatures=WORD_BUCKETS, binary=True), IDF(inputCol="held", outputCol="rare"),
             Normalizer(inputCol="rare", outputCol="features")]
    prepared = cut_lineage(Pipeline(stages=steps).fit(spoken).transform(spoken).select("id", "words", "features"))
    groups = KMeans(k=subjects, seed=seed, distanceMeasure="cosine", maxIter=GROUPING_ROUNDS, initSteps=5, predictionCol="group").fit(prepared)
    return learn_topics(groups.transform(prepared).select("id", "words", F.col("group").cast("string").alias("topic")))


def typical_words(model: DataFrame, count: int = 20) -> DataFrame:
    """(topic, rank, word, weight): the words that mark each topic most."""
    listed = model.filter(F.col("topics").isNotNull()).select(F.col("topics").alias("names"))
    weights = model.filter(F.col("word").isNotNull()).select("word", F.posexplode("weights").alias("place", "weight")).filter(F.col("weight") > 0)
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.col("weight").desc(), "word"))
    top = weights.withColumn("rank", rank).filter(F.col("rank") <= count)
    return top.join(F.broadcast(listed)).select(F.get("names", F.col("place")).alias("topic"), "rank", "word", "weight")
