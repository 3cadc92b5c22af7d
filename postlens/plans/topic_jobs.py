"""Topic jobs: give untagged posts a conversation topic, or find subjects without any tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import topics as ops
from postlens.plans.inputs import archive, shared
from postlens.session import fresh_path
from postlens.sources.tables import read_table


def predict_missing_topics(spark: SparkSession, root: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Topic and confidence of every archived post that the external tagger left out.

    A model is learned from nine tenths of the tagged posts, measured on the rest (``out/accuracy``, posts and right
    answers per topic), then learned again from all and saved (``out/model``). With ``model_path``, a model saved by an
    earlier run is used as it is.
    """
    tags = ops.post_tags(read_table(spark, root, "post_topics"))
    posts = shared(ops.post_words(archive(spark, root)).join(tags, "id", "left"))
    untagged, tagged = posts.filter(F.col("topic").isNull()), posts.filter(F.col("topic").isNotNull())
    if model_path is None:
        out = out or fresh_path(spark, "topics")
        learned, kept_out = ops.split_tagged(tagged)
        ops.topic_accuracy(shared(ops.learn_topics(learned)), kept_out).write.mode("overwrite").parquet(f"{out}/accuracy")
        model_path = f"{out}/model"
        ops.save_topics(ops.learn_topics(tagged), model_path)
    return ops.assign_topics(ops.load_topics(spark, model_path), untagged)


def discover_topics(spark: SparkSession, root: str, out: str | None = None, subjects: int = ops.SUBJECTS) -> DataFrame:
    """The subject of every archived post, found from the words of all posts without any tags.

    Saves the learned subjects (``out/model``) and the words most typical of each (``out/words``).
    """
    out = out or fresh_path(spark, "subjects")
    posts = shared(ops.post_words(archive(spark, root).drop("hashtags").withColumn("hashtags", F.array().cast("array<string>"))))
    ops.save_topics(ops.discover_subjects(posts, subjects), f"{out}/model")
    model = ops.load_topics(spark, f"{out}/model")
    ops.typical_words(model).write.mode("overwrite").parquet(f"{out}/words")
    given = ops.assign_topics(model, posts.withColumn("said", F.size("words") > 0))
    return given.select("id", F.col("topic").cast("int").alias("subject"), F.col("confidence").alias("weight"))
