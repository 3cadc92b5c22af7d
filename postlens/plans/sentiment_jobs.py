"""Sentiment jobs: score archived posts on the workers, write labelled CSVs and rejects, and
reconcile stored model runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.scorers import Scorer, make_scorer
from postlens.operators import scoring as ops
from postlens.plans.inputs import archive
from postlens.schemas import MODEL_SCORES
from postlens.session import configure, fresh_path, path_exists
from postlens.sources import csv as csv_io
from postlens.sources.tables import read_table

# Session setting naming the scorer: 'checksum' (stand-in), 'checksum-pandas' or 'model[:<name>]'.
SCORER_SETTING = "postlens.scorer"
PREVIEW_COMPANY = "lumetra"
PREVIEW_ROWS = 100
MERGE_COMPANY = "lumetra"


def session_scorer(spark: SparkSession, scorer: Scorer | str | None = None) -> Scorer:
    """The scorer given, else the one the session setting names (checksum by default)."""
    if scorer is not None:
        return make_scorer(scorer)
    return make_scorer(spark.conf.get(SCORER_SETTING, "checksum"))


def sentiment_job_strict(spark: SparkSession, root: str, out: str | None = None, scorer=None) -> DataFrame:
    """Score every archived post once, write one CSV per company and the rejects table.

    The model pass writes every scored row, with its error, to storage once; the labelled
    rows, the rejects and the CSV files are all read from that table, so neither a second
    action nor a lost executor runs the model again on finished work.
    """
    out = out or fresh_path(spark, "sentiments")
    scored = ops.sentiment_scored_rows(archive(spark, root), session_scorer(spark, scorer))
    scored.write.mode("overwrite").parquet(f"{out}/scored_all")
    stored = spark.read.parquet(f"{out}/scored_all")
    ops.reject_rows(stored).write.mode("overwrite").parquet(f"{out}/rejects")
    labelled = ops.strict_rows(stored)
    exported = csv_io.export_frame(labelled, extra=("Sentimiento", "Polaridad"))
    csv_io.write_csv_per_company(exported, f"{out}/csv", f"{out}/csv-staging")
    return labelled


def sentiment_job_csv(spark: SparkSession, folder: str, out: str | None = None, scorer=None) -> DataFrame:
    """Score the CSV files under ``folder/archive/<company>/`` and write one sentiments file per company.

    Returns every well-formed record with an id whose text scored, with label and polarity; a post that stands in
    several files gives as many rows. ``out`` also receives ``quarantine`` (path and reason of malformed
    records) and ``rejects`` (id and error of records that could not be scored). Texts are scored as they stand in the
    files. The model runs once per record; everything after it reads the stored result.
    """
    configure(spark)
    out = out or fresh_path(spark, "csv-sentiments")
    cut_records = csv_io.stored_records(spark, folder)
    cut_records.write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.schema(cut_records.schema).parquet(f"{out}/records")
    records.filter(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    good = records.filter(F.col("reason").isNull()).drop("reason")
    scored = ops.sentiment_scored_rows(good, session_scorer(spark, scorer), good.columns)
    scored.write.mode("overwrite").parquet(f"{out}/scored_all")
    stored = spark.read.schema(scored.schema).parquet(f"{out}/scored_all")
    ops.reject_rows(stored).write.mode("overwrite").parquet(f"{out}/rejects")
    labelled = ops.strict_rows(stored)
    exported = csv_io.export_frame(labelled, extra=("path", "Sentimiento", "Polaridad"))
    csv_io.write_csv_per_company(exported, f"{out}/csv", f"{out}/csv-staging", timestampFormat=csv_io.LEGACY_TIME_FORMAT)
    return labelled


def sentiment_job_preview(spark: SparkSession, root: str, out: str | None = None, scorer=None) -> DataFrame:
    """Score a 100-row preview of one company and overwrite its CSV folder."""
    out = out or fresh_path(spark, "preview")
    rows = ops.sentiment_job_preview(archive(spark, root), PREVIEW_COMPANY, PREVIEW_ROWS, session_scorer(spark, scorer))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    result = spark.read.parquet(f"{out}/rows")
    exported = csv_io.export_frame(result, extra=("Sentimiento", "Polaridad"))
    csv_io.csv_sink(exported, f"{out}/{PREVIEW_COMPANY}")
    return result


def score_texts(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Three class scores, or the failure, for every archived post with an id."""
    return ops.score_texts(archive(spark, root), session_scorer(spark, scorer))


def score_rejects(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Archived posts the scorer could not score, with the message."""
    return ops.score_rejects(archive(spark, root), session_scorer(spark, scorer))


def label_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stored model outputs turned into scores, polarity and label."""
    return ops.label_model_scores(read_table(spark, root, "model_scores"))


def latest_sentiment_per_post(spark: SparkSession, root: str) -> DataFrame:
    """The current sentiment of each post: its latest successful model run."""
    return ops.latest_sentiment_per_post(read_table(spark, root, "model_scores"))


def rescored_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose label changed between their first and last model run."""
    return ops.rescored_label_changes(read_table(spark, root, "model_scores"))


def keep_scored(spark: SparkSession, root: str) -> DataFrame:
    """Archived posts that have a stored score."""
    return ops.keep_scored(archive(spark, root), read_table(spark, root, "model_scores"))


def attach_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Archived posts with label and polarity attached by a left join on id."""
    sentiments = ops.scored_sentiments(read_table(spark, root, "model_scores"))
    return ops.attach_sentiment(archive(spark, root), sentiments)


def merge_sentiments_right(spark: SparkSession, root: str, company: str = MERGE_COMPANY) -> DataFrame:
    """One company's processed posts merged onto its sentiments by a right join."""
    processed = archive(spark, root).filter(F.col("company") == company)
    sentiments = ops.scored_sentiments(read_table(spark, root, "model_scores")).filter(F.col("company") == company)
    return ops.merge_sentiments_right(processed, sentiments)


def score_pending_posts(spark: SparkSession, root: str, store: str | None = None, scorer=None) -> DataFrame:
    """Score the archived posts that neither the landed scores nor those in ``store`` cover, and add them to ``store``.

    Each call writes its runs, failed ones included, as a new ``batch`` of ``store/scores`` in the form of the landed
    table, and (company, id, error) of failed ones to ``store/rejects``; nothing stored is rewritten. Failed posts are
    tried again by the next call. Returns the scores, polarity and label of the posts scored by this one.
    """
    store = store or fresh_path(spark, "model-scores")
    known = read_table(spark, root, "model_scores")
    if path_exists(spark, f"{store}/scores"):
        known = known.unionByName(read_scores(spark, store))
    runs = ops.model_runs(ops.pending_posts(archive(spark, root), known), session_scorer(spark, scorer))
    batch = f"batch={uuid.uuid4().hex}"
    runs.write.parquet(f"{store}/scores/{batch}")
    written = spark.read.schema(MODEL_SCORES).parquet(f"{store}/scores/{batch}")
    rejects = written.filter(F.col("scores").isNull()).select("company", "id", "error")
    rejects.write.parquet(f"{store}/rejects/{batch}")
    labelled = ops.label_model_scores(written.filter(F.col("scores").isNotNull()))
    return labelled.select("company", "id", "positive", "neutral", "negative", "polarity", "label")


def read_scores(spark: SparkSession, store: str) -> DataFrame:
    """All model runs that ``score_pending_posts`` added to ``store``."""
    return spark.read.schema(MODEL_SCORES).option("basePath", f"{store}/scores").parquet(f"{store}/scores").select(*MODEL_SCORES.fieldNames())


def negative_post_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words that set each company's negative posts apart from its other posts."""
    sentiments = ops.latest_sentiment_per_post(read_table(spark, root, "model_scores"))
    return ops.negative_post_terms(archive(spark, root), sentiments)
