"""Sentiment: score archived texts on the workers, label them, and reconcile model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.scorers import Scorer, make_scorer
from postlens.functions.sentiment import NEGATIVE, polarity, sentiment_label, unpack_scores
from postlens.functions.text import words
from postlens.schemas import ARCHIVE_COLUMNS
from postlens.session import cut_lineage


def score_texts(archive: DataFrame, scorer: Scorer | str | None = None) -> DataFrame:
    """Three class scores and an error per archive row with a non-null id.

    Only the text crosses into the scorer; the other columns never leave the JVM.
    """
    scored = _score_archive(archive.select("id", "text"), scorer)
    return scored.select("id", "_s.positive", "_s.neutral", "_s.negative", "_s.error")


def _score_archive(archive: DataFrame, scorer: Scorer | str | None) -> DataFrame:
    """Archive rows with non-null id plus the scorer's struct, evaluated once per row."""
    scorer = make_scorer(scorer)
    return archive.filter(F.col("id").isNotNull()).withColumn("_s", scorer.score(F.col("text")))


def label_scored(scored: DataFrame) -> DataFrame:
    """Add Sentimiento and Polaridad from the scorer's struct column ``_s``."""
    p, u, n = F.col("_s.positive"), F.col("_s.neutral"), F.col("_s.negative")
    return scored.withColumn("Sentimiento", sentiment_label(p, u, n)).withColumn(
        "Polaridad", polarity(p, u, n)
    )


def sentiment_scored_rows(archive: DataFrame, scorer: Scorer | str | None = None, columns=ARCHIVE_COLUMNS) -> DataFrame:
    """Every row with non-null id, scored once: its ``columns``, label, polarity, error.

    When both the labelled rows and the rejects are needed, write this frame once and derive
    both from the stored copy, so the model runs once per row.
    """
    labelled = label_scored(_score_archive(archive, scorer))
    return labelled.select(*columns, "Sentimiento", "Polaridad", F.col("_s.error").alias("error"))


def strict_rows(scored_rows: DataFrame) -> DataFrame:
    """Rows whose text scored: their columns plus Sentimiento and Polaridad."""
    return scored_rows.filter(F.col("error").isNull()).drop("error")


def reject_rows(scored_rows: DataFrame) -> DataFrame:
    """Rows the scorer rejected, with the failure message."""
    return scored_rows.filter(F.col("error").isNotNull()).select("id", "error")


def sentiment_job_strict(archive: DataFrame, scorer: Scorer | str | None = None) -> DataFrame:
    """All scored archive rows with label and polarity; failures and null ids are absent.

    Labels are added in place, one output row per input row (a repeated row stays k rows).
    """
    return strict_rows(sentiment_scored_rows(archive, scorer))


def score_rejects(archive: DataFrame, scorer: Scorer | str | None = None) -> DataFrame:
    """Archive rows with non-null id whose scoring failed: id and error."""
    return reject_rows(sentiment_scored_rows(archive, scorer))


def preview_rows(archive: DataFrame, company: str, n: int = 100) -> DataFrame:
    """The n rows of one company with the smallest ids (null ids last), one pass, top-n sort."""
    return archive.filter(F.col("company") == company).orderBy(F.col("id").asc_nulls_last()).limit(n)


def sentiment_job_preview(
    archive: DataFrame, company: str, n: int = 100, scorer: Scorer | str | None = None
) -> DataFrame:
    """Score a preview of one company; failed and null-id rows stay with null sentiment."""
    scorer = make_scorer(scorer)
    chosen = preview_rows(archive, company, n)
    scored = label_scored(chosen.withColumn("_s", scorer.score(F.col("text"))))
    keep = F.col("id").isNotNull() & F.col("_s.error").isNull()
    return scored.select(
        *ARCHIVE_COLUMNS,
        F.when(keep, F.col("Sentimiento")).alias("Sentimiento"),
        F.when(keep, F.col("Polaridad")).alias("Polaridad"),
    )


def label_model_scores(model_scores: DataFrame) -> DataFrame:
    """Scores by position, polarity and label for each stored model output."""
    s = unpack_scores(F.col("scores"))
    with_scores = model_scores.select("id", "company", "model", "scored_at", s.alias("s"))
    p, u, n = F.col("s.positive"), F.col("s.neutral"), F.col("s.negative")
    return with_scores.select(
        "id",
        "company",
        "model",
        "scored_at",
        p.alias("positive"),
        u.alias("neutral"),
        n.alias("negative"),
        polarity(p, u, n).alias("polarity"),
        sentiment_label(p, u, n).alias("label"),
    )


def latest_sentiment_per_post(model_scores: DataFrame) -> DataFrame:
    """Per company and id, the latest run with stored scores (ties: greater model) and the
    number of runs, failed ones included. One partial aggregation, no window."""
    stored = F.col("stored")
    row = F.struct("model", "scored_at", "polarity", "label")
    order = F.struct("scored_at", "model")
    labelled = _label_with_stored_flag(model_scores)
    agg = labelled.groupBy("company", "id").agg(
        F.max_by(F.when(stored, row), F.when(stored, order)).alias("best"),
        F.count(F.lit(1)).alias("runs"),
    )
    return agg.filter(F.col("best").isNotNull()).select(
        "company", "id", "best.model", "best.scored_at", "best.polarity", "best.label", "runs"
    )


def _label_with_stored_flag(model_scores: DataFrame) -> DataFrame:
    """label_model_scores plus ``stored``: the run kept its scores (it did not fail)."""
    s = unpack_scores(F.col("scores"))
    p, u, n = s.getField("positive"), s.getField("neutral"), s.getField("negative")
    return model_scores.select(
        "id",
        "company",
        "model",
        "scored_at",
        polarity(p, u, n).alias("polarity"),
        sentiment_label(p, u, n).alias("label"),
        F.col("scores").isNotNull().alias("stored"),
    )


def rescored_label_changes(model_scores: DataFrame) -> DataFrame:
    """Posts whose label differs between their first and last successful run."""
    labelled = label_model_scores(model_scores.filter(F.col("scores").isNotNull()))
    order = F.struct("scored_at", F.col("model"))
    row = F.struct("model", "label", "polarity")
    agg = labelled.groupBy("company", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(row, order).alias("old"),
        F.max_by(row, order).alias("new"),
    )
    changed = agg.filter(
        (F.col("n") >= 2) & ~F.col("old.label").eqNullSafe(F.col("new.label"))
    )
    return changed.select(
        "company",
        "id",
        F.col("old.model").alias("old_model"),
        F.col("new.model").alias("new_model"),
        F.col("old.label").alias("old_label"),
        F.col("new.label").alias("new_label"),
        F.col("old.polarity").alias("old_polarity"),
        F.col("new.polarity").alias("new_polarity"),
    )


def scored_sentiments(model_scores: DataFrame) -> DataFrame:
    """(id, Sentimiento, Polaridad) for each stored run with a label, as the joins expect."""
    labelled = label_model_scores(model_scores)
    return labelled.filter(F.col("label").isNotNull()).select(
        "id", "company", F.col("label").alias("Sentimiento"), F.col("polarity").alias("Polaridad")
    )


def keep_scored(archive: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Archive rows whose id has a stored score, each once (a left semi join)."""
    scored_ids = model_scores.filter(F.col("scores").isNotNull()).select("id")
    return archive.join(scored_ids, "id", "left_semi").select(*ARCHIVE_COLUMNS)


def attach_sentiment(archive: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Left join of archive rows to (id, Sentimiento, Polaridad) on id; id first."""
    s = sentiments.select("id", "Sentimiento", "Polaridad")
    others = [c for c in ARCHIVE_COLUMNS if c != "id"]
    return archive.join(s, "id", "left").select("id", *others, "Sentimiento", "Polaridad")


def merge_sentiments_right(processed: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Right join of processed posts onto sentiments; the single id column is the sentiment's."""
    s = sentiments.select("id", "Sentimiento", "Polaridad")
    p = processed.select(*ARCHIVE_COLUMNS)
    joined = p.alias("p").join(s.alias("s"), F.col("p.id") == F.col("s.id"), "right")
    return joined.select(
        *[F.col(f"s.id").alias("id") if c == "id" else F.col(f"p.{c}").alias(c) for c in ARCHIVE_COLUMNS],
        F.col("s.Sentimiento").alias("Sentimiento"),
        F.col("s.Polaridad").alias("Polaridad"),
    )


def pending_posts(archive: DataFrame, model_scores: DataFrame) -> DataFrame:
    """(company, id, text) of archived posts that no model run has scored; posts whose runs all failed are among them.

    The text is that of the latest fetch, or the greatest of several fetched at once.
    """
    scored = model_scores.filter(F.col("scores").isNotNull()).select("company", "id")
    rows = archive.filter(F.col("company").isNotNull() & F.col("id").isNotNull()).select("company", "id", "fetched_at", "text")
    # Both steps work on the same keys, so the rows left over are not shuffled again.
    left = rows.join(scored, ["company", "id"], "left_anti")
    return left.groupBy("company", "id").agg(F.max_by("text", F.struct("fetched_at", "text")).alias("text"))


def model_runs(posts: DataFrame, scorer: Scorer | str | None = None) -> DataFrame:
    """Score (company, id, text) rows into the form in which model runs are stored, failed ones included."""
    scorer = make_scorer(scorer)
    failed = F.col("_s.error").isNotNull()
    scores = F.array(*(F.struct(F.lit(x).alias("label"), F.col(f"_s.{x}").alias("score")) for x in ("positive", "neutral", "negative")))
    return posts.withColumn("_s", scorer.score(F.col("text"))).select(
        "id", "company", F.lit(scorer.name).alias("model"), F.current_timestamp().alias("scored_at"),
        F.when(~failed, F.array(scores)).alias("scores"), F.col("_s.error").alias("error"))


def negative_post_terms(archive: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Per company and word: negative and other posts that hold it, and the odds ratio between them.

    ``sentiments`` has one row per company and id; posts without one are left out. A word counts once per post,
    however often the post was fetched.
    """
    said = archive.filter(F.col("id").isNotNull()).select("company", "id", F.array_distinct(words("text")).alias("words")).distinct()
    said = said.groupBy("company", "id").agg(F.array_distinct(F.flatten(F.collect_set("words"))).alias("words"))
    negative = F.coalesce(F.col("label") == NEGATIVE, F.lit(False))
    posts = said.join(sentiments.select("company", "id", negative.alias("negative")), ["company", "id"])
    counts = [F.count_if("negative"), F.count_if(~F.col("negative"))]
    # Totals come from the posts, not their words, since a post may have none.
    posts = cut_lineage(posts)
    totals = posts.groupBy("company").agg(counts[0].alias("n"), counts[1].alias("m"))
    terms = posts.select("company", "negative", F.explode("words").alias("word")).groupBy("company", "word").agg(
        counts[0].alias("negative_posts"), counts[1].alias("other_posts"))
    a, b = F.col("negative_posts"), F.col("other_posts")
    odds = ((a + 0.5) / (F.col("n") - a + 0.5)) / ((b + 0.5) / (F.col("m") - b + 0.5))
    return terms.join(totals, "company").select("company", "word", "negative_posts", "other_posts", odds.alias("odds_ratio"))
