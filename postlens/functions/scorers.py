"""Pluggable three-class sentiment scorers.

A scorer turns a text column into ``struct<positive, neutral, negative: double, error: string>``.
A text that scores gets three scores and a null error; a rejected text gets null scores and a
non-empty error. Any other failure aborts the job.

* ``ModelScorer`` runs a Hugging Face text-classification pipeline inside an iterator pandas
  UDF: the model is loaded once per Python worker and texts are scored in Arrow batches.
* ``ChecksumScorer`` is a deterministic stand-in with no meaning as sentiment. It derives the
  scores from the MD5 of the text, so pipelines can be checked end to end without a model.
  It runs as native Spark expressions, or through the same pandas path as the model scorer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_STRUCT = "struct<positive:double,neutral:double,negative:double,error:string>"

# Model the scoring jobs were designed around: a distilled multilingual three-class model.
DEFAULT_MODEL = "lxyuan/distilbert-base-multilingual-cased-sentiments-student"

NULL_TEXT_ERROR = "ValueError: text input is null"


class Scorer:
    """Base class: ``score(text_col)`` returns a SCORE_STRUCT column."""

    name = "scorer"

    def score(self, text: Column) -> Column:
        raise NotImplementedError


def _checksum_scores(text: str) -> tuple[float, float, float]:
    import hashlib

    digest = hashlib.md5(text.encode("utf-8")).digest()
    cubes = [float((b + 1) ** 3) for b in digest[:3]]
    total = cubes[0] + cubes[1] + cubes[2]
    return cubes[0] / total, cubes[1] / total, cubes[2] / total


class ChecksumScorer(Scorer):
    """Scores from the first three MD5 bytes of the UTF-8 text: (b + 1)^3 over their sum.

    Null text is rejected. ``native=True`` keeps the work in JVM expressions.
    """

    name = "checksum"

    def __init__(self, native: bool = True):
        self.native = native

    def score(self, text: Column) -> Column:
        if not self.native:
            return _batch_udf(_checksum_batch)(text)
        digest = F.md5(text)
        cubes = [
            F.pow(F.conv(F.substring(digest, 1 + 2 * i, 2), 16, 10).cast("double") + 1.0, 3.0)
            for i in range(3)
        ]
        total = cubes[0] + cubes[1] + cubes[2]
        return F.when(
            text.isNull(),
            F.struct(
                F.lit(None).cast("double").alias("positive"),
                F.lit(None).cast("double").alias("neutral"),
                F.lit(None).cast("double").alias("negative"),
                F.lit(NULL_TEXT_ERROR).alias("error"),
            ),
        ).otherwise(
            F.struct(
                (cubes[0] / total).alias("positive"),
                (cubes[1] / total).alias("neutral"),
                (cubes[2] / total).alias("negative"),
                F.lit(None).cast("string").alias("error"),
            )
        )


def _checksum_batch(texts: list) -> list:
    return [_checksum_scores(t) for t in texts]


class BatchScorer(Scorer):
    """Any batch scorer: ``factory()`` runs once per Python worker and returns a function from a
    list of texts to a list of (positive, neutral, negative) tuples, raising ValueError for a
    rejected text."""

    name = "batch"

    def __init__(self, factory):
        self.factory = factory

    def score(self, text: Column) -> Column:
        return _batch_udf(None, self.factory)(text)


def _load_pipeline(model: str):
    from transformers import pipeline

    return pipeline("text-classification", model=model, top_k=None)


_models: dict[tuple[str, bytes], object] = {}


def _loaded(model: str, loader) -> object:
    """The pipeline of this worker process, loaded when its first task asks for it."""
    key = model, cloudpickle.dumps(loader)
    if key not in _models:
        _models[key] = loader(model)
    return _models[key]


class ModelScorer(Scorer):
    """A text-classification pipeline, loaded once per worker, scoring Arrow batches.

    ``loader(model)`` builds the pipeline (transformers by default); its results are read by
    label name, so the order in which the pipeline lists the classes does not matter.
    """

    name = "model"

    def __init__(self, model: str = DEFAULT_MODEL, batch_size: int = 32, loader=None):
        self.model = model
        self.batch_size = batch_size
        self.loader = loader or _load_pipeline

    def score(self, text: Column) -> Column:
        model, batch_size, loader = self.model, self.batch_size, self.loader

        def factory():
            clf = _loaded(model, loader)

            def run(texts: list) -> list:
                # Texts longer than the model's input limit are truncated, not rejected.
                results = clf(list(texts), batch_size=batch_size, truncation=True)
                rows = []
                for scores in results:
                    by_label = {d["label"].lower(): float(d["score"]) for d in scores}
                    rows.append((by_label["positive"], by_label["neutral"], by_label["negative"]))
                return rows

            return run

        return BatchScorer(factory).score(text)


def _score_by_halves(run, texts: list[str]) -> list[tuple]:
    """Scores and errors of texts; a batch that is rejected is halved until the culprits stand alone."""
    if not texts:
        return []
    try:
        return [(*scores, None) for scores in run(texts)]
    except ValueError as exc:
        if len(texts) == 1:
            return [(None, None, None, f"ValueError: {exc}")]
        half = len(texts) // 2
        return _score_by_halves(run, texts[:half]) + _score_by_halves(run, texts[half:])


def _batch_udf(batch_fn, factory=None):
    """Iterator pandas UDF around a list-of-texts scorer.

    The scorer is built once per Python worker. Null texts never reach it. A batch that
    raises ValueError is halved, so only the rejected texts get an error; any other exception fails
    the task.
    """

    @F.pandas_udf(SCORE_STRUCT)
    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        run = factory() if factory is not None else batch_fn
        for texts in batches:
            values = [None if v is None or (isinstance(v, float) and pd.isna(v)) else v for v in texts]
            rows = [(None, None, None, NULL_TEXT_ERROR)] * len(values)
            present = [i for i, v in enumerate(values) if v is not None]
            for i, row in zip(present, _score_by_halves(run, [values[i] for i in present])):
                rows[i] = row
            yield pd.DataFrame(rows, columns=["positive", "neutral", "negative", "error"])

    # Non-deterministic, so the optimizer never copies the call into several expressions: the
    # model runs once per row even when a filter and a projection both read its result.
    return score_batches.asNondeterministic()


def make_scorer(spec: str | Scorer | None) -> Scorer:
    """Build a scorer from a spec: 'checksum', 'checksum-pandas' or 'model[:<name>]'."""
    if isinstance(spec, Scorer):
        return spec
    spec = spec or "checksum"
    if spec == "checksum":
        return ChecksumScorer(native=True)
    if spec == "checksum-pandas":
        return ChecksumScorer(native=False)
    if spec == "model" or spec.startswith("model:"):
        name = spec.split(":", 1)[1] if ":" in spec else DEFAULT_MODEL
        return ModelScorer(name)
    raise ValueError(f"unknown scorer {spec!r}")
