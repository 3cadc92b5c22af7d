"""Column expressions that turn three class scores into polarity and a sentiment label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label values stored in the warehouse, as the reporting layer expects them.
POSITIVE = "Positivo"
NEUTRAL = "Neutral"
NEGATIVE = "Negativo"

# Thresholds of the label rule, as the scoring code applies them.
POSITIVE_POLARITY = 0.75
NEUTRAL_CEILING = 0.1
POSITIVE_FLOOR = 0.7
NEGATIVE_POLARITY = -0.3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unpack_scores(scores) -> Column:
    """Positive, neutral and negative score of the first result, read by position."""
    first = F.get(_col(scores), 0)
    return F.struct(
        F.get(first, 0).getField("score").alias("positive"),
        F.get(first, 1).getField("score").alias("neutral"),
        F.get(first, 2).getField("score").alias("negative"),
    )


def polarity(p, u, n) -> Column:
    """positive - negative + neutral, evaluated in that order."""
    return (_col(p) - _col(n)) + _col(u)


def sentiment_label(
    p,
    u,
    n,
    positive_polarity: float = POSITIVE_POLARITY,
    neutral_ceiling: float = NEUTRAL_CEILING,
    positive_floor: float = POSITIVE_FLOOR,
    negative_polarity: float = NEGATIVE_POLARITY,
) -> Column:
    """The label rule; every comparison is strict and the first match wins.

    A null score gives a null label. A NaN score gives Neutral: Spark orders NaN above every
    number, so each branch also requires all three scores to be non-NaN.
    """
    p, u, n = _col(p), _col(u), _col(n)
    pol = polarity(p, u, n)
    finite = ~(F.isnan(p) | F.isnan(u) | F.isnan(n))
    top_positive = finite & (p > u) & (p > n) & (pol > positive_polarity)
    top_negative = finite & (n > p) & (n > u) & (pol < negative_polarity)
    label = (
        F.when(top_positive & ((u > neutral_ceiling) | (p < positive_floor)), F.lit(NEUTRAL))
        .when(top_positive, F.lit(POSITIVE))
        .when(top_negative, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )
    return F.when(p.isNull() | u.isNull() | n.isNull(), F.lit(None).cast("string")).otherwise(label)


def null_id_flag(c) -> Column:
    """'Null' or 'Not Null', the audit flag of a post id."""
    return F.when(_col(c).isNull(), F.lit("Null")).otherwise(F.lit("Not Null"))
