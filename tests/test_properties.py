"""Property tests: Spark expressions against plain-Python statements of the same rules."""

import datetime as dt
import math
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postlens.functions.sentiment import polarity, sentiment_label
from postlens.functions.text import clean_text, parse_created_at
from postlens.operators.dedup import dedup_posts_by_id
from postlens.schemas import ARCHIVE

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_label(p, u, n):
    if p is None or u is None or n is None:
        return None
    pol = p - n + u
    if any(math.isnan(v) for v in (p, u, n)):
        return "Neutral"
    if p > max(n, u) and pol > 0.75:
        return "Neutral" if (u > 0.1 or p < 0.7) else "Positivo"
    if n > max(p, u) and pol < -0.3:
        return "Negativo"
    return "Neutral"


score = st.one_of(
    st.floats(min_value=0, max_value=1, allow_nan=False),
    st.sampled_from([0.0, 0.1, 0.7, 0.75, 0.3, 1.0, float("nan")]),
    st.none(),
)


@SETTINGS
@given(st.lists(st.tuples(score, score, score), min_size=1, max_size=60))
def test_label_rule_matches_python(spark, triples):
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(triples)], "i int, p double, u double, n double")
    got = {r.i: r.l for r in df.select("i", sentiment_label("p", "u", "n").alias("l")).collect()}
    assert [got[i] for i in range(len(triples))] == [python_label(*t) for t in triples]


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


@st.composite
def created_strings(draw):
    day = draw(st.integers(1, 31))
    hour = draw(st.integers(0, 25))
    offset = draw(st.sampled_from(["+0000", "-0200", "+0530", "-0500", "+0100"]))
    year = draw(st.integers(2023, 2025))
    month = draw(st.sampled_from(MONTHS))
    return f"Mon {month} {day:02d} {hour:02d}:{draw(st.integers(0, 59)):02d}:{draw(st.integers(0, 59)):02d} {offset} {year}"


def python_parse(s):
    try:
        t = dt.datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


@SETTINGS
@given(st.lists(created_strings(), min_size=1, max_size=40))
def test_created_at_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    got = {r.i: r.t for r in df.select("i", parse_created_at("c").alias("t")).collect()}
    assert [got[i] for i in range(len(values))] == [python_parse(v) for v in values]


text = st.text(
    alphabet=st.one_of(
        st.characters(codec="utf-8"), st.sampled_from(list("\n\r\t #@/:%.,_-*\"'😀‍️́²ñ"))
    ),
    max_size=40,
)

KEEP = re.compile(r"[#@/:%.,_\-\x09-\x0d\x1c-\x1f\x85]")


def python_clean(s):
    kept = "".join(
        ch for ch in s if unicodedata.category(ch)[0] in "LNZ" or KEEP.fullmatch(ch)
    )
    return kept.replace("\n", " ")


@SETTINGS
@given(st.lists(text, min_size=1, max_size=30))
def test_cleaning_is_idempotent_and_matches_categories(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    cleaned = df.select("i", clean_text("t").alias("c"))
    again = cleaned.select("i", clean_text("c").alias("c"))
    once = {r.i: r.c for r in cleaned.collect()}
    twice = {r.i: r.c for r in again.collect()}
    assert once == twice
    # Java's Unicode tables may lag Python's for newly assigned characters; compare on
    # characters both know.
    for i, v in enumerate(values):
        if all(unicodedata.category(ch) != "Cn" for ch in v) and all(ord(ch) < 0x10000 for ch in v):
            assert once[i] == python_clean(v), (v, once[i])


def archive_rows(spark, rows):
    base = {f.name: None for f in ARCHIVE.fields}
    base.update(reply_count=0, retweet_count=0, quote_count=0, company="c")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in ARCHIVE.fields) for r in rows], ARCHIVE)


fetch = st.fixed_dictionaries(
    {
        "id": st.one_of(st.none(), st.integers(1, 6)),
        "company": st.sampled_from(["a", "b"]),
        "fetched_at": st.sampled_from([dt.datetime(2024, 8, d) for d in (1, 2, 3)]),
        "favorite_count": st.integers(0, 3),
        "view_count": st.one_of(st.none(), st.integers(0, 3)),
        "text": st.sampled_from(["x", "y", None]),
    }
)


@SETTINGS
@given(st.lists(fetch, min_size=1, max_size=40))
def test_dedup_unique_and_independent_of_partitioning(spark, rows):
    df = archive_rows(spark, rows)
    one = sorted(map(tuple, dedup_posts_by_id(df.repartition(1)).collect()), key=str)
    many = sorted(map(tuple, dedup_posts_by_id(df.repartition(7)).collect()), key=str)
    assert one == many
    keys = [(r[15], r[2]) for r in one]
    assert len(keys) == len(set(keys)) == len({(r["company"], r["id"]) for r in rows if r["id"] is not None})
    for company, pid in keys:
        group = [r for r in rows if r["company"] == company and r["id"] == pid]
        best = max((r["fetched_at"], r["favorite_count"]) for r in group)
        survivor = next(r for r in one if (r[15], r[2]) == (company, pid))
        assert (survivor[16], survivor[8]) == best


def test_polarity_order_of_operations(spark):
    df = spark.createDataFrame([(0.1, 0.2, 0.3)], "p double, u double, n double")
    assert df.select(polarity("p", "u", "n")).first()[0] == (0.1 - 0.3) + 0.2


def test_strict_job_equals_keep_then_attach_when_ids_are_unique(spark):
    from pyspark.sql import functions as F

    from conftest import data_dir
    from postlens.functions.sentiment import sentiment_label as label
    from postlens.operators import scoring
    from postlens.plans.inputs import archive

    rows = archive(spark, data_dir("sf0.001"))
    once = rows.groupBy("id").count().filter("count = 1").select("id")
    unique = rows.join(once, "id", "left_semi")
    scores = scoring.score_texts(unique, "checksum").filter(F.col("error").isNull())
    sentiments = scores.select(
        "id",
        label("positive", "neutral", "negative").alias("Sentimiento"),
        polarity("positive", "neutral", "negative").alias("Polaridad"),
    )
    kept = unique.join(sentiments.select("id"), "id", "left_semi")
    composed = scoring.attach_sentiment(kept, sentiments)
    strict = scoring.sentiment_job_strict(unique, "checksum")
    def key(df):
        return sorted((r.id, r.company, r.Sentimiento, round(r.Polaridad, 12)) for r in df.collect())

    assert key(composed) == key(strict)
