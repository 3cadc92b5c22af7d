"""Column functions against hand-derived cases."""

import math

import pytest
from pyspark.sql import functions as F

from postlens.functions.sentiment import polarity, sentiment_label
from postlens.functions.text import (
    build_search_query,
    clean_text,
    hashtags_literal,
    normalize_name,
    or_not_available,
    parent_literal,
    parse_created_at,
    previous_day,
)

CLEANING = [
    ("¡Hola @ana! #IA 😀", "Hola @ana #IA "),
    ("año*2024\nok", "año2024 ok"),
    ("https://example.org/a?x=1&y=2", "https://example.org/ax1y2"),
    ('it\'s "50%" (ok)', "its 50% ok"),
    ("a\r\nb\tc", "a\r b\tc"),
    ("❤️", ""),
    ("é m² 東京", "e m² 東京"),
    (None, None),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text("t").alias("c")).collect()}
    assert [got[i] for i in range(len(CLEANING))] == [e for _, e in CLEANING]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEANING], "t string")
    once = df.select(clean_text("t").alias("c"))
    twice = once.select(clean_text("c").alias("c"))
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


PARSING = [
    ("Wed May 01 23:30:00 -0200 2024", "2024-05-02 01:30:00"),
    ("Thu Feb 29 10:00:00 +0000 2024", "2024-02-29 10:00:00"),
    ("Xxx Jul 15 04:42:39 +0000 2024", "2024-07-15 04:42:39"),  # weekday not checked
    ("Fri Feb 30 10:00:00 +0000 2024", None),
    ("Mon Jul 15 25:42:39 +0000 2024", None),
    ("2024-13-45 99:00", None),
    ("", None),
    (None, None),
]


def test_parse_created_at_cases(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(PARSING)], "i int, c string")
    got = {
        r.i: r.p
        for r in df.select("i", F.date_format(parse_created_at("c"), "yyyy-MM-dd HH:mm:ss").alias("p")).collect()
    }
    assert [got[i] for i in range(len(PARSING))] == [e for _, e in PARSING]


NAN = float("nan")
LABELS = [
    (0.90, 0.05, 0.05, "Positivo"),
    (0.80, 0.15, 0.05, "Neutral"),
    (0.85, 0.10, 0.05, "Positivo"),
    (0.8125, 0.0625, 0.125, "Neutral"),
    (0.77, 0.08, 0.15, "Neutral"),
    (0.69, 0.10, 0.00, "Neutral"),
    (0.10, 0.10, 0.80, "Negativo"),
    (0.20, 0.20, 0.60, "Neutral"),
    (0.00, 0.00, 0.30, "Neutral"),
    (0.05, 0.90, 0.05, "Neutral"),
    (0.50, 0.00, 0.50, "Neutral"),
    (NAN, 0.05, 0.05, "Neutral"),
    (None, 0.10, 0.10, None),
]


def test_label_rule_cases(spark):
    df = spark.createDataFrame([(i, p, u, n) for i, (p, u, n, _) in enumerate(LABELS)], "i int, p double, u double, n double")
    rows = {r.i: r for r in df.select("i", sentiment_label("p", "u", "n").alias("l"), polarity("p", "u", "n").alias("pol")).collect()}
    assert [rows[i].l for i in range(len(LABELS))] == [e for *_, e in LABELS]
    assert math.isnan(rows[11].pol)
    assert rows[12].pol is None
    assert rows[0].pol == pytest.approx(0.90)


def test_export_rendering(spark):
    df = spark.createDataFrame(
        [(["a", "ñ"], "", " x ", 1780000000000000001), ([], None, "y", None), (None, "es", "", None)],
        "h array<string>, lang string, loc string, parent long",
    )
    got = df.select(
        hashtags_literal("h").alias("h"), or_not_available("lang").alias("l"), or_not_available("loc").alias("o"),
        parent_literal("parent").alias("p"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("['a', 'ñ']", "N/A", " x ", "1780000000000000001"),
        ("N/A", "N/A", "y", "N/A"),
        ("N/A", "es", "N/A", "N/A"),
    ]


def test_normalize_name(spark):
    df = spark.createDataFrame([("  Ciudad\tÁmbar  ",), ("CIUDAD ÁMBAR",), ("Café",), ("   ",), (None,)], "n string")
    got = [r.v for r in df.select(normalize_name("n").alias("v")).collect()]
    assert got == ["ciudad ámbar", "ciudad ámbar", "café", None, None]


def test_cursor_strings(spark):
    df = spark.createDataFrame([("viewnext", "2024-03-01")], "k string, d string")
    r = df.select(build_search_query(F.col("k"), F.col("d")).alias("q"), previous_day(F.col("d")).alias("p")).first()
    assert (r.q, r.p) == ("viewnext until:2024-03-01", "2024-02-29")
