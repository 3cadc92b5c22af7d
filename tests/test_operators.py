"""Operators on small rows built here, including odd rows, checked by hand or brute force."""

import random

from pyspark.sql import functions as F

from postlens.functions.scorers import ChecksumScorer
from postlens.operators import crawl, dedup, ingest, quality, reports, scoring, threads
from postlens.schemas import ARCHIVE, PAGE_LOG, RAW_POSTS

USER = "struct<id:bigint,screen_name:string,location:string>"


def raw_rows(spark, rows):
    """Raw posts from (id, lang, handle, created_at, text) tuples; the rest is filler."""
    full = [
        (i, 1, 1, None, "lumetra", created, text, lang, None if handle is None else (7, handle, "x"),
         0, 0, 0, None, None, None, None, 0)
        for i, lang, handle, created, text in rows
    ]
    df = spark.createDataFrame(full, RAW_POSTS)
    return df.withColumn("fetched_at", F.to_timestamp(F.lit("2024-08-01 00:00:00")))


def test_language_and_handle_filters(spark):
    langs = ["hi", "tl", "in", "es", "HI", "id", "", None]
    df = raw_rows(spark, [(i, lang, "user", "Mon Jul 15 04:42:39 +0000 2024", "t") for i, lang in enumerate(langs)])
    kept = sorted(r.lang for r in ingest.filter_languages(df).collect() if r.lang is not None)
    assert kept == ["", "HI", "es", "id"]
    assert ingest.filter_languages(df).count() == 5
    handles = ["nexora", "Fan_NEXORA_1", "NexoraNews2", "NexoraNews", "NEXORANEWS", "user_2", None]
    df = raw_rows(spark, [(i, "es", h, "Mon Jul 15 04:42:39 +0000 2024", "t") for i, h in enumerate(handles)])
    kept = {r.user.screen_name if r.user else None for r in ingest.filter_handles(df).collect()}
    assert kept == {"NexoraNews", "NEXORANEWS", "user_2", None}


def test_ingest_keeps_repeats_and_null_ids(spark):
    rows = [(1, "es", "a", "Mon Jul 15 04:42:39 +0000 2024", "x"), (1, "es", "a", "Mon Jul 15 04:42:39 +0000 2024", "x"),
            (None, "es", "a", "Mon Jul 15 04:42:39 +0000 2024", None), (2, "es", "a", "garbage", "y"),
            (3, "hi", "nexora_fan", None, "z")]
    df = raw_rows(spark, rows)
    assert ingest.ingest_posts(df).count() == 3
    assert sorted((r.id, r.reason) for r in ingest.ingest_quarantine(df).collect()) == [(2, "bad_created_at"), (3, "null_created_at")]


def test_stall_counter_fires_on_fourth_and_seventh(spark):
    ids = [7, 7, 7, 7, 7, 7, 7, 9, 9, 9]
    rows = [(1, p, None, 0, "q until:2024-01-01", 1, i) for p, i in enumerate(ids, start=1)]
    rows += [(1, 3, None, 0, "q until:2024-01-01", 1, 7)]  # a log row written twice
    rows += [(2, 1, None, 0, "q", 1, None), (2, 2, None, 0, "q", 1, None), (2, 3, None, 0, "q", 1, None),
             (2, 4, None, 0, "q", 1, None), (2, 5, None, 0, "q", 1, 5)]
    log = spark.createDataFrame(rows, PAGE_LOG)
    fired = sorted((r.crawl_id, r.page_no, r.run_position) for r in crawl.stall_detection(log).collect())
    assert fired == [(1, 4, 4), (1, 7, 7)]


import pytest


@pytest.mark.parametrize("block", [4096, 7, 1])
def test_stall_detection_matches_brute_force(spark, block):
    rng = random.Random(7)
    rows, expected = [], set()
    for crawl_id in range(1, 6):
        carried, run = None, 0
        for page in range(1, 60):
            last = rng.choice([None, None, 11, 12]) if rng.random() < 0.8 else rng.randint(1, 3)
            new = last if last is not None else carried
            run = run + 1 if (new is not None and new == carried) else 1
            carried = new
            if carried is not None and run >= 4 and (run - 1) % 3 == 0:
                expected.add((crawl_id, page))
            rows.append((crawl_id, page, None, 0, "q", 1, last))
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, PAGE_LOG)
    assert {(r.crawl_id, r.page_no) for r in crawl.stall_detection(log, block=block).collect()} == expected


def test_backfill_cursor_default_and_min(spark):
    companies = spark.createDataFrame([("a", "a", "A", True, None), ("b", "b", "B", False, None)],
                                      "company string, keyword string, display_name string, active boolean, tracked_since date")
    archive = spark.createDataFrame(
        [("a", "2024-03-05 10:00:00"), ("a", "2024-03-01 23:59:00")], "company string, t string"
    ).select("company", F.to_timestamp("t").alias("created_at_datetime"))
    got = {r.company: r.cursor_day for r in crawl.backfill_cursor(companies, archive).collect()}
    assert got == {"a": "2024-03-01", "b": "2024-12-31"}
    nxt = crawl.next_search_queries(companies, archive).collect()
    assert [(r.company, r.search_query, r.previous_day) for r in nxt] == [("a", "a until:2024-03-01", "2024-02-29")]


def archive_rows(spark, rows):
    """Archive rows from dicts; unspecified columns are null, counters zero."""
    base = {f.name: None for f in ARCHIVE.fields}
    base.update(reply_count=0, retweet_count=0, favorite_count=0, quote_count=0, company="lumetra")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in ARCHIVE.fields) for r in rows], ARCHIVE)


def test_dedup_keeps_latest_state(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2024, 8, 1), dt.datetime(2024, 8, 2)
    df = archive_rows(spark, [
        dict(id=1, fetched_at=t0, favorite_count=5, text="old"),
        dict(id=1, fetched_at=t1, favorite_count=3, text="new"),
        dict(id=1, fetched_at=t1, favorite_count=3, text="new"),
        dict(id=1, company="tecnova", fetched_at=t0, text="other company"),
        dict(id=None, fetched_at=t1, text="no id"),
        dict(id=2, fetched_at=t0, favorite_count=1, view_count=None, text="a"),
        dict(id=2, fetched_at=t0, favorite_count=1, view_count=4, text="b"),
    ])
    got = {(r.company, r.id): r.text for r in dedup.dedup_posts_by_id(df).collect()}
    assert got == {("lumetra", 1): "new", ("tecnova", 1): "other company", ("lumetra", 2): "b"}


def test_merge_is_idempotent(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2024, 8, 1), dt.datetime(2024, 8, 2)
    target = dedup.dedup_posts_by_id(archive_rows(spark, [dict(id=1, fetched_at=t1, text="kept"), dict(id=2, fetched_at=t0, text="old")]))
    batch = archive_rows(spark, [dict(id=1, fetched_at=t0, text="older"), dict(id=2, fetched_at=t1, text="newer"), dict(id=3, fetched_at=t0, text="new id")])
    once = dedup.merge_posts(target, batch)
    twice = dedup.merge_posts(once, batch)
    expected = {1: "kept", 2: "newer", 3: "new id"}
    assert {r.id: r.text for r in once.collect()} == expected
    assert {r.id: r.text for r in twice.collect()} == expected


def brute_force_threads(parents):
    out = {}
    for x in parents:
        seen, cur, depth = {x}, x, 0
        while parents.get(cur) is not None and parents[cur] in parents:
            cur = parents[cur]
            depth += 1
            if cur in seen:
                cur = None
                break
            seen.add(cur)
        out[x] = None if cur is None else (cur, depth, parents[cur] is not None)
    return out


def test_reply_threads_against_brute_force(spark):
    rng = random.Random(3)
    parents = {i: None for i in range(1, 40)}
    for i in range(40, 400):
        parents[i] = rng.choice([None, 10_000 + i, rng.randint(1, i - 1)])
    chain = list(range(1000, 1300))  # a long chain
    parents[chain[0]] = None
    for a, b in zip(chain, chain[1:]):
        parents[b] = a
    parents.update({500: 501, 501: 502, 502: 500, 503: 500})  # a cycle and a post leading into it
    rows = [dict(id=i, in_reply_to=p, company="lumetra") for i, p in parents.items()]
    rows.append(dict(id=5, in_reply_to=None, company="tecnova"))
    posts = archive_rows(spark, rows)
    got = {r.id: None if r.root_id is None else (r.root_id, r.depth, r.root_is_reply)
           for r in threads.reply_threads(posts).collect()}
    assert got == brute_force_threads(parents)


def test_scoring_jobs_rows(spark):
    df = archive_rows(spark, [
        dict(id=1, text="uno"), dict(id=2, text=None), dict(id=None, text="sin id"),
        dict(id=3, text="dos"), dict(id=3, text="dos"), dict(id=4, text=""),
    ])
    strict = scoring.sentiment_job_strict(df, ChecksumScorer())
    assert sorted(r.id for r in strict.collect()) == [1, 3, 3, 4]  # null id and null text drop out
    assert [(r.id, r.error) for r in scoring.score_rejects(df, "checksum").collect()] == [(2, "ValueError: text input is null")]
    preview = scoring.sentiment_job_preview(df, "lumetra", 100, "checksum").collect()
    assert len(preview) == 6
    nulls = [r for r in preview if r.id is None or r.id == 2]
    assert all(r.Sentimiento is None and r.Polaridad is None for r in nulls)


def test_native_and_pandas_checksum_scorers_agree(spark):
    df = archive_rows(spark, [dict(id=i, text=t) for i, t in enumerate(["a", "ñandú", "", None, "x" * 5000])])
    native = {r.id: r for r in scoring.score_texts(df, ChecksumScorer(native=True)).collect()}
    batch = {r.id: r for r in scoring.score_texts(df, ChecksumScorer(native=False)).collect()}
    assert native.keys() == batch.keys()
    for k in native:
        a, b = native[k], batch[k]
        assert (a.error is None) == (b.error is None)
        if a.error is None:
            assert abs(a.positive - b.positive) < 1e-12 and abs(a.negative - b.negative) < 1e-12
            assert abs(a.positive + a.neutral + a.negative - 1) < 1e-9


def test_sketches_within_bounds(spark):
    rng = random.Random(5)
    rows = [dict(id=i, company="c", favorite_count=rng.randint(0, 10_000), user_id=rng.randint(1, 3000),
                 created_at_datetime=__import__("datetime").datetime(2024, 5, 1)) for i in range(20_000)]
    posts = archive_rows(spark, rows)
    favs = sorted(r["favorite_count"] for r in rows)
    got = reports.engagement_percentiles(posts).first()
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        le = sum(1 for f in favs if f <= v) / len(favs)
        lt = sum(1 for f in favs if f < v) / len(favs)
        assert le >= q - 0.01 and lt <= q + 0.01
    exact = len({r["user_id"] for r in rows})
    est = reports.approx_distinct_authors(posts).first().authors
    assert abs(est - exact) <= 0.05 * exact


def test_quarantine_rules(spark):
    df = raw_rows(spark, [(None, "es", "a", "garbage", "  \t"), (1, "es", None, "Mon Jul 15 04:42:39 +0000 2024", "ok")])
    rules = sorted(((r.id, r.rule) for r in quality.quarantine_invalid_posts(df).collect()), key=str)
    assert rules == sorted([(None, "bad_created_at"), (None, "blank_text"), (None, "null_id"), (1, "null_user")], key=str)


def test_batch_scorer_retries_rejected_texts_and_fails_on_other_errors(spark):
    import pytest

    from postlens.functions.scorers import BatchScorer

    def factory():
        # A made-up scorer for the test: rejects texts containing "bad", crashes on "boom".
        def run(texts):
            if any(t is None or "bad" in t for t in texts):
                raise ValueError("text input could not be tokenized")
            if any("boom" in t for t in texts):
                raise RuntimeError("model crashed")
            return [(0.2, 0.3, 0.5) for _ in texts]

        return run

    df = archive_rows(spark, [dict(id=i, text=t) for i, t in enumerate(["good", "bad one", None, "fine"])])
    rows = {r.id: r for r in scoring.score_texts(df, BatchScorer(factory)).collect()}
    assert rows[0].error is None and rows[0].negative == 0.5
    assert rows[1].error.startswith("ValueError") and rows[1].positive is None
    assert rows[2].error.startswith("ValueError")
    assert rows[3].error is None
    crash = archive_rows(spark, [dict(id=1, text="boom")])
    with pytest.raises(Exception, match="model crashed"):
        scoring.score_texts(crash, BatchScorer(factory)).collect()


def test_blocked_scan_on_real_page_log_matches_single_block(spark):
    from conftest import data_dir
    from postlens.sources.tables import read_table

    log = read_table(spark, data_dir("sf0.01"), "page_log")
    small = sorted(map(tuple, crawl.crawl_summary(log, block=5).collect()))
    whole = sorted(map(tuple, crawl.crawl_summary(log, block=1 << 20).collect()))
    assert small == whole
    assert sorted(map(tuple, crawl.stall_detection(log, block=3).collect())) == sorted(
        map(tuple, crawl.stall_detection(log, block=1 << 20).collect())
    )


def test_model_scorer_reads_scores_by_label(spark):
    from postlens.functions.scorers import ModelScorer

    def fake_pipeline_loader(model):
        """A made-up stand-in for a text-classification pipeline, for the test only."""

        def classify(texts, batch_size=None, truncation=None):
            assert truncation is True
            out = []
            for t in texts:
                p = min(len(t), 10) / 10
                # Classes listed in a different order than positive, neutral, negative.
                out.append([{"label": "Negative", "score": (1 - p) / 2}, {"label": "POSITIVE", "score": p},
                            {"label": "neutral", "score": (1 - p) / 2}])
            return out

        return classify

    df = archive_rows(spark, [dict(id=1, text="abcdefghij"), dict(id=2, text=""), dict(id=3, text=None)])
    rows = {r.id: r for r in scoring.score_texts(df, ModelScorer("made-up", loader=fake_pipeline_loader)).collect()}
    assert (rows[1].positive, rows[1].neutral, rows[1].negative) == (1.0, 0.0, 0.0)
    assert (rows[2].positive, rows[2].neutral, rows[2].negative) == (0.0, 0.5, 0.5)
    assert rows[3].error.startswith("ValueError") and rows[3].positive is None
