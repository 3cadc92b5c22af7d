"""Streaming jobs: equal to the batch result, and no loss or repeat across a restart."""

import os

from postlens.operators.crawl import stall_detection
from postlens.operators.ingest import ingest_posts
from postlens.schemas import PAGE_LOG, RAW_POSTS
from postlens.streaming import counts, dedup, ingest, stalls
from postlens.streaming.sources import landed_stream


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _raw(spark, rows):
    df = spark.createDataFrame(rows, RAW_POSTS)
    return df


def raw_row(i, fetched, created="Mon Jul 15 04:42:39 +0000 2024", company="lumetra", lang="es", text="hola"):
    import datetime as dt

    return (i, 1, 1, dt.datetime(2024, 8, fetched), company, created, text, lang, (7, "user", None),
            0, 0, fetched, None, None, None, None, 0)


def test_ingest_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first = [raw_row(i, 1) for i in range(5)] + [raw_row(9, 1, created="garbage")]
    second = [raw_row(i, 2) for i in range(3, 8)] + [raw_row(None, 2), raw_row(1, 2, lang="hi")]
    land(_raw(spark, first), landing, "a")
    for q in ingest.start_ingest(landed_stream(spark, landing + "/*", "raw_posts"), f"{out}/posts", f"{out}/quarantine", f"{out}/cp"):
        q.awaitTermination()
    land(_raw(spark, second), landing, "b")
    for q in ingest.start_ingest(landed_stream(spark, landing + "/*", "raw_posts"), f"{out}/posts", f"{out}/quarantine", f"{out}/cp"):
        q.awaitTermination()
    got = sorted(((r.id, r.fetched_at.day) for r in spark.read.parquet(f"{out}/posts").collect()), key=str)
    want = sorted(((r.id, r.fetched_at.day) for r in ingest_posts(_raw(spark, first + second)).collect()), key=str)
    assert got == want
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_dedup_stream_emits_each_post_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(_raw(spark, [raw_row(1, 1), raw_row(1, 3), raw_row(2, 2), raw_row(None, 1)]), landing, "a")
    for q in dedup.start_dedup(landed_stream(spark, landing + "/*", "raw_posts"), out, f"{out}/cp"):
        q.awaitTermination()
    land(_raw(spark, [raw_row(1, 4), raw_row(3, 5), raw_row(None, 5)]), landing, "b")
    for q in dedup.start_dedup(landed_stream(spark, landing + "/*", "raw_posts"), out, f"{out}/cp"):
        q.awaitTermination()
    rows = dedup.read_dedup(spark, out).collect()
    assert sorted(((r.id, r.fetched_at.day) for r in rows), key=str) == sorted(
        [(1, 1), (2, 2), (3, 5), (None, 1), (None, 5)], key=str
    )


def test_stall_alerts_with_late_and_repeated_pages(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    ids = [7, 7, 7, 7, 7, 7, 7, 9, 9, 9, None, 9, 9]
    pages = [(1, p, None, 0, "q", 1, i) for p, i in enumerate(ids, start=1)]
    early = [pages[i] for i in (0, 1, 4, 5, 6, 2)]  # page 4 missing, pages out of order
    late = [pages[i] for i in (3, 2, 7, 8, 9, 10, 11, 12)]  # page 3 again, then the rest
    land(spark.createDataFrame(early, PAGE_LOG), landing, "a")
    q = stalls.start_stall_alerts(landed_stream(spark, landing + "/*", "page_log"), f"{out}/alerts", f"{out}/cp")
    q.awaitTermination()
    assert spark.read.parquet(f"{out}/alerts").count() == 0  # page 4 not yet known
    land(spark.createDataFrame(late, PAGE_LOG), landing, "b")
    q = stalls.start_stall_alerts(landed_stream(spark, landing + "/*", "page_log"), f"{out}/alerts", f"{out}/cp")
    q.awaitTermination()
    got = sorted((r.page_no, r.run_position) for r in spark.read.parquet(f"{out}/alerts").collect())
    want = sorted((r.page_no, r.run_position) for r in stall_detection(spark.createDataFrame(pages, PAGE_LOG)).collect())
    assert got == want
    assert (4, 4) in got and (7, 7) in got


def test_stall_alerts_behind_pages_that_never_come(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    big = (1 << 60) + 1
    pages = [(c, p, None, 0, "q", 1, None if p == 9 else big) for c, missing in ((1, {3}), (2, {1, 2, 8}), (3, set()))
             for p in range(1, 16) if p not in missing]
    land(spark.createDataFrame(pages, PAGE_LOG), landing, "a")
    stalls.start_stall_alerts(landed_stream(spark, landing + "/*", "page_log"), f"{out}/alerts", f"{out}/cp").awaitTermination()
    want = stall_detection(spark.createDataFrame(pages, PAGE_LOG)).select("crawl_id", "page_no", "carried_id", "run_position")
    early = stalls.read_alerts(spark, f"{out}/alerts").collect()
    assert {x.crawl_id for x in early} == {3} and early  # pages behind a gap wait
    for _ in range(2):
        stalls.close_stall_alerts(spark, f"{out}/alerts", f"{out}/cp")
    got = stalls.read_alerts(spark, f"{out}/alerts")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {x.crawl_id for x in got.collect()} == {1, 2, 3}


def test_running_counts_survive_restart(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first = [raw_row(1, 1), raw_row(1, 2), raw_row(2, 1, created="Sun Jul 14 04:42:39 +0000 2024")]
    second = [raw_row(3, 3, created="Sat Jul 13 01:00:00 +0000 2024"), raw_row(1, 3), raw_row(None, 3)]
    for rows, name in ((first, "a"), (second, "b")):
        land(_raw(spark, rows), landing, name)
        archive = ingest_posts(landed_stream(spark, landing + "/*", "raw_posts"))
        for q in counts.start_daily_counts(archive, f"{out}/counts", f"{out}/cp-counts"):
            q.awaitTermination()
        counts.start_cursor(ingest_posts(landed_stream(spark, landing + "/*", "raw_posts")), f"{out}/cursor", f"{out}/cp-cursor").awaitTermination()
    got = {(str(r.day), r.rows, r.posts) for r in counts.read_daily_counts(spark, f"{out}/counts").collect()}
    assert got == {("2024-07-15", 4, 1), ("2024-07-14", 1, 1), ("2024-07-13", 1, 1)}
    assert [r.cursor_day for r in counts.read_cursor(spark, f"{out}/cursor").collect()] == ["2024-07-13"]


def test_scoring_stream_equals_batch_after_restart(spark, tmp_path):
    from postlens.functions.scorers import ChecksumScorer
    from postlens.operators.scoring import score_rejects, sentiment_job_strict
    from postlens.streaming import scoring

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first = [raw_row(1, 1, text="hola"), raw_row(2, 1, text=None), raw_row(None, 1)]
    second = [raw_row(3, 2, text="adiós"), raw_row(1, 2, text="hola")]
    for rows, name in ((first, "a"), (second, "b")):
        land(_raw(spark, rows), landing, name)
        archive = ingest_posts(landed_stream(spark, landing + "/*", "raw_posts"))
        scoring.start_scoring(archive, ChecksumScorer(), out, f"{out}/cp").awaitTermination()
    got = sorted((r.id, r.Sentimiento, round(r.Polaridad, 12)) for r in spark.read.parquet(f"{out}/scored").collect())
    batch_archive = ingest_posts(_raw(spark, first + second))
    want = sorted((r.id, r.Sentimiento, round(r.Polaridad, 12)) for r in sentiment_job_strict(batch_archive).collect())
    assert got == want
    assert sorted(r.id for r in spark.read.parquet(f"{out}/rejects").collect()) == sorted(
        r.id for r in score_rejects(batch_archive).collect()
    ) == [2]
