"""Merging archives, erasing accounts and scoring in steps, on made-up posts."""

import datetime as dt
import random
from collections import Counter, defaultdict

from conftest import data_dir
from postlens.operators import history
from postlens.plans import history_jobs, sentiment_jobs
from postlens.schemas import ARCHIVE, ARCHIVE_COLUMNS
from postlens.sources import csv as csv_io
from postlens.sources.tables import read_table

COUNTERS = ("favorite_count", "retweet_count", "reply_count", "quote_count", "view_count")


def made_rows(draw, count):
    rows = []
    for i in range(count):
        row = dict.fromkeys(ARCHIVE_COLUMNS)
        row |= {x: draw.choice([None, 0, 1, 2]) for x in COUNTERS}
        row |= {"company": draw.choice("ab"), "id": draw.choice([None, *range(15)]), "in_reply_to": draw.choice([None, 3, 2**60]),
                "fetched_at": dt.datetime(2024, 5, draw.randint(1, 3)), "text": f"row {i}", "hashtags": draw.choice([None, ["x"]])}
        rows.append(row)
    return rows


def test_archives_merge_into_one_row_per_post(spark):
    draw = random.Random(9)
    landed, legacy = made_rows(draw, 120), made_rows(draw, 80)
    groups = defaultdict(lambda: ([], []))
    for number, rows in enumerate((landed, legacy)):
        for row in rows:
            if row["id"] is not None:
                groups[row["company"], row["id"]][number].append(row)

    def order(row):
        return row["fetched_at"], *((row[x] is not None, row[x] or 0) for x in COUNTERS)

    frames = [spark.createDataFrame([tuple(x.values()) for x in rows], ARCHIVE) for rows in (landed, legacy)]
    for old, new in (frames, [x.repartition(7) for x in frames]):
        got = {(x.company, x.id): x.asDict() for x in history.consolidate_archive(old, new).collect()}
        assert got.keys() == groups.keys()
        for key, (first, second) in groups.items():
            row, rows = got[key], first + second
            assert (row.pop("landed_rows"), row.pop("legacy_rows")) == (len(first), len(second))
            assert row.pop("in_reply_to") == min((x["in_reply_to"] for x in rows if x["in_reply_to"]), default=None)
            best = max(map(order, rows))
            assert row in [{k: v for k, v in x.items() if k != "in_reply_to"} for x in rows if order(x) == best]


def test_merged_archive_counts_every_row(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path)
    merged = history_jobs.consolidate_archive(spark, root, out).collect()
    files = read_table(spark, root, "archive_files")
    assert sum(x.legacy_rows for x in merged) == csv_io.import_legacy_archive(files).filter("id IS NOT NULL").count()
    assert spark.read.parquet(f"{out}/quarantine").columns == ["path", "reason"]
    assert {x.name for x in tmp_path.joinpath("posts").iterdir() if x.is_dir()} == {f"company={x.company}" for x in merged}


def test_accounts_are_erased_everywhere(spark):
    raw = spark.createDataFrame([(1, (7,), "a"), (1, (8,), "b"), (2, (8,), "a"), (None, (7,), "a"), (None, (None,), "a"), (3, None, "a"), (4, (8,), "a")],
                                "id long, user struct<id: long>, company string")
    legacy = spark.createDataFrame([(4, 7), (5, None), (2, 8), (None, 7), (None, None)], "id long, user_id long")
    scores = spark.createDataFrame([(1, "x"), (1, "x"), (4, "y"), (5, "y"), (None, "z")], "id long, company string")
    tables = {"raw_posts": raw, "legacy_archive": legacy, "model_scores": scores}
    listed = spark.createDataFrame([(7,), (99,), (None,)], "user_id long")
    kept = history.without_accounts(tables, listed)
    # Posts 1 and 4 belong to user 7, so all their rows go, whoever wrote them.
    want = {"raw_posts": [(2, (8,), "a"), (None, (None,), "a"), (3, None, "a")], "legacy_archive": [(5, None), (2, 8), (None, None)],
            "model_scores": [(5, "y"), (None, "z")]}
    assert {k: Counter(map(tuple, v.collect())) for k, v in kept.items()} == {k: Counter(v) for k, v in want.items()}
    assert all(v.columns == tables[k].columns for k, v in kept.items())
    again = history.without_accounts(kept, listed)
    assert {k: v.count() for k, v in again.items()} == {k: len(v) for k, v in want.items()}


def test_erasure_gives_a_receipt(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path / "first")
    receipt = {x.table_name: x for x in history_jobs.erase_accounts(spark, root, out).collect()}
    assert receipt.keys() == {"raw_posts", "legacy_archive", "post_locations", "post_topics", "model_scores"}
    assert all(x.rows_before == x.rows_erased + x.rows_left and x.rows_erased > 0 for x in receipt.values())
    assert spark.read.parquet(f"{out}/raw_posts.parquet").filter("user.id = 88412907").count() == 0
    second = history_jobs.erase_accounts(spark, out, str(tmp_path / "second")).collect()
    assert {x.table_name: (x.rows_before, x.rows_erased) for x in second} == {k: (x.rows_left, 0) for k, x in receipt.items()}
    unknown = history_jobs.erase_accounts(spark, root, str(tmp_path / "third"), accounts=[-1]).collect()
    assert all(x.rows_erased == 0 for x in unknown)


def test_pending_posts_are_scored_once(spark, tmp_path):
    root, store = data_dir("odd"), str(tmp_path)

    def rejects():
        return [Counter((x.company, x.id, x.error) for x in spark.read.parquet(str(x)).collect()) for x in (tmp_path / "rejects").iterdir()]

    first = sentiment_jobs.score_pending_posts(spark, root, store).count()
    (failed,) = rejects()
    before = {x: x.stat().st_mtime_ns for x in tmp_path.glob("scores/*/*")}
    assert first > 0 and failed
    assert sentiment_jobs.score_pending_posts(spark, root, store).count() == 0
    assert rejects() == [failed, failed]
    assert all(x.stat().st_mtime_ns == time for x, time in before.items())
    stored = sentiment_jobs.read_scores(spark, store)
    assert stored.filter("scores IS NOT NULL").count() == first and stored.columns == read_table(spark, root, "model_scores").columns
