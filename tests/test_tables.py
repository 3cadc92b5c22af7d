"""Written tables: key integrity of the warehouse, idempotent merges, append-only archive."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_dir
from postlens.operators import reports, warehouse
from postlens.operators.ingest import ingest_posts
from postlens.plans import dedup_jobs, refresh_jobs
from postlens.plans.inputs import raw_posts
from postlens.schemas import ARCHIVE, ARCHIVE_COLUMNS
from postlens.sources.archive import read_archive, write_archive


def test_a_load_that_became_empty_replaces_the_old_one(spark, tmp_path):
    out, schema = str(tmp_path), "company string, topic string"
    old = spark.createDataFrame([("007", "a"), ("x/y", "b"), ("z", "c")], schema)
    warehouse.write_warehouse({"temas": old}, out)
    warehouse.write_warehouse({"temas": spark.createDataFrame([("007", "new")], schema)}, out, ["007", "x/y", "unknown"])

    def stored():
        return sorted((x.company, x.topic) for x in warehouse.read_warehouse(spark, out, "temas").collect())

    assert stored() == [("007", "new"), ("z", "c")]
    warehouse.write_warehouse({"temas": old.filter("topic = 'b'")}, out)
    assert stored() == [("x/y", "b")]


def test_merging_the_same_batch_twice_changes_nothing(spark, tmp_path):
    raw = raw_posts(spark, data_dir("sf0.001"))
    boundary = F.to_timestamp(F.lit("2024-07-01"))
    path = str(tmp_path / "posts")
    dedup_jobs.write_post_table(dedup_jobs.dedup(ingest_posts(raw.filter(F.col("fetched_at") < boundary))), path)
    batch = ingest_posts(raw.filter(F.col("fetched_at") >= boundary))
    dedup_jobs.upsert_posts(spark, path, batch)
    once = sorted(map(str, dedup_jobs.read_post_table(spark, path).collect()))
    dedup_jobs.upsert_posts(spark, path, batch)
    twice = sorted(map(str, dedup_jobs.read_post_table(spark, path).collect()))
    assert once == twice


def test_append_leaves_earlier_archive_files_untouched(spark, tmp_path):
    raw = raw_posts(spark, data_dir("sf0.001"))
    boundary = F.to_timestamp(F.lit("2024-07-01"))
    path = str(tmp_path / "archive")
    write_archive(ingest_posts(raw.filter(F.col("fetched_at") < boundary)), path)

    def files():
        return {
            os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")
        }

    earlier = files()
    write_archive(ingest_posts(raw.filter(F.col("fetched_at") >= boundary)), path)
    later = files()
    assert all(later.get(f) == t for f, t in earlier.items())
    assert read_archive(spark, path).count() == ingest_posts(raw).count()


def test_refreshing_the_daily_report_twice_changes_nothing(spark, tmp_path):
    raw, store = raw_posts(spark, data_dir("odd")), str(tmp_path)
    earlier = F.col("fetched_at") < "2024-07-01"
    refresh_jobs.start_daily_report(dedup_jobs.dedup(ingest_posts(raw.filter(earlier))), store)
    batch = ingest_posts(raw.filter(~earlier))

    def files():
        return {x: x.stat().st_mtime_ns for x in tmp_path.glob("daily/day=*/*.parquet")}

    before = files()
    changed = {str(x.day) for x in refresh_jobs.refresh_report(spark, store, batch).collect()}
    untouched = {x: time for x, time in before.items() if x.parent.name.split("=")[1] not in changed}
    after = files()
    assert changed and untouched and all(after.get(x) == time for x, time in untouched.items())
    want = sorted(map(str, reports.report_daily_activity(dedup_jobs.dedup(ingest_posts(raw))).collect()))
    assert sorted(map(str, refresh_jobs.read_daily_report(spark, store).collect())) == want
    assert refresh_jobs.refresh_report(spark, store, batch).count() == 0 and files() == after


def test_a_day_that_loses_its_posts_leaves_the_report(spark, tmp_path):
    store = str(tmp_path)

    def post(day, fetched):
        row = dict.fromkeys(ARCHIVE_COLUMNS) | dict.fromkeys(("favorite_count", "retweet_count", "reply_count", "quote_count"), 1)
        return spark.createDataFrame([tuple((row | {"company": "a", "id": 1, "created_at_datetime": dt.datetime(2024, 5, day), "fetched_at": dt.datetime(2024, 6, fetched)}).values())], ARCHIVE)

    refresh_jobs.start_daily_report(post(1, 1), store)
    moved = refresh_jobs.refresh_report(spark, store, post(2, 2)).collect()
    assert sorted((x.day.day, x.change, x.posts) for x in moved) == [(1, "removed", None), (2, "added", 1)]
    assert [x.day.day for x in refresh_jobs.read_daily_report(spark, store).collect()] == [2]
    assert [x.change for x in refresh_jobs.refresh_report(spark, store, post(1, 3)).collect() if x.day.day == 1] == ["added"]
