"""Behaviour that only shows on large or awkward inputs, provoked here with small ones."""

import pandas as pd
from pyspark.sql import functions as F

from postlens.functions.scorers import BatchScorer, _score_by_halves
from postlens.plans import history_jobs, ingest_jobs, stream_jobs
from postlens.operators.warehouse import with_normalized
from postlens.plans.inputs import raw_posts
from postlens.session import configure
from postlens.sources import csv as csv_io
from postlens.sources.csv import RECORDS_PER_BATCH, csv_sink, _split_records
from conftest import data_dir


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    root = f"{tmp_path}/landed posts"
    posts = raw_posts(spark, data_dir("sf0.001"))
    posts.repartition(3).write.parquet(f"{root}/raw_posts.parquet")
    assert stream_jobs.stream_ingest_posts(spark, root).count() == ingest_jobs.ingest_raw_posts(spark, root).count() > 0
    kept = stream_jobs.stream_dedup_posts(spark, root)
    ids = posts.where("id is not null").select("id").distinct().count()
    assert kept.where("id is not null").count() == ids


def test_one_rejected_text_does_not_split_its_whole_batch():
    calls = []

    def run(texts):
        calls.append(len(texts))
        if "bad" in texts:
            raise ValueError("rejected")
        return [(1.0, 0.0, 0.0)] * len(texts)

    rows = _score_by_halves(run, ["x"] * 40 + ["bad"] + ["x"] * 23)
    assert [i for i, x in enumerate(rows) if x[3]] == [40]
    assert len(calls) <= 13


def test_null_texts_never_reach_the_scorer(spark):
    def factory():
        def run(texts):
            assert None not in texts
            return [(1.0, 0.0, 0.0)] * len(texts)
        return run

    scored = spark.createDataFrame([("a",), (None,), ("b",)], "text string").select(BatchScorer(factory).score(F.col("text")).alias("s"))
    assert sorted(str(x.s.error) for x in scored.collect()) == ["None", "None", "ValueError: text input is null"]


def test_csv_keeps_white_space_at_the_edges(spark, tmp_path):
    csv_sink(spark.createDataFrame([("  edge  ", " Madrid ")], "a string, b string"), f"{tmp_path}/out")
    assert "  edge  * Madrid " in "".join(x.value + "\n" for x in spark.read.text(f"{tmp_path}/out").collect())


def test_legacy_file_with_an_unclosed_quote_still_splits():
    # Made-up file body: the quote that opens the long field is never closed.
    body = 'h1*h2\n1*ok\n2*"' + "x" * 200_000
    rows = pd.concat(_split_records([pd.DataFrame({"path": ["p"], "body": [body]})]))
    assert list(rows["record_no"]) == [1, 2] and len(rows["fields"].iloc[1][1]) == 200_000


def test_large_shuffles_are_dealt_to_many_tasks(spark):
    configure(spark)
    ids = spark.range(0, 5_000_000, 1, 4).select(F.xxhash64("id").alias("id")).distinct()
    # 40 MB of ids are shuffled.
    assert ids.select(F.spark_partition_id()).distinct().count() >= 3


def test_legacy_records_leave_python_in_small_batches():
    body = "header\n" + "1*text\n" * (2 * RECORDS_PER_BATCH + 1)
    sizes = [len(x) for x in _split_records([pd.DataFrame({"path": ["a", "b"], "body": [body, "header\n1*text\n"]})])]
    assert sizes == [RECORDS_PER_BATCH, RECORDS_PER_BATCH, 1, 1]


def test_merging_archives_passes_few_files_at_once(spark, tmp_path, monkeypatch):
    limits = []
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    shared = history_jobs.shared
    monkeypatch.setattr(history_jobs, "shared", lambda df: limits.append(spark.conf.get(setting)) or shared(df))
    before = spark.conf.get(setting)
    history_jobs.consolidate_archive(spark, data_dir("sf0.001"), f"{tmp_path}/merged")
    history_jobs.erase_accounts(spark, data_dir("sf0.001"), f"{tmp_path}/erased")
    assert limits == [str(csv_io.FILES_PER_BATCH)] * 2 and spark.conf.get(setting) == before


def test_large_shuffles_are_divided_however_few_partitions_are_configured(spark):
    few = spark.newSession()
    few.conf.set("spark.sql.shuffle.partitions", "1")
    configure(few)
    ids = few.range(0, 5_000_000, 1, 4).select(F.xxhash64("id").alias("id")).distinct()
    assert ids.select(F.spark_partition_id()).distinct().count() >= 3


def test_a_larger_number_of_partitions_is_kept(spark):
    many = spark.newSession()
    many.conf.set("spark.sql.shuffle.partitions", "5000")
    configure(many)
    assert many.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "5000"


def test_rows_without_a_location_do_not_meet_in_one_task(spark):
    session = spark.newSession()
    configure(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    posts = session.range(0, 5_000_000, 1, 4).select(F.xxhash64("id").alias("id"), F.when(F.col("id") < 2, " Madrid ").alias("location"))
    named = with_normalized(posts, "location", "name").select("name", F.spark_partition_id().alias("task"))
    found = named.agg(F.count("*"), F.count("name"), F.count_distinct("task")).first()
    assert found[:2] == (5_000_000, 2) and found[2] >= 3
