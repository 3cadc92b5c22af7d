"""Physical plan checks: pushdown, pruning, Python only where intended, top-k limits."""

import re

from postlens.functions.scorers import ChecksumScorer
from postlens.operators import ingest, scoring
from postlens.plans import ingest_jobs, report_jobs
from postlens.plans.inputs import archive
from conftest import data_dir


def plan_of(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_ingest_runs_without_python(spark):
    plan = plan_of(archive(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_keyword_search_pushes_filters_and_prunes_columns(spark):
    df = ingest_jobs.keyword_search(spark, data_dir("sf0.001"))
    text = plan_of(df)
    assert "PushedFilters: [IsNotNull(text)" in text
    assert "ReadSchema: struct<id:bigint,company:string,created_at:string,text:string,lang:string,user:struct<screen_name:string>>" in text


def test_pandas_scorer_evaluated_once_per_job(spark):
    rows = scoring.sentiment_scored_rows(archive(spark, data_dir("sf0.001")), ChecksumScorer(native=False))
    strict = scoring.strict_rows(rows)
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan_of(strict), re.M)) == 1
    native = scoring.strict_rows(scoring.sentiment_scored_rows(archive(spark, data_dir("sf0.001")), ChecksumScorer()))
    assert "EvalPython" not in plan_of(native)


def test_top_k_limits_each_partition_before_shuffle(spark):
    df = report_jobs.top_hashtags(spark, data_dir("sf0.001"))
    df.collect()
    assert len(re.findall(r"^\(\d+\) WindowGroupLimit", plan_of(df), re.M)) >= 2


def test_filters_stay_in_one_stage(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/raw_posts.parquet")
    plan = plan_of(ingest.filter_handles(ingest.filter_languages(raw)))
    assert "Exchange" not in plan


def test_jobs_read_a_maintained_archive_table(spark, tmp_path):
    from postlens.plans import report_jobs
    from postlens.plans.inputs import ARCHIVE_SETTING
    from postlens.sources.archive import company_scan, write_archive

    root = data_dir("sf0.001")
    path = str(tmp_path / "archive")
    write_archive(archive(spark, root), path)
    derived = sorted(map(tuple, report_jobs.report_daily_activity(spark, root).collect()))
    spark.conf.set(ARCHIVE_SETTING, path)
    try:
        from_table = sorted(map(tuple, report_jobs.report_daily_activity(spark, root).collect()))
    finally:
        spark.conf.unset(ARCHIVE_SETTING)
    assert from_table == derived
    one = company_scan(spark, path, "lumetra")
    assert "PartitionFilters: [isnotnull(company" in plan_of(one)
    assert one.count() == archive(spark, root).filter("company = 'lumetra'").count()


def test_jobs_read_a_maintained_post_table(spark, tmp_path):
    from postlens.plans import dedup_jobs, report_jobs
    from postlens.plans.inputs import POSTS_SETTING, posts

    root = data_dir("sf0.001")
    path = str(tmp_path / "posts")
    dedup_jobs.write_post_table(posts(spark, root), path)
    derived = sorted(map(tuple, report_jobs.top_hashtags(spark, root).collect()))
    spark.conf.set(POSTS_SETTING, path)
    try:
        from_table = sorted(map(tuple, report_jobs.top_hashtags(spark, root).collect()))
    finally:
        spark.conf.unset(POSTS_SETTING)
    assert from_table == derived
