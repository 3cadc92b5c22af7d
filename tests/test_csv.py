"""Legacy CSV: lossless export round trip and parsing of awkward legacy archive files."""

import csv
import datetime as dt

from postlens.sources import csv as csv_io
from postlens.schemas import ARCHIVE, EXPORT_COLUMNS


def archive_rows(spark, rows):
    base = {f.name: None for f in ARCHIVE.fields}
    base.update(reply_count=0, retweet_count=0, favorite_count=0, quote_count=0, company="lumetra")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in ARCHIVE.fields) for r in rows], ARCHIVE)


def test_export_round_trip_is_lossless(spark, tmp_path):
    t = dt.datetime(2024, 5, 2, 1, 30)
    rows = [
        dict(id=1, created_at_datetime=t, location="a * b", text="  edge spaces  ", hashtags=["a", "ñ"]),
        dict(id=2, created_at_datetime=t, location='say "hi" * now', text="line\r\nbreak", in_reply_to=1780000000000000001),
        dict(id=3, created_at_datetime=t, location="two\nlines", text="", lang=""),
        dict(id=5, created_at_datetime=t, location="\\N", username="\\\\N", text="\\n", quote="x\\N"),
        dict(id=4, created_at_datetime=t, location=None, text=None, company="tecnova", quote='<Tweet id="5">'),
    ]
    df = archive_rows(spark, rows)
    out = str(tmp_path / "export")
    csv_io.write_archive_csv(df, out)
    back = {r.id: r for r in csv_io.read_archive_csv(spark, out).collect()}
    expected = {r.id: r for r in csv_io.export_frame(df).collect()}
    assert back.keys() == expected.keys()
    for k in expected:
        for c in EXPORT_COLUMNS + ["company"]:
            assert getattr(back[k], c) == getattr(expected[k], c), (k, c)
    assert back[2].in_reply_to == "1780000000000000001"
    assert back[1].hashtags == "['a', 'ñ']"


HEADER = "*".join(EXPORT_COLUMNS)


def test_legacy_files_parse_and_quarantine(spark):
    # Records made up for the test, including deliberately truncated and corrupted ones.
    good = '1*ana*100*2024-05-01 23:30:00-02:00*"texto con * y ""comillas""\nen dos líneas"*es*0*1*2*12.0*N/A*[\'a\', \'ñ\']*1.78e+18**3'
    plain = "2*bob*101*2024-05-02 10:00:00+00:00*hola*N/A*0*0*0**Madrid*N/A*99*<Tweet id=\"9\">*0"
    truncated = "3*eve*102*2024-05-02"
    bad_id = "4*joe*abc*2024-05-02 10:00:00+00:00*x*es*0*0*0*1*N/A*N/A*N/A**0"
    files = spark.createDataFrame(
        [
            ("archive/lumetra/posts-1.csv", dt.datetime(2024, 7, 1), "\n".join([HEADER, good, plain, truncated, bad_id]) + "\n"),
            ("archive/tecnova/posts-2.csv", dt.datetime(2024, 7, 2), HEADER + "\n"),
            ("archive/tecnova/posts-3.csv", dt.datetime(2024, 7, 3), HEADER + "\n" + plain + "\n"),
        ],
        "path string, written_at timestamp, body string",
    )
    rows = {(r.path, r.id): r for r in csv_io.import_legacy_archive(files).collect()}
    assert set(rows) == {("archive/lumetra/posts-1.csv", 100), ("archive/lumetra/posts-1.csv", 101), ("archive/tecnova/posts-3.csv", 101)}
    g = rows[("archive/lumetra/posts-1.csv", 100)]
    assert g.text == 'texto con * y "comillas"\nen dos líneas'
    assert g.created_at_datetime == dt.datetime(2024, 5, 2, 1, 30)
    assert g.view_count == 12 and g.in_reply_to is None and g.location is None
    assert g.hashtags == ["a", "ñ"] and g.company == "lumetra"
    p = rows[("archive/lumetra/posts-1.csv", 101)]
    assert p.lang is None and p.view_count is None and p.in_reply_to == 99 and p.location == "Madrid"
    reasons = sorted(r.reason for r in csv_io.legacy_quarantine(files).collect())
    assert reasons == ["bad_id", "field_count"]


def test_missing_or_header_only_archive_reads_empty(spark, tmp_path):
    missing = csv_io.load_archive_or_empty(spark, str(tmp_path / "nothing-here"))
    assert missing.count() == 0 and missing.columns[:15] == EXPORT_COLUMNS
    folder = tmp_path / "export" / "company=lumetra"
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_text("*".join(EXPORT_COLUMNS) + "\n")
    assert csv_io.load_archive_or_empty(spark, str(tmp_path / "export")).count() == 0


def python_import(bodies):
    """Plain-Python statement of the legacy import rules: (good rows, quarantine reasons)."""
    import ast
    import csv
    import io
    import re

    integer = re.compile(r"[+-]?\d+")
    integral_float = re.compile(r"[+-]?\d+\.0+")
    good, bad = [], []
    for path, body in bodies:
        for i, rec in enumerate(csv.reader(io.StringIO(body, newline=""), delimiter="*", quotechar='"')):
            if i == 0 or not rec:
                continue
            if len(rec) != 15:
                bad.append((path, i, "field_count"))
                continue
            v = dict(zip(EXPORT_COLUMNS, rec))
            row, reason = {}, None
            for name in ("user_id", "id", "reply_count", "retweet_count", "favorite_count", "quote_count"):
                x = v[name]
                row[name] = int(x) if integer.fullmatch(x) and -(2**63) <= int(x) < 2**63 else None
                if x != "" and row[name] is None:
                    reason = reason or f"bad_{name}"
            x = v["view_count"]
            row["view_count"] = (
                int(x) if integer.fullmatch(x) else int(x.split(".")[0]) if integral_float.fullmatch(x) else None
            )
            if x != "" and row["view_count"] is None:
                reason = reason or "bad_view_count"
            x = v["created_at_datetime"]
            try:
                t = dt.datetime.strptime(x, "%Y-%m-%d %H:%M:%S%z")
                row["created_at_datetime"] = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
            except ValueError:
                row["created_at_datetime"] = None
                if x != "":
                    reason = reason or "bad_created_at_datetime"
            def marker(s):
                return None if s in ("", "N/A") else s

            x = marker(v["in_reply_to"])
            row["in_reply_to"] = int(x) if x is not None and integer.fullmatch(x) else None
            x = marker(v["hashtags"])
            row["hashtags"] = None if x is None else list(ast.literal_eval(x))
            row["lang"], row["location"] = marker(v["lang"]), marker(v["location"])
            for name in ("username", "text", "quote"):
                row[name] = v[name] if v[name] != "" else None
            if reason:
                bad.append((path, i, reason))
            else:
                good.append((path, tuple(row[c] if not isinstance(row[c], list) else tuple(row[c]) for c in EXPORT_COLUMNS)))
    return good, bad


import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_legacy_import_matches_plain_python(spark, folder):
    from collections import Counter

    from conftest import data_dir
    from postlens.sources.tables import read_table

    files = read_table(spark, data_dir(folder), "archive_files")
    good, bad = python_import([(r.path, r.body) for r in files.collect()])
    got = Counter(
        (r.path, tuple(tuple(x) if isinstance(x, list) else x for x in (r[c] for c in EXPORT_COLUMNS)))
        for r in csv_io.import_legacy_archive(files).collect()
    )
    assert got == Counter(good)
    assert Counter((r.path, r.record_no, r.reason) for r in csv_io.legacy_quarantine(files).collect()) == Counter(bad)


def test_strict_job_writes_one_csv_per_company(spark, tmp_path):
    import os

    from conftest import data_dir
    from postlens.plans import sentiment_jobs

    out = str(tmp_path / "sentiments")
    labelled = sentiment_jobs.sentiment_job_strict(spark, data_dir("sf0.001"), out=out)
    per_company = {r.company: r["count"] for r in labelled.groupBy("company").count().collect()}
    files = sorted(f for f in os.listdir(f"{out}/csv") if f.endswith("_sentiments.csv"))
    assert files == sorted(f"{c}_sentiments.csv" for c in per_company)
    for company, n in per_company.items():
        path = f"{out}/csv/{company}_sentiments.csv"
        with open(path, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "*".join(EXPORT_COLUMNS + ["Sentimiento", "Polaridad"])
        back = spark.read.options(sep="*", header="true", multiLine="true", escape='"').csv(path)
        assert back.count() == n
    assert spark.read.parquet(f"{out}/rejects").count() == labelled.sparkSession.read.parquet(f"{out}/scored_all").filter("error IS NOT NULL").count()


def test_no_task_writes_all_rows_of_a_company(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 4).selectExpr("id", "concat('a*\n', id) AS text", "if(id < 990, 'large', 'small') AS company")
    spark.sparkContext.setJobGroup("csv-per-company", "one large company")
    files = csv_io.write_csv_per_company(rows, f"{tmp_path}/csv", f"{tmp_path}/staging")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [x for job in tracker.getJobIdsForGroup("csv-per-company") for x in tracker.getJobInfo(job).stageIds]
    assert stages and min(tracker.getStageInfo(x).numTasks for x in stages) >= 4
    back = []
    for path in files:
        with open(path, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, delimiter="*")
        assert header == ["id", "text"]
        back.append(sorted(int(x) for x, text in records if text == f"a*\n{x}"))
    assert back == [list(range(990)), list(range(990, 1000))]
