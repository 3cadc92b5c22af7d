"""Scoring CSV files where they lie: records in, one sentiments file per company out."""

import csv
import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.plans import sentiment_jobs
from postlens.schemas import EXPORT_COLUMNS
from postlens.sources import csv as csv_io

HEADER = "*".join(EXPORT_COLUMNS)


def record(id, text="hola", user=7, parent="N/A", views="12.0", tags="['a', 'ñ']", end="0"):
    return f"{user}*ana*{id}*2024-05-01 23:30:00-02:00*{text}*es*0*1*2*{views}*N/A*{tags}*{parent}*<Tweet id=x>*{end}"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    # Records made up for the test, including deliberately corrupted ones.
    root = tmp_path_factory.mktemp("landed files")
    files = {
        "lumetra/posts 1+ñ%.csv": [record(1, '" dos * ""líneas""\ny\r\nmás "'), record(2, ""), record("", "sin id"), "3*eve", record("x4"), record(5, end="0*1")],
        "lumetra/2024/posts-2.csv": [record(1, "otra vez"), record(1, "otra vez"), record(9, parent="99", tags="N/A")],
        "tecnova/empty.csv": [],
        "brisel/windows.csv": [record(6, "uno") + "\r", record(7, "dos", end="") + "\r"],
    }
    for name, lines in files.items():
        path = root / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join([HEADER + ("\r" if "windows" in name else ""), *lines, ""]).encode())
    return str(root)


def test_files_equal_their_bodies_in_a_table(spark, folder):
    files = []
    for place, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(place, name)
            with open(path, newline="", encoding="utf-8") as file:
                files.append((os.path.relpath(path, folder), dt.datetime(2024, 7, 1), file.read()))
    table = spark.createDataFrame(files, "path string, written_at timestamp, body string")
    want = csv_io.legacy_records(table).drop("record_no")
    got = csv_io.stored_records(spark, folder)
    assert got.columns == want.columns
    assert Counter(map(str, got.collect())) == Counter(map(str, want.collect()))


def test_every_record_is_scored_or_set_aside(spark, folder, tmp_path):
    out = str(tmp_path)
    rows = sentiment_jobs.sentiment_job_csv(spark, folder, out).collect()
    assert sorted((x.company, x.id) for x in rows) == [("brisel", 6), ("brisel", 7), ("lumetra", 1), ("lumetra", 1), ("lumetra", 1), ("lumetra", 9)]
    assert [x.id for x in spark.read.parquet(f"{out}/rejects").collect()] == [2]
    aside = spark.read.parquet(f"{out}/quarantine")
    assert aside.columns == ["path", "reason"] and Counter(x.reason for x in aside.collect()) == {"field_count": 2, "bad_id": 1}
    one = next(x for x in rows if x.path.endswith("%.csv"))
    assert one.text == ' dos * "líneas"\ny\r\nmás ' and one.created_at_datetime == dt.datetime(2024, 5, 2, 1, 30) and one.view_count == 12

    assert sorted(x for x in os.listdir(f"{out}/csv") if x.endswith(".csv")) == ["brisel_sentiments.csv", "lumetra_sentiments.csv"]
    written = []
    for company in ("brisel", "lumetra"):
        with open(f"{out}/csv/{company}_sentiments.csv", newline="", encoding="utf-8") as file:
            written += [(company, x["id"], x["text"], x["path"], x["created_at_datetime"], x["hashtags"], x["Sentimiento"], float(x["Polaridad"]))
                        for x in csv.DictReader(file, delimiter="*")]
    assert Counter(written) == Counter(
        (x.company, str(x.id), x.text, x.path, "2024-05-02 01:30:00+00:00", "['a', 'ñ']" if x.hashtags else "N/A", x.Sentimiento, x.Polaridad) for x in rows)


def test_written_files_can_be_read_again(spark, folder, tmp_path):
    out = str(tmp_path)
    rows = sentiment_jobs.sentiment_job_csv(spark, folder, out)
    added = T.StructType().add("path", "string").add("Sentimiento", "string").add("Polaridad", "double")
    schema = T.StructType(csv_io.EXPORT_READ_SCHEMA.fields + added.fields)
    back = csv_io.csv_scan(spark, f"{out}/csv", schema, timestampFormat=csv_io.LEGACY_TIME_FORMAT)
    columns = ["id", "text", "username", "created_at_datetime", "view_count", "quote", "path", "Sentimiento", "Polaridad"]
    assert Counter(map(tuple, back.select(columns).collect())) == Counter(map(tuple, rows.select(columns).collect()))
    assert back.filter(F.col("in_reply_to") == "99").count() == 1
