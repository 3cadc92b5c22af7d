"""'*'-separated CSV: the legacy archive format, the sentiment exports and their readers."""

from __future__ import annotations

import csv as pycsv
import io
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import hashtags_literal, or_not_available, parent_literal
from postlens.schemas import ARCHIVE, EXPORT_COLUMNS
from postlens.session import path_exists

SEPARATOR = "*"
# Marker for null on lossless round trips; exports for legacy readers leave it empty.
LOSSLESS_NULL = "\\N"
# Creation times as the legacy tool wrote them: 2024-02-08 16:08:25+00:00.
LEGACY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"


def lossless_options(for_read: bool = False) -> dict[str, str]:
    """Writer and reader options under which every string value round-trips exactly.

    The writer quotes an empty string as ``""`` and writes null as ``\\N``; the reader keeps
    its default empty value, so ``""`` reads back as an empty string and ``\\N`` as null.
    """
    options = {
        "sep": SEPARATOR,
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": LOSSLESS_NULL,
        "emptyValue": '""',
        "timestampFormat": LEGACY_TIME_FORMAT,
    }
    if for_read:
        del options["emptyValue"]
    return options


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read '*'-separated CSV files with a header, in a folder and all below it.

    Records may span lines, so one task reads a whole file, as a stream. Records end with a line feed;
    a carriage return is part of the value it stands in.
    """
    opts = {"sep": SEPARATOR, "header": "true", "multiLine": "true", "escape": '"', "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "recursiveFileLookup": "true"}
    return spark.read.schema(schema).options(**{**opts, **options}).csv(path)


# White space at the edges of a value is part of it.
WRITE_OPTIONS = {"sep": SEPARATOR, "header": "true", "escape": '"',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_sink(df: DataFrame, path: str, **options) -> None:
    """Overwrite a folder of '*'-separated CSV part files with headers."""
    opts = {**WRITE_OPTIONS, **options}
    df.write.mode("overwrite").options(**opts).csv(path)


def export_frame(archive: DataFrame, extra=()) -> DataFrame:
    """Archive rows in the legacy export form: 'N/A' markers and bracketed hashtag lists.

    The fifteen export columns come first, then company and any ``extra`` columns.
    """
    rendered = {
        "lang": or_not_available("lang"),
        "location": or_not_available("location"),
        "hashtags": hashtags_literal("hashtags"),
        "in_reply_to": parent_literal("in_reply_to"),
    }
    return archive.select(
        *[rendered[c].alias(c) if c in rendered else F.col(c) for c in EXPORT_COLUMNS], "company", *extra
    )


EXPORT_READ_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name in ("hashtags", "in_reply_to") else f.dataType)
        for f in ARCHIVE.fields
        if f.name in EXPORT_COLUMNS
    ]
)


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select(*(change(F.col(x.name)).alias(x.name) if x.dataType == T.StringType() and x.name != "company" else x.name for x in df.schema))


def _marker_escaped(c: Column) -> Column:
    """Text that reads like the null marker, or like one escaped before, gets one more backslash."""
    return F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c)


def _marker_restored(c: Column) -> Column:
    return F.when(c.rlike(r"^\\+N\z"), F.substr(c, F.lit(2))).otherwise(c)


def write_archive_csv(archive: DataFrame, root: str) -> None:
    """Overwrite one CSV folder per company (``root/company=<name>``), header of 15 columns."""
    _text_columns(export_frame(archive), _marker_escaped).write.mode("overwrite").options(**lossless_options()).partitionBy("company").csv(root)


def read_archive_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read the per-company export folders back with the writer's options."""
    schema = T.StructType(EXPORT_READ_SCHEMA.fields + [T.StructField("company", T.StringType())])
    rows = spark.read.options(**lossless_options(for_read=True)).schema(schema).option("basePath", root).csv(root)
    return _text_columns(rows, _marker_restored)


def write_csv_per_company(df: DataFrame, root: str, staging: str, **options) -> list[str]:
    """One CSV file per company, named ``<company>_sentiments.csv`` under ``root``.

    In a mounted folder all tasks write parts, which are then copied side by side to their places in the files, so no
    task handles all rows of a company. Other storage can't write into the middle of a file; there, one task
    writes each company's file.
    """
    spark = df.sparkSession
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    run = jvm.org.apache.hadoop.fs.Path(f"{staging.rstrip('/')}/{uuid.uuid4().hex}")
    fs = run.getFileSystem(conf)
    mounted = fs.getUri().getScheme() == "file"
    settings = {**WRITE_OPTIONS, **options}
    base = jvm.org.apache.hadoop.fs.Path(run, "files")
    if mounted:
        parts = jvm.org.apache.hadoop.fs.Path(run, "parts")
        df.write.options(**{**settings, "header": "false"}).partitionBy("company").csv(parts.toString())
        header = settings["sep"].join(x for x in df.columns if x != "company") + "\n"
        _join_parts(spark, parts.toUri().getPath(), base.toUri().getPath(), header)
    else:
        df.repartition("company").write.options(**settings).partitionBy("company").csv(base.toString())
    written = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("company="):
            continue
        company = name.split("=", 1)[1]
        written.append(
            _move_single_part(spark, status.getPath().toString(), f"{root.rstrip('/')}/{company}_sentiments.csv")
        )
    fs.delete(run, True)  # made above
    return sorted(written)


def _join_parts(spark: SparkSession, parts: str, files: str, header: str) -> None:
    """Make one file, ``part-0.csv``, of the parts in each folder of ``parts``, in a folder of that name under ``files``."""
    pieces = []
    os.makedirs(files)
    for company in sorted(x.name for x in os.scandir(parts) if x.is_dir()):
        os.mkdir(f"{files}/{company}")
        file = f"{files}/{company}/part-0.csv"
        with open(file, "wb") as out:
            start = out.write(header.encode())
        for part in sorted(x.name for x in os.scandir(f"{parts}/{company}") if x.name.startswith("part-")):
            pieces.append((f"{parts}/{company}/{part}", file, start))
            start += os.path.getsize(f"{parts}/{company}/{part}")
    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(_copy_part)


def _copy_part(piece: tuple[str, str, int]) -> None:
    """Copy a part to its place in a file. A repeated attempt writes the same bytes again."""
    part, file, start = piece
    with open(part, "rb") as source, open(file, "r+b") as target:
        target.seek(start)
        shutil.copyfileobj(source, target, 1 << 20)


def _move_single_part(spark: SparkSession, folder: str, target: str) -> str:
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(folder)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst):
        raise FileExistsError(f"{target} exists; write each run to a new output folder")
    if not fs.rename(parts[0], dst):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    return target


# ---------------------------------------------------------------------------------------------
# Legacy archive files: a table of (path, body) where each body is a whole '*'-separated file.

RECORD_SCHEMA = "path string, record_no int, fields array<string>"
# Whole files per Arrow batch while splitting legacy bodies: each row is an entire file, so
# the batch is capped at a few files to bound Python memory per task.
FILES_PER_BATCH = 8
# Records handed back to Spark at once, however many a file has.
RECORDS_PER_BATCH = 5000


@contextmanager
def few_files_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside pass ``FILES_PER_BATCH`` rows at once to Python."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(setting, None)
    spark.conf.set(setting, str(FILES_PER_BATCH))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous)


def _split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split each file body into records of fields (quotes doubled inside quoted fields)."""
    # An unclosed quote can make the rest of a file one field; its record is then set aside as broken.
    pycsv.field_size_limit(2**31 - 1)
    for pdf in batches:
        for path, body in zip(pdf["path"], pdf["body"]):
            if body is None:
                continue
            reader = pycsv.reader(io.StringIO(body, newline=""), delimiter=SEPARATOR, quotechar='"', doublequote=True, strict=False)
            # Without the header line and blank lines.
            records = ((i, record) for i, record in enumerate(reader) if i and record)
            while some := list(islice(records, RECORDS_PER_BATCH)):
                numbers, fields = zip(*some)
                yield pd.DataFrame({"path": path, "record_no": numbers, "fields": pd.Series(fields, dtype=object)})


INTEGER_TEXT = r"^[+-]?\d+$"
INTEGRAL_FLOAT_TEXT = r"^[+-]?\d+\.0+$"


def _blank_to_null(c):
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def _marker_to_null(c):
    return F.when((c == "") | (c == "N/A"), F.lit(None).cast("string")).otherwise(c)


def legacy_records(archive_files: DataFrame) -> DataFrame:
    """Parse every legacy file body into typed candidate rows plus a quarantine reason (or null).

    Python only splits records (one file per call, as a multi-line CSV file is not splittable);
    typing and validation are Spark expressions.
    """
    recs = archive_files.select("path", "body").mapInPandas(_split_records, RECORD_SCHEMA)
    raw = {name: F.get(F.col("fields"), i) for i, name in enumerate(EXPORT_COLUMNS)}
    return _typed_records(recs, raw, F.size("fields") != len(EXPORT_COLUMNS), "record_no")


def stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the legacy CSV files that lie under ``folder/archive/<company>/``, as ``legacy_records`` does.

    The files are split into records where they are read, by Spark's own CSV parser.
    """
    broken = "broken_record"
    schema = T.StructType([T.StructField(x, T.StringType()) for x in (*EXPORT_COLUMNS, broken)])
    # Columns are not pruned, since a record with missing fields shows only when all are parsed.
    lines = csv_scan(spark, f"{folder.rstrip('/')}/archive", schema, columnNameOfCorruptRecord=broken, columnPruning="false")
    # File paths come percent-encoded; a plus sign in them is itself.
    location = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    recs = lines.select("*", F.regexp_extract(location, r"(?:^|.*/)(archive/[^/]+/.+)$", 1).alias("path"))
    raw = {name: F.col(name) for name in EXPORT_COLUMNS}
    # Files written on Windows end their records with a carriage return too.
    raw[EXPORT_COLUMNS[-1]] = F.regexp_replace(EXPORT_COLUMNS[-1], "\r$", "")
    return _typed_records(recs, raw, F.col(broken).isNotNull())


def _typed_records(recs: DataFrame, raw: dict[str, Column], wrong_count: Column, *extra: str) -> DataFrame:
    """Archive columns typed from the text fields ``raw``, company, path, ``extra`` columns and reason."""
    def long_of(name):
        v = _blank_to_null(raw[name])
        return v, F.when(v.rlike(INTEGER_TEXT), v.try_cast("long"))

    out = {}
    bad = []
    for name in ("user_id", "id", "reply_count", "retweet_count", "favorite_count", "quote_count"):
        v, parsed = long_of(name)
        out[name] = parsed
        bad.append(F.when(v.isNotNull() & parsed.isNull(), F.lit(f"bad_{name}")))
    view = _blank_to_null(raw["view_count"])
    view_parsed = F.when(view.rlike(INTEGER_TEXT), view.try_cast("long")).when(
        view.rlike(INTEGRAL_FLOAT_TEXT), F.split(view, r"\.").getItem(0).try_cast("long")
    )
    out["view_count"] = view_parsed
    bad.append(F.when(view.isNotNull() & view_parsed.isNull(), F.lit("bad_view_count")))
    created = _blank_to_null(raw["created_at_datetime"])
    created_parsed = F.try_to_timestamp(created, F.lit(LEGACY_TIME_FORMAT))
    out["created_at_datetime"] = created_parsed
    bad.append(F.when(created.isNotNull() & created_parsed.isNull(), F.lit("bad_created_at_datetime")))
    parent = _marker_to_null(raw["in_reply_to"])
    out["in_reply_to"] = F.when(parent.rlike(INTEGER_TEXT), parent.try_cast("long"))
    tags = _marker_to_null(raw["hashtags"])
    out["hashtags"] = F.from_json(tags, "array<string>")
    out["lang"] = _marker_to_null(raw["lang"])
    out["location"] = _marker_to_null(raw["location"])
    for name in ("username", "text", "quote"):
        out[name] = _blank_to_null(raw[name])
    reason = F.when(wrong_count, F.lit("field_count")).otherwise(F.coalesce(*bad))
    return recs.select(
        *[out[c].alias(c) for c in EXPORT_COLUMNS],
        F.regexp_extract("path", r"^archive/([^/]+)/", 1).alias("company"),
        "path",
        *extra,
        reason.alias("reason"),
    )


def import_legacy_archive(archive_files: DataFrame) -> DataFrame:
    """Typed archive rows from every well-formed record of every legacy file."""
    recs = legacy_records(archive_files)
    return recs.filter(F.col("reason").isNull()).select(*EXPORT_COLUMNS, "company", "path")


def legacy_quarantine(archive_files: DataFrame) -> DataFrame:
    """Malformed legacy records: path, record number and reason."""
    recs = legacy_records(archive_files)
    return recs.filter(F.col("reason").isNotNull()).select("path", "record_no", "reason")


def load_archive_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """The exported archive folders, or an empty table with the same columns when the folder
    does not exist yet (a first run). A folder of header-only files also reads as empty."""
    if not path_exists(spark, root):
        schema = T.StructType(EXPORT_READ_SCHEMA.fields + [T.StructField("company", T.StringType())])
        return spark.createDataFrame([], schema)
    return read_archive_csv(spark, root)
