"""Command line: run one job over a folder of landed tables.

    python -m postlens report_sentiment /data/landed --show 20
    python -m postlens warehouse_load /data/landed --master local[8]
    python -m postlens top_hashtags /data/landed --out /reports/top_hashtags

With ``--out`` the result is written as Parquet (overwriting that folder); otherwise the first
``--show`` rows are printed. Spark settings come from ``--conf key=value`` or spark-submit.
"""

from __future__ import annotations

import argparse
import inspect

from postlens.plans import (
    care_jobs,
    crawl_jobs,
    dedup_jobs,
    export_jobs,
    history_jobs,
    ingest_jobs,
    quality_jobs,
    refresh_jobs,
    repair_jobs,
    report_jobs,
    sentiment_jobs,
    stream_jobs,
    thread_jobs,
    topic_jobs,
    warehouse_jobs,
)

MODULES = (
    ingest_jobs, export_jobs, dedup_jobs, crawl_jobs, quality_jobs, sentiment_jobs,
    warehouse_jobs, report_jobs, thread_jobs, stream_jobs, history_jobs, topic_jobs, care_jobs, repair_jobs, refresh_jobs,
)


def jobs() -> dict:
    """Every job of (spark, tables folder) defined in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = fn.__annotations__.get("return") in ("DataFrame", "pyspark.sql.DataFrame")
            if names[:2] in (["spark", "root"], ["spark", "folder"]) and optional_rest and returns_frame:
                found[name] = fn
    return found


def main(argv=None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="postlens", description="Run one postlens job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables", help="folder holding <table>.parquet files, or archive/<company>/*.csv for sentiment_job_csv")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)

    from postlens.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **conf)
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
