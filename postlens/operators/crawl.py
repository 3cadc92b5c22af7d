"""Crawl audits over the page log: stalls, request budget, crawl summaries and cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.functions.text import build_search_query, format_day, previous_day

# A stall fires when the carried last id has repeated this many times in a row.
STALL_REPEATS = 3
# Remote search budget: requests per credential slot per 15-minute window.
REQUEST_BUDGET = 120
BUDGET_WINDOW = "15 minutes"
# Cursor of a company with nothing archived yet.
DEFAULT_CURSOR = "2024-12-31"


def distinct_pages(page_log: DataFrame) -> DataFrame:
    """One row per (crawl_id, page_no); log rows written twice are copies of each other."""
    return page_log.dropDuplicates(["crawl_id", "page_no"])


# Pages per block of the segmented scan: every window partition holds at most this many pages.
PAGE_BLOCK = 4096


def carried_runs(pages: DataFrame, block: int = PAGE_BLOCK) -> DataFrame:
    """Carried last id and position in its run of equal carried ids, per crawl page.

    A crawl runs until it is stopped, so one crawl may hold a large share of the log. This is a
    segmented scan: pages are cut into blocks of ``block`` page numbers; windows run inside a
    block, and what crosses block boundaries (the last kept id so far, the page count so far,
    the start of the current run) comes from one summary row per block, scanned per crawl. No
    window partition holds more than one block, however long a single crawl runs.
    """
    by_block = ["crawl_id", "block"]
    in_block = Window.partitionBy(*by_block).orderBy("page_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks_before = Window.partitionBy("crawl_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    paged = pages.withColumn("block", F.floor(F.col("page_no") / F.lit(block))).withColumn(
        "local_n", F.row_number().over(in_block)
    ).withColumn("local_carry", F.last("last_kept_id", ignorenulls=True).over(upto))
    summary = paged.groupBy(*by_block).agg(
        F.max_by(F.col("last_kept_id"), F.when(F.col("last_kept_id").isNotNull(), F.col("page_no"))).alias("block_last"),
        F.count(F.lit(1)).alias("block_pages"),
    ).select(
        *by_block,
        F.last("block_last", ignorenulls=True).over(blocks_before).alias("carry_in"),
        F.coalesce(F.sum("block_pages").over(blocks_before), F.lit(0)).alias("offset"),
    )
    keep = [c for c in pages.columns]
    carried = paged.join(summary, by_block).select(
        *keep,
        "block",
        F.coalesce("local_carry", "carry_in").alias("carried_id"),
        (F.col("offset") + F.col("local_n")).alias("idx"),
        F.col("carry_in"),
        F.col("local_n"),
    )
    prev = F.when(F.col("local_n") == 1, F.col("carry_in")).otherwise(F.lag("carried_id").over(in_block))
    changed = prev.isNull() | F.col("carried_id").isNull() | (prev != F.col("carried_id"))
    flagged = carried.withColumn("change_idx", F.when(changed, F.col("idx")))
    flagged = flagged.withColumn("local_start", F.last("change_idx", ignorenulls=True).over(upto))
    starts = flagged.groupBy(*by_block).agg(F.max("change_idx").alias("block_start")).select(
        *by_block, F.last("block_start", ignorenulls=True).over(blocks_before).alias("start_in")
    )
    return flagged.join(starts, by_block).select(
        *keep,
        "carried_id",
        (F.col("idx") - F.coalesce("local_start", "start_in") + 1).alias("run_position"),
    )


def stall_fires(carried_id, run_position, repeats: int = STALL_REPEATS):
    """The 4th, 7th, 10th ... page of a run fires: the counter fires at three and resets."""
    return (
        carried_id.isNotNull()
        & (run_position >= repeats + 1)
        & (((run_position - 1) % repeats) == 0)
    )


def stall_detection(page_log: DataFrame, repeats: int = STALL_REPEATS, block: int = PAGE_BLOCK) -> DataFrame:
    """Pages where the carried last kept id has repeated ``repeats`` times in a row."""
    runs = carried_runs(distinct_pages(page_log).select("crawl_id", "page_no", "last_kept_id"), block)
    return runs.filter(stall_fires(F.col("carried_id"), F.col("run_position"), repeats)).select(
        "crawl_id", "page_no", "carried_id", F.col("run_position").cast("int").alias("run_position")
    )


def rate_budget_windows(page_log: DataFrame, budget: int = REQUEST_BUDGET) -> DataFrame:
    """Requests per credential slot in clock-aligned 15-minute windows, flagged over budget."""
    pages = distinct_pages(page_log)
    return (
        pages.groupBy("account_slot", F.window("fetched_at", BUDGET_WINDOW).start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("crawl_id").alias("crawls"))
        .withColumn("over_budget", F.col("requests") > budget)
    )


def crawl_summary(page_log: DataFrame, repeats: int = STALL_REPEATS, block: int = PAGE_BLOCK) -> DataFrame:
    """Per crawl: company and cursor of its first page, pages, fetch span, returns, stalls."""
    runs = carried_runs(distinct_pages(page_log), block)
    first_query = F.min_by("search_query", "page_no")
    fires = stall_fires(F.col("carried_id"), F.col("run_position"), repeats)
    summary = runs.groupBy("crawl_id").agg(
        first_query.alias("q"),
        F.count(F.lit(1)).alias("pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.sum("returned").cast("long").alias("returned"),
        F.count_if(F.col("last_kept_id").isNull()).alias("empty_pages"),
        F.count_if(fires).alias("stalls"),
    )
    return summary.select(
        "crawl_id",
        F.substring_index("q", " until:", 1).alias("company"),
        F.when(F.col("q").contains(" until:"), F.element_at(F.split("q", " until:", 2), 2)).alias("cursor_day"),
        "pages",
        "first_fetch",
        "last_fetch",
        "returned",
        "empty_pages",
        "stalls",
    )


def backfill_cursor(companies: DataFrame, archive: DataFrame, default: str = DEFAULT_CURSOR) -> DataFrame:
    """Earliest archived creation day per tracked company, or the default when it has none.

    The archive is reduced to one row per company before the join, so the tracked list
    (one row per company) meets an aggregate the size of the company list.
    """
    earliest = archive.groupBy("company").agg(F.min("created_at_datetime").alias("earliest"))
    return companies.select("company").join(earliest, "company", "left").select(
        "company", F.coalesce(format_day("earliest"), F.lit(default)).alias("cursor_day")
    )


def next_search_queries(companies: DataFrame, archive: DataFrame, default: str = DEFAULT_CURSOR) -> DataFrame:
    """Next backwards search string per active company, plus the day-before fallback."""
    active = companies.filter(F.col("active"))
    cursors = backfill_cursor(active, archive, default)
    return active.select("company", "keyword").join(cursors, "company").select(
        "company",
        "cursor_day",
        build_search_query(F.col("keyword"), F.col("cursor_day")).alias("search_query"),
        previous_day(F.col("cursor_day")).alias("previous_day"),
    )


def crawl_yield(page_log: DataFrame, kept_rows: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Per crawl: posts the service returned, rows that landed, and rows kept by the filters.

    ``landed_rows`` and ``kept_rows`` are raw posts before and after the language and handle
    filters; both are counted per crawl (partial aggregates) and joined to the page totals.
    """
    returned = distinct_pages(page_log).groupBy("crawl_id").agg(
        F.sum("returned").cast("long").alias("returned"), F.count(F.lit(1)).alias("pages")
    )
    landed = landed_rows.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("landed"))
    kept = kept_rows.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("kept"))
    joined = returned.join(landed, "crawl_id", "left").join(kept, "crawl_id", "left")
    return joined.select(
        "crawl_id",
        "pages",
        "returned",
        F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        (F.coalesce("kept", F.lit(0)) / F.when(F.col("returned") > 0, F.col("returned"))).alias("kept_share"),
    )
