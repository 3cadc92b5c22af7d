"""Stall alerts over the page-log stream, with per-crawl state.

Log rows may arrive twice or out of page order. Each crawl keeps, in the state store, the next
page number it expects, the carried last id, the position in the current run and the pages that
arrived early. Pages are consumed strictly in page order, so an alert is emitted only once the
pages before it are known, and then exactly once. Pages behind one that never came keep waiting until
the stream is closed, which writes what they raise.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from postlens.operators.crawl import STALL_REPEATS
from postlens.session import path_exists
from postlens.streaming.sources import with_trigger

ALERT_SCHEMA = "crawl_id long, page_no int, carried_id long, run_position int"
STATE_SCHEMA = "next_page int, carried long, run_position int, pending_pages array<int>, pending_ids array<long>"


def advance(state: tuple, pages: list[tuple[int, int | None]], repeats: int = STALL_REPEATS,
            complete: bool = False):
    """Consume newly arrived pages; return the new state and the firing (page, id, position).

    With ``complete``, no more pages will come, so missing ones are skipped.
    ``state`` is (next_page, carried, run_position, {page: last_kept_id}) for pages not yet
    consumed. Pages below next_page, or already pending, are copies and are ignored.
    """
    next_page, carried, run_position, pending = state
    pending = dict(pending)
    for page, last_id in pages:
        if page >= next_page and page not in pending:
            pending[page] = last_id
    fired = []
    while next_page in pending or complete and pending:
        if next_page not in pending:
            next_page = min(pending)
        last_id = pending.pop(next_page)
        new_carried = last_id if last_id is not None else carried
        if new_carried is not None and new_carried == carried and run_position > 0:
            run_position += 1
        else:
            run_position = 1
        carried = new_carried
        if carried is not None and run_position >= repeats + 1 and (run_position - 1) % repeats == 0:
            fired.append((next_page, carried, run_position))
        next_page += 1
    return (next_page, carried, run_position, pending), fired


def _update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    crawl_id = int(key[0])
    if state.exists:
        nxt, carried, pos, pages, ids = state.get
        current = (nxt, carried, pos, dict(zip(pages or [], ids or [])))
    else:
        current = (1, None, 0, {})
    arrived = []
    for pdf in batches:
        for page, last_id in zip(pdf["page_no"], pdf["last_kept_id"]):
            arrived.append((int(page), None if pd.isna(last_id) else int(last_id)))
    current, fired = advance(current, sorted(arrived))
    nxt, carried, pos, pending = current
    keys = sorted(pending)
    state.update((nxt, carried, pos, keys, [pending[k] for k in keys]))
    if fired:
        yield _alerts(crawl_id, fired)


def _alerts(crawl_id: int, fired: list[tuple[int, int, int]]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "crawl_id": [crawl_id] * len(fired),
            "page_no": [f[0] for f in fired],
            "carried_id": [f[1] for f in fired],
            "run_position": [f[2] for f in fired],
        }
    )


def _waiting_alerts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for crawl_id, nxt, carried, pos, pages, ids in pdf.itertuples(index=False):
            pending = {int(page): None if pd.isna(i) else int(i) for page, i in zip(pages, ids)}
            _, fired = advance((int(nxt), None if pd.isna(carried) else int(carried), int(pos), pending), [], complete=True)
            if fired:
                yield _alerts(int(crawl_id), fired)


def start_stall_alerts(page_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append stall alerts to a Parquet sink; state per crawl_id lives in the checkpoint."""
    # Ids go as text: a missing one would turn the others into rounded numbers.
    alerts = page_stream.select("crawl_id", "page_no", F.col("last_kept_id").cast("string").alias("last_kept_id")).groupBy("crawl_id").applyInPandasWithState(
        _update, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start(out)


def _closing_path(out: str) -> str:
    # A folder of its own: the stream's folder lists only files that the stream wrote.
    return f"{out.rstrip('/')}-closing"


def close_stall_alerts(spark: SparkSession, out: str, checkpoint: str) -> None:
    """Close a stopped stream for good: write the alerts of pages that still wait behind a missing one.

    Only call this when no more pages will come; a stream that merely restarts goes on from its checkpoint. Closing
    twice writes the same alerts in the same place.
    """
    state = F.col("value.groupState")
    waiting = spark.read.format("statestore").load(checkpoint).where(F.size(state.pending_pages) > 0)
    rows = waiting.select(
        F.col("key.crawl_id").alias("crawl_id"), state.next_page.alias("next_page"), state.carried.cast("string").alias("carried"),
        state.run_position.alias("run_position"), state.pending_pages.alias("pages"), state.pending_ids.cast("array<string>").alias("ids"))
    rows.mapInPandas(_waiting_alerts, ALERT_SCHEMA).write.mode("overwrite").parquet(_closing_path(out))


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts written so far, each once."""
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(out)
    if path_exists(spark, _closing_path(out)):
        alerts = alerts.unionByName(spark.read.schema(ALERT_SCHEMA).parquet(_closing_path(out)))
    return alerts
