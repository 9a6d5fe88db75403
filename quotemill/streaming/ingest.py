"""Run the hourly pipeline as a streaming job over incoming response files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import as_utc, utc_now
from quotemill.plans.hourly import process_responses
from quotemill.schemas import API_RESPONSES, TRACKED_ASSETS
from quotemill.sources.dataset import read_table, stream_table
from quotemill.sources.store import Store
from quotemill.streaming.live_tables import update_live_tables
from quotemill.streaming.runner import start_stream


def start_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    as_of: datetime | None = None,
    history_dir: str | None = None,
    every: str | None = None,
    live: bool = True,
) -> StreamingQuery:
    """Start a stream that ingests responses from ``landing_dir`` and raises alerts.

    The watchlist is read from the same directory.
    """
    return start_ingest(
        stream_table(spark, landing_dir, API_RESPONSES),
        lambda: read_table(spark, landing_dir, TRACKED_ASSETS),
        Store(spark, store_dir, history_dir),
        clock=lambda: as_utc(as_of or utc_now()),
        every=every,
        live=live,
    )


def start_ingest(
    responses: DataFrame,
    read_watchlist: Callable[[], DataFrame],
    store: Store,
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
    name: str = "ingest",
    live: bool = False,
) -> StreamingQuery:
    """Process each micro-batch as an incremental run, logged as ``<name>-<batch_id>``.

    Replaying a batch is idempotent: loads skip existing keys, marts are recomputed, and stages
    are logged only once. The watchlist is reloaded for each batch, so edits need no restart.
    With ``live``, the live tables are updated from the store at startup and after each batch.
    """
    if live:
        update_live_tables(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watchlist = read_watchlist()
        run_id = f"{name}-{batch_id}"
        process_responses(store, batch_df, watchlist, run_id, clock(), log_once=True)
        if live:
            update_live_tables(store)

    return start_stream(responses, store, name, process_batch, every)
