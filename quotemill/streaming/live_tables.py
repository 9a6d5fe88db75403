"""Live table definitions: the source, update logic and reader for each table.

A live table is fed either by a file stream or by loads committed to the store's source table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.frames import union_all
from quotemill.schemas import (
    PRICE,
    PROCESSED_MARKET,
    RAW_MARKET,
    REQUEST_LOG,
    RUN_LOG,
    TableSpec,
)
from quotemill.session import background_jobs
from quotemill.sources.dataset import stream_table
from quotemill.sources.store import Change, Store, Table
from quotemill.streaming import market_alerts, operations_alerts, prices
from quotemill.streaming.runner import checkpoint_location


@dataclass(frozen=True)
class LiveTable:
    """A derived table that is updated incrementally from its source.

    Attributes:
        source: Spec of the source table.
        table: Spec of the target table.
        start: Starts a streaming query that merges incoming source rows into the target.
        update: Stages an update for the changed days of the store's source table.
        read: Returns the output view as of a given time.
        headline: SQL expressions for an output row's entity, event time and main metric.
    """

    source: TableSpec
    table: TableSpec
    start: Callable[[DataFrame, Store, str | None], StreamingQuery]
    update: Callable[[Store, Table, list[date] | None], Change]
    read: Callable[[Store, datetime], DataFrame]
    headline: tuple[str, str, str]

    def follow(
        self, data_dir: str, store: Store, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over the source files in ``data_dir``."""
        return self.start(
            stream_table(store.spark, data_dir, self.source), store, every
        )

    def catch_up(self, store: Store) -> None:
        """Apply pending commits from the store's source table, regardless of which job wrote them.

        The source version is committed atomically with the result, so an interruption loses no data.
        """
        if checkpoint_location(store, self.table.name).exists():
            raise RuntimeError(
                f"{self.table.name} already follows a folder of arriving files"
            )
        source = store.table(self.source)
        pending_days = store.table(self.table).pending(source)
        if pending_days != []:
            self.update(store, source, pending_days).commit(
                progress=source.version.number
            )


LIVE_TABLES = {
    "daily_prices": LiveTable(
        PROCESSED_MARKET,
        prices.PRICE_BARS,
        prices.start_daily_prices,
        prices.update_daily_prices,
        lambda store, _: prices.daily_prices(store),
        ("coin_id", "snapshot_date", "close_price"),
    ),
    "latest_quotes": LiveTable(
        RAW_MARKET,
        prices.LATEST_QUOTES,
        prices.start_latest_quotes,
        prices.update_latest_quotes,
        lambda store, _: store.read(prices.LATEST_QUOTES),
        ("coin_id", "snapshot_time", "price"),
    ),
    "spike_episodes": LiveTable(
        PROCESSED_MARKET,
        market_alerts.SPIKE_EPISODES,
        market_alerts.start_spike_episodes,
        market_alerts.update_spike_episodes,
        lambda store, _: store.read(market_alerts.SPIKE_EPISODES),
        ("coin_id", "started_at", "spikes"),
    ),
    "stale_alerts": LiveTable(
        RAW_MARKET,
        market_alerts.SILENCES,
        market_alerts.start_stale_alerts,
        market_alerts.update_stale_alerts,
        market_alerts.stale_alerts,
        ("coin_id", "silent_since", "int(resumed_at IS NULL)"),
    ),
    "api_alerts": LiveTable(
        REQUEST_LOG,
        operations_alerts.API_WINDOWS,
        operations_alerts.start_api_alerts,
        operations_alerts.update_api_alerts,
        lambda store, _: store.read(operations_alerts.API_WINDOWS),
        ("api_name", "period_start", "failed_calls"),
    ),
    "unfinished_runs": LiveTable(
        RUN_LOG,
        operations_alerts.RUN_EVENTS,
        operations_alerts.start_unfinished_runs,
        operations_alerts.update_unfinished_runs,
        operations_alerts.unfinished_runs,
        ("run_id", "raw_loaded_at", "NULL"),
    ),
}


def update_live_tables(store: Store) -> None:
    """Bring all live tables up to date with their source tables in the store."""
    with background_jobs(store.spark) as submit:
        for job in [
            submit(live_table.catch_up, store) for live_table in LIVE_TABLES.values()
        ]:
            job.result()


def summarize_live_tables(store: Store, as_of: datetime) -> DataFrame:
    """Union all live tables into a common schema, labeling each row with its stream name."""

    def summarize_table(name: str, live_table: LiveTable) -> DataFrame:
        entity, event_time, metric = map(F.expr, live_table.headline)
        return live_table.read(store, as_of).select(
            F.lit(f"stream_{name}").alias("live_table"),
            entity.alias("entity"),
            event_time.cast("timestamp_ntz").alias("event_time"),
            metric.cast(PRICE).alias("reading"),
        )

    return union_all(
        summarize_table(name, live_table) for name, live_table in LIVE_TABLES.items()
    )
