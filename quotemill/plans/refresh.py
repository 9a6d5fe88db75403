"""Recompute the eight marts from the processed layer and store them.

An incremental refresh aggregates the days with new snapshots and, for each coin, recomputes only
the rows affected by that coin's changes or by the sliding lookback window. It stores the same
values as a full refresh, except that unaffected rows keep their previous ``updated_at``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.analytics import marts
from quotemill.analytics.snapshots import aggregate_daily, snapshot_date
from quotemill.functions.times import as_utc, timestamp_lit, within_days
from quotemill.operators.frames import last_per_key, union_all
from quotemill.plans.rollup import refresh_scope, update_rollup
from quotemill.plans.writes import replace_day, upsert, upsert_days
from quotemill.schemas import TableSpec
from quotemill.session import background_jobs, cached
from quotemill.sources.store import Change, Store, Table, partition_for_day


@dataclass(frozen=True)
class Mart:
    """Build and storage configuration for a reporting table.

    Attributes:
        build: Computes the mart's rows from its source and ``as_of``.
        table: The target table.
        control: The column summed per day as a control total for reconciliation.
        source: The table that ``build`` reads.
        lookback_days: The number of days covered before the current day.
        replaces_day: Whether to overwrite the whole day instead of upserting by key.
        from_rollup: Computes the same rows from the coin-day rollup, where that is sufficient.
        window_rows: The longest rolling window, in coin-days with ``from_rollup``, else snapshots.
        window_columns: The non-key snapshot columns that the window functions read.
    """

    build: Callable[[DataFrame, datetime], DataFrame]
    table: TableSpec
    control: str
    source: TableSpec = schemas.LATEST_SNAPSHOTS
    lookback_days: int = 0
    replaces_day: bool = False
    from_rollup: Callable[[DataFrame], DataFrame] | None = None
    window_rows: int = 1
    window_columns: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the function that builds the mart."""
        return self.build.__name__

    def first_day(self, as_of: datetime) -> date:
        """Return the earliest day that a refresh at ``as_of`` can change."""
        return as_utc(as_of).date() - timedelta(days=self.lookback_days)


MARTS = (
    Mart(
        marts.coin_summary,
        schemas.COIN_SUMMARY,
        "latest_price",
        source=schemas.PROCESSED_MARKET,
        lookback_days=marts.COIN_SUMMARY_DAYS,
        window_rows=marts.LONG_WINDOW,
        window_columns=("price",),
    ),
    Mart(marts.market_overview, schemas.MARKET_OVERVIEW, "total_market_cap"),
    Mart(marts.top_gainers, schemas.TOP_GAINERS, "price_change_24h", replaces_day=True),
    Mart(marts.top_losers, schemas.TOP_LOSERS, "price_change_24h", replaces_day=True),
    Mart(
        marts.volume_trends,
        schemas.VOLUME_TRENDS,
        "daily_volume",
        source=schemas.PROCESSED_MARKET,
        lookback_days=marts.VOLUME_TRENDS_DAYS,
        from_rollup=marts.volume_trends_of,
        window_rows=marts.SHORT_WINDOW,
    ),
    Mart(
        marts.price_history,
        schemas.PRICE_HISTORY,
        "close_price",
        source=schemas.PROCESSED_MARKET,
        lookback_days=marts.PRICE_HISTORY_DAYS,
        from_rollup=marts.price_history_of,
        window_rows=marts.LONG_WINDOW,
    ),
    Mart(
        marts.sentiment_daily,
        schemas.SENTIMENT_DAILY,
        "avg_index",
        source=schemas.PROCESSED_SENTIMENT,
        lookback_days=marts.SENTIMENT_DAYS,
    ),
    Mart(
        marts.run_health_daily,
        schemas.RUN_HEALTH_DAILY,
        "total_runs",
        source=schemas.RUN_LOG,
        lookback_days=marts.RUN_HEALTH_DAYS,
    ),
)


def refresh_marts(store: Store, as_of: datetime, incremental: bool = True) -> None:
    """Refresh all marts up to ``as_of``. An initial or backdated refresh is always a full refresh.

    The marts are computed concurrently and committed in order. The first failure raises:
    marts before it are refreshed, and the others keep their previous rows.
    """
    as_of = as_utc(as_of)
    market = store.table(schemas.PROCESSED_MARKET)
    latest = store.table(schemas.LATEST_SNAPSHOTS)
    rollup = store.table(schemas.COIN_DAY_ROLLUP)
    previous_as_of = _last_refresh(latest, as_of) if incremental else None
    refresh = _MarketRefresh(
        market, rollup, as_of, previous_as_of, latest.version.progress
    )

    with background_jobs(store.spark) as submit:
        rollup_future = submit(update_rollup, rollup, market, not incremental)

        def stage_latest_snapshots() -> Change:
            rollup_future.result()
            return refresh.stage_newest(latest)

        def stage_mart(mart: Mart) -> Change:
            table = store.table(mart.table)
            if mart.source is schemas.PROCESSED_MARKET:
                if previous_as_of or mart.from_rollup:
                    rollup_future.result()
                return (refresh.stage_stale if previous_as_of else refresh.stage_all)(
                    table, mart
                )
            if mart.source is schemas.LATEST_SNAPSHOTS:
                source_df = latest_future.result().rows()
            else:
                source_df = store.table(mart.source).read_since(mart.first_day(as_of))
            return _stage_lookback(table, mart, mart.build(source_df, as_of), as_of)

        latest_future = submit(stage_latest_snapshots)
        for future in [submit(stage_mart, mart) for mart in MARTS]:
            future.result().commit(progress=_encode_progress(as_of))
        # Commit the latest snapshots last so the next refresh recovers from a partial failure.
        latest_future.result().commit(progress=market.version.number)


def replay_refreshes(
    store: Store, spec: TableSpec, run_times: Iterable[datetime]
) -> None:
    """Backfill a market mart by replaying past runs, each using only the data stored by then."""
    mart = next(mart for mart in MARTS if mart.table is spec)
    market_df = store.read(schemas.PROCESSED_MARKET)
    for as_of in sorted(run_times):
        as_of_df = market_df.filter(F.col("processed_time") <= timestamp_lit(as_of))
        staged_write = _stage_lookback(
            store.table(spec), mart, mart.build(as_of_df, as_of), as_of
        )
        staged_write.commit(progress=_encode_progress(as_of))


def mart_inventory(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Return the row count, control total and last update per mart and day, via ``read_table``."""
    mart_rows = union_all(
        read_table(mart.table).select(
            F.lit(mart.name).alias("mart"),
            "snapshot_date",
            F.col(mart.control).cast("decimal(38,8)").alias("control"),
            "updated_at",
        )
        for mart in MARTS
    )
    return mart_rows.groupBy("mart", "snapshot_date").agg(
        F.count("*").alias("row_count"),
        F.sum("control").alias("control_total"),
        F.max("updated_at").alias("updated_at"),
    )


@dataclass(frozen=True)
class _MarketRefresh:
    """Stages a refresh's market writes. The last one ran at ``previous``, on ``seen_revision``."""

    market: Table
    rollup: Table
    as_of: datetime
    previous: datetime | None
    seen_revision: int

    def stage_newest(self, table: Table) -> Change:
        """Merge the last snapshots of the changed coin-days into the latest snapshots per coin."""
        months = None
        if self.previous:
            months = {
                partition_for_day(self.rollup.spec, day)
                for day in table.pending(self.market)
            }
        last_snapshots = F.inline(
            F.array("closing", F.coalesce("last_with_change", "closing"))
        )
        candidates = self.rollup.read(months).select("coin_id", last_snapshots)
        if self.previous:
            candidates = candidates.unionByName(table.read().drop(table.spec.stamp))
        flagged_df = candidates.withColumn("unreported", F.isnull("price_change_24h"))
        latest_df = last_per_key(
            flagged_df, ["coin_id", "unreported"], schemas.SNAPSHOT_ORDER
        )
        return table.stage(
            _with_update_time(table, latest_df, self.as_of), replacing=table.periods()
        )

    def stage_all(self, table: Table, mart: Mart) -> Change:
        """Recompute a coin-day mart's entire lookback window."""
        first_day = mart.first_day(self.as_of)
        if mart.from_rollup:
            mart_df = mart.from_rollup(
                self._cut(mart, self.rollup.read_since(first_day))
            )
        else:
            mart_df = mart.build(self.market.read_since(first_day), self.as_of)
        return _stage_lookback(table, mart, mart_df, self.as_of)

    def stage_stale(self, table: Table, mart: Mart) -> Change:
        """Recompute only a coin-day mart's stale rows, reading only the partitions in scope."""
        scope = refresh_scope(
            self.rollup.read_since(mart.first_day(self.previous)),
            self.seen_revision,
            mart.first_day(self.as_of),
            F.lit(1) if mart.from_rollup else F.col("snapshots"),
            mart.window_rows,
            has_moved=self.previous != self.as_of
            or table.version.progress != _encode_progress(self.as_of),
        )
        join_keys = list(schemas.COIN_DAY_KEY)
        with cached(scope), ExitStack() as caches:
            is_stale_by_day = dict(
                scope.groupBy("snapshot_date").agg(F.bool_or("is_stale")).collect()
            )
            stale_days = {day for day in is_stale_by_day if is_stale_by_day[day]}
            if mart.from_rollup:
                source_df = self._cut(mart, self.rollup.read_days(is_stale_by_day))
                mart_df = mart.from_rollup(source_df.join(scope, join_keys, "semi"))
            else:
                history_df = self.market.read(
                    is_stale_by_day.keys() - stale_days
                ).select(*schemas.MARKET_KEY, *mart.window_columns, snapshot_date())
                warm_up_df = history_df.join(scope, join_keys, "semi").drop(
                    "snapshot_date"
                )
                caches.enter_context(cached(warm_up_df))
                source_df = self.market.read(stale_days).unionByName(
                    warm_up_df, allowMissingColumns=True
                )
                mart_df = mart.build(source_df, self.as_of)
            updates_df = _with_update_time(
                table,
                mart_df.join(scope.filter("is_stale"), join_keys, "semi"),
                self.as_of,
            )
            return upsert_days(table, updates_df, stale_days)

    def _cut(self, mart: Mart, days: DataFrame) -> DataFrame:
        """Filter the rollup ``days`` to the lookback and re-aggregate its partial first day."""
        first_day = mart.first_day(self.as_of)
        in_lookback = within_days("snapshot_time", self.as_of, mart.lookback_days)
        full_days_df = days.filter(F.col("snapshot_date") > first_day).drop("revision")
        return full_days_df.unionByName(
            aggregate_daily(self.market.read([first_day]).filter(in_lookback))
        )


def _last_refresh(latest: Table, as_of: datetime) -> datetime | None:
    """Return the last completed refresh time, or None if there is none or it is after ``as_of``."""
    row = (
        None
        if latest.is_blank
        else latest.read().select(latest.spec.stamp).dropna().first()
    )
    return row[0] if row and row[0] <= as_of else None


def _encode_progress(as_of: datetime) -> int:
    """Encode ``as_of`` as a mart's ``progress`` value, which identifies its lookback start."""
    return (as_utc(as_of) - datetime.min) // timedelta(microseconds=1)


def _stage_lookback(table: Table, mart: Mart, df: DataFrame, as_of: datetime) -> Change:
    df = _with_update_time(table, df, as_of)
    first_day = mart.first_day(as_of)
    if mart.replaces_day:
        return replace_day(table, df, first_day)
    return upsert(table, df, table.periods(first_day), rebalance=False)


def _with_update_time(table: Table, df: DataFrame, as_of: datetime) -> DataFrame:
    return df.withColumn(table.spec.stamp, timestamp_lit(as_of))
