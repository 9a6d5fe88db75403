"""Test that loads and refreshes avoid unnecessary shuffles."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from quotemill import schemas
from quotemill.feeds import MARKET
from quotemill.plans import loading, refresh, writes
from quotemill.streaming.live_tables import LIVE_TABLES
from quotemill.streaming.prices import PRICE_BARS, daily_prices
from tests.support import NOW, ago, make_df, snapshot, values
from tests.test_refresh import load
from tests.test_store import make_volume_trends_df


@pytest.fixture
def shuffles(monkeypatch):
    """Record the number of shuffles in each write's physical plan, keyed by table name."""
    counts = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        counts[path.split("/")[-3]].append(len(re.findall(r"\bExchange ", plan)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    return counts


def test_raw_processed_and_rollup_writes_each_shuffle_once(spark, store, shuffles):
    loading.ingest(
        store, MARKET, make_df(spark, MARKET.incoming, [snapshot(), snapshot()]), NOW
    )
    refresh.refresh_marts(store, NOW)
    tables = (schemas.RAW_MARKET, schemas.PROCESSED_MARKET, schemas.COIN_DAY_ROLLUP)
    assert [shuffles[spec.name] for spec in tables] == [[1], [1], [1]]


def test_upsert_days_preserves_labels_and_other_rows_in_month_partition(spark, store):
    today, yesterday = NOW.date(), ago(days=1).date()
    table = store.table(schemas.VOLUME_TRENDS)
    existing_df = make_volume_trends_df(
        spark, ("a", yesterday, "A", 1), ("a", today, "A", 2), ("b", today, "B", 3)
    )
    table.append(existing_df)
    updates_df = make_volume_trends_df(
        spark, ("a", today, "X", 4), ("c", today, "C", 5)
    )
    writes.upsert_days(table, updates_df, [today]).commit()
    stored_rows = values(table.read(), "symbol", "daily_volume")
    assert stored_rows == [("A", 1), ("A", 4), ("B", 3), ("C", 5)]


def test_unchanged_lookback_window_does_not_rewrite_oldest_partition(store):
    load(store, [snapshot(snapshot_time=ago(days=days)) for days in range(1, 400)])
    refresh.refresh_marts(store, NOW)
    previous_version = store.table(schemas.PRICE_HISTORY).version.number
    load(store, [snapshot()])
    refresh.refresh_marts(store, NOW)
    assert store.table(schemas.PRICE_HISTORY).changed_after(previous_version) == [
        NOW.date().replace(day=1)
    ]


def test_live_price_bars_backfill_with_one_shuffle(store, shuffles):
    load(
        store,
        [snapshot(snapshot_time=ago(days=days), price=days) for days in (2, 3, 9)],
    )
    LIVE_TABLES["daily_prices"].catch_up(store)
    assert shuffles[PRICE_BARS.name] == [1]
    load(store, [snapshot(snapshot_time=ago(days=2, hours=-1), price=7)])
    LIVE_TABLES["daily_prices"].catch_up(store)
    assert values(daily_prices(store), "open_price", "close_price") == [
        (2, 7),
        (3, 3),
        (9, 9),
    ]
