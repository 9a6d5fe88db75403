from dataclasses import replace

import pytest

from quotemill import schemas
from quotemill.plans import refresh
from quotemill.sources.store import Store, Table
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    make_df,
    snapshot,
    values,
    write_data_set,
)


def load(store, rows):
    table = store.table(schemas.PROCESSED_MARKET)
    table.append(make_df(store.spark, table.spec, rows))


def make_store(spark, base_dir, rows):
    base_dir.mkdir()
    history_dir = write_data_set(base_dir, {schemas.PROCESSED_MARKET: rows})
    return Store(spark, str(base_dir / "store"), history_dir)


def assert_same_marts(actual, expected):
    for actual_rows, expected_rows in zip(actual, expected, strict=True):
        assert_same_rows(actual_rows, expected_rows)


def read_marts(store, *ignored_columns):
    return [
        store.read(spec).drop(*ignored_columns).collect()
        for spec in schemas.MART_TABLES
    ]


@pytest.fixture(scope="module")
def snapshots():
    return generate_edge_case_tables(seed=5)[schemas.PROCESSED_MARKET]


@pytest.mark.parametrize("incremental", [False, True])
def test_refresh_is_idempotent(spark, tmp_path, snapshots, incremental):
    store = make_store(spark, tmp_path / "data", snapshots)
    refresh.refresh_marts(store, NOW, incremental)
    marts_before = read_marts(store)
    refresh.refresh_marts(store, NOW, incremental)
    assert_same_marts(read_marts(store), marts_before)


def test_incremental_refresh_matches_full_refresh(
    spark, tmp_path, snapshots, monkeypatch
):
    """Both modes match as lookback windows advance and after recovery from a failed refresh."""
    reactivated_rows = [
        snapshot(coin_id="returning", snapshot_time=ago(days=d), price=d)
        for d in (200, 0)
    ]
    active_rows = [
        snapshot(
            coin_id="steady",
            snapshot_time=ago(hours=7 * n),
            price=n % 17,
            volume=n % 13,
        )
        for n in range(1300)
    ]
    initial_rows = []
    late_rows = [active_rows.pop(200), active_rows.pop(900)]
    new_rows = []
    for i, row in enumerate(snapshots + reactivated_rows + active_rows):
        age_days = (NOW - row["snapshot_time"]).days
        (
            new_rows
            if age_days < 1
            else late_rows if age_days < 9 and i % 5 == 0 else initial_rows
        ).append(row)

    def simulate_failure(*_):
        raise OSError("made-up failure")

    def run_refreshes(incremental):
        store = make_store(spark, tmp_path / f"incremental-{incremental}", initial_rows)
        refresh.refresh_marts(store, ago(days=3, hours=5), incremental)
        load(store, late_rows)
        with monkeypatch.context() as patch, pytest.raises(OSError):
            first_mart, second_mart, *_ = refresh.MARTS
            patch.setattr(
                refresh,
                "MARTS",
                (first_mart, replace(second_mart, build=simulate_failure)),
            )
            refresh.refresh_marts(store, ago(days=1), incremental)
        load(store, new_rows)
        refresh.refresh_marts(store, NOW, incremental)
        return read_marts(store, "updated_at")

    assert_same_marts(run_refreshes(incremental=True), run_refreshes(incremental=False))


def test_late_row_and_reactivated_coin_do_not_recompute_other_coins(
    spark, tmp_path, monkeypatch
):
    active_rows = [
        snapshot(snapshot_time=ago(days=days, hours=hours), price=days)
        for days in range(1, 400)
        for hours in range(10)
    ]
    inactive_rows = [
        snapshot(coin_id="back", snapshot_time=ago(days=days)) for days in (200, 40)
    ]
    store = make_store(spark, tmp_path / "data", active_rows + inactive_rows)
    refresh.refresh_marts(store, ago(hours=1))
    load(store, [snapshot(coin_id=coin) for coin in ("bitcoin", "back")])
    load(store, [snapshot(coin_id="late", snapshot_time=ago(days=300))])

    original_folders = Table.folders
    scanned_partition_ages = set()

    def folders_spy(table, periods=None):
        if table.spec is schemas.PROCESSED_MARKET:
            scanned_partition_ages.update((NOW.date() - day).days for day in periods)
        return original_folders(table, periods)

    monkeypatch.setattr(Table, "folders", folders_spy)
    refresh.refresh_marts(store, NOW)

    def get_recomputed_keys(spec):
        rows = values(store.read(spec), "coin_id", "snapshot_date", "updated_at")
        return {
            (coin, (NOW.date() - day).days)
            for coin, day, updated_at in rows
            if updated_at == NOW
        }

    # Expected partitions: today, the prior three days, other coins' dates and lookback start dates.
    assert scanned_partition_ages == {0, 1, 2, 3, 40, 300, 60, 365, 90, 89, 88, 87}
    today_keys = {("bitcoin", 0), ("back", 0)}
    assert get_recomputed_keys(schemas.COIN_SUMMARY) == today_keys | {
        ("bitcoin", age) for age in range(87, 91)
    }
    assert get_recomputed_keys(schemas.PRICE_HISTORY) == today_keys | {
        ("late", 300),
        *(("bitcoin", age) for age in range(336, 366)),
    }
    assert values(store.read(schemas.MARKET_OVERVIEW), "coin_count") == [3]
