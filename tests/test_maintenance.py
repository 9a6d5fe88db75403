import pytest

from quotemill import schemas
from quotemill.plans import maintenance
from quotemill.sources.store import Store, Table
from tests.support import (
    NOW,
    ONE_MICROSECOND,
    ago,
    make_api_call,
    candle,
    make_df,
    snapshot,
    make_stage_entry,
    values,
    write_data_set,
)


def populate_table(store, spec, rows):
    table = store.table(spec)
    table.append(make_df(store.spark, spec, rows))
    return table


def test_expire_logs_keeps_cutoff_row_and_rewrites_only_its_partition(store):
    timestamps = [ago(days=40), ago(days=30) - ONE_MICROSECOND, ago(days=30), NOW]
    log_before = populate_table(
        store, schemas.RUN_LOG, [make_stage_entry(run_time=ts) for ts in timestamps]
    )
    populate_table(
        store, schemas.REQUEST_LOG, [make_api_call(timestamp=ts) for ts in timestamps]
    )

    maintenance.expire_logs(store, NOW, retention_days=30)
    log_after = store.table(schemas.RUN_LOG)
    assert values(log_after.read()) == values(log_before.read())[2:]
    assert values(store.read(schemas.REQUEST_LOG), "timestamp") == timestamps[2:]
    assert log_after.folders([NOW.date()]) == log_before.folders([NOW.date()])

    maintenance.expire_logs(store, NOW, retention_days=30)
    assert store.table(schemas.RUN_LOG).version == log_after.version


def test_replay_recovers_each_missing_key_once(store):
    unprocessed_rows = [
        snapshot(coin_id="lost", price=price, created_at=ago(hours=hours))
        for price, hours in ((1, 0), (2, 1), (None, 2))
    ]
    raw_table = populate_table(
        store, schemas.RAW_MARKET, [snapshot(price=7), *unprocessed_rows]
    )
    populate_table(store, schemas.PROCESSED_MARKET, [snapshot(price=8)])
    assert [maintenance.replay_raw_market(store, NOW).row_count for _ in range(2)] == [
        1,
        0,
    ]
    assert values(store.read(schemas.PROCESSED_MARKET), "coin_id", "price") == [
        ("bitcoin", 8),
        ("lost", 2),
    ]
    assert store.table(schemas.RAW_MARKET).version == raw_table.version


def test_candle_upsert_updates_only_when_newer_and_changed(spark, store):
    existing_rows = [
        candle(symbol=symbol, processed_time=ago(hours=1)) for symbol in "ABCD"
    ]
    populate_table(store, schemas.PROCESSED_CANDLES, existing_rows)
    incoming_rows = [
        candle(symbol="A", close=101, fetched_at=ago(minutes=1)),
        candle(symbol="A", close=102),
        candle(symbol="A", close=-1),
        candle(symbol="B", close=103, fetched_at=ago(hours=1)),
        candle(symbol="C"),
        candle(symbol="E"),
    ]
    batch_df = make_df(spark, schemas.CANDLE_BATCH, incoming_rows)

    changes_df = maintenance.merge_candle_revisions(store, batch_df, NOW)
    assert values(changes_df, "symbol", "action", "old_close") == [
        ("A", "update", 105),
        ("E", "insert", None),
    ]
    assert values(store.read(schemas.PROCESSED_CANDLES), "close") == [
        102,
        105,
        105,
        105,
        105,
    ]
    *existing_ids, (_, new_id) = values(
        store.read(schemas.PROCESSED_CANDLES), "symbol", "id"
    )
    assert (
        existing_ids == [("A", 1), ("B", 2), ("C", 3), ("D", 4)] and new_id is not None
    )
    assert maintenance.merge_candle_revisions(store, batch_df, NOW).collect() == []


def test_interrupted_compaction_preserves_data_and_can_be_retried(store, monkeypatch):
    spec = schemas.PROCESSED_MARKET
    populate_table(store, spec, [snapshot(snapshot_time=ago(days=1))])
    for minutes in range(3):
        populate_table(store, spec, [snapshot(snapshot_time=ago(minutes=minutes))])
    expected_rows = values(store.read(spec))

    def failing_publish(*_, **__):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "publish", failing_publish)
        maintenance.compact(store.table(spec))
    assert values(store.read(spec)) == expected_rows

    assert maintenance.compact(store.table(spec), small_file_bytes=1) == []
    assert maintenance.compact(store.table(spec)) == [NOW.date()]
    assert (values(store.read(spec)), store.table(spec).files().count()) == (
        expected_rows,
        2,
    )
    assert maintenance.compact(store.table(spec)) == []


def test_compaction_skips_large_files(store):
    spec = schemas.PROCESSED_MARKET
    (large_folder,) = populate_table(
        store, spec, [snapshot(coin_id=f"coin-{n}") for n in range(5000)]
    ).folders()
    for coin in "ab":
        populate_table(store, spec, [snapshot(coin_id=coin)])
    table = store.table(spec)
    version_before = table.version.number

    maintenance.compact(table, small_file_bytes=10_000)
    assert (len(table.folders()), table.folders()[0], table.read().count()) == (
        2,
        large_folder,
        5002,
    )
    assert table.changed_after(version_before) == []


def test_history_import_and_compaction_preserve_all_columns(spark, tmp_path):
    spec = schemas.PROCESSED_MARKET
    history_dir = write_data_set(
        tmp_path, {spec: [snapshot(id=7), snapshot(id=9, coin_id="other")]}
    )
    store = Store(spark, str(tmp_path / "store"), history_dir)
    maintenance.import_history(store.table(spec))
    assert maintenance.compact(
        populate_table(store, spec, [snapshot(id=11, coin_id="late")])
    )
    history_df = spark.read.parquet(f"{history_dir}/{spec.name}.parquet")
    assert values(store.read(spec))[:2] == values(history_df)
    assert values(store.read(spec), "id") == [7, 9, 11]


def test_history_files_are_not_read_after_import(spark, tmp_path):
    spec = schemas.PROCESSED_MARKET
    history_dir = write_data_set(
        tmp_path, {spec: [snapshot(), snapshot(snapshot_time=ago(days=1))]}
    )
    store = Store(spark, str(tmp_path / "store"), history_dir)
    expected_rows = values(
        populate_table(store, spec, [snapshot(coin_id="new")]).read()
    )

    maintenance.import_history(store.table(spec))
    assert (len(expected_rows), values(store.read(spec))) == (3, expected_rows)
    assert all("/store/" in file for file in store.read(spec).inputFiles())
