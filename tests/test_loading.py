import json
from decimal import Decimal

from quotemill import schemas
from quotemill.feeds import CANDLES, MARKET, SENTIMENT
from quotemill.plans import loading
from quotemill.sources.store import Store
from tests.support import (
    NOW,
    ago,
    candle,
    make_df,
    reading,
    make_response,
    snapshot,
    values,
    write_data_set,
)


def ingest_rows(spark, store, feed, rows):
    return loading.ingest(store, feed, make_df(spark, feed.incoming, rows), NOW)


def test_raw_keeps_first_valid_delivery_and_processed_deduplicates_it(spark, store):
    first_delivery = [
        snapshot(price=price, fetched_at=ago(hours=1)) for price in (3, 2, 2)
    ]
    invalid_row = snapshot(price=-1, fetched_at=ago(hours=2))
    ingest_rows(spark, store, MARKET, [snapshot(price=9), *first_delivery, invalid_row])
    assert values(store.read(schemas.RAW_MARKET), "id", "price") == [
        (2, 3),
        (3, 2),
        (4, 2),
    ]
    assert values(store.read(schemas.PROCESSED_MARKET), "price") == [3]


def test_ingest_is_idempotent(spark, store):
    rows = [snapshot(), snapshot(), snapshot(price="abc")]
    assert [ingest_rows(spark, store, MARKET, rows).row_count for _ in range(2)] == [
        1,
        0,
    ]
    specs = (schemas.RAW_MARKET, schemas.PROCESSED_MARKET, schemas.REJECTED_ROWS)
    assert [store.read(spec).count() for spec in specs] == [2, 1, 1]


def test_deduplicates_equal_timestamps_across_time_zones(spark, store):
    timestamps = [
        "2025-06-30T12:00:00Z",
        "2025-06-30 17:30:00+05:30",
        "2025-06-30 12:00",
    ]
    assert (
        ingest_rows(
            spark, store, MARKET, [snapshot(snapshot_time=ts) for ts in timestamps]
        ).row_count
        == 1
    )


def test_later_load_does_not_update_open_candle(spark, store):
    ingest_rows(spark, store, CANDLES, [candle(close=100)])
    second_load = ingest_rows(
        spark, store, CANDLES, [candle(close=101), candle(timestamp=ago(days=900))]
    )
    assert values(second_load.rows(), "timestamp") == [ago(days=900)]
    assert values(store.read(schemas.PROCESSED_CANDLES), "close") == [100, 105]


def test_rejected_rows_are_quarantined_with_original_values(spark, store):
    ingest_rows(
        spark,
        store,
        MARKET,
        [snapshot(price="1e30", snapshot_time="soon", volume="-1")],
    )
    (rejected_row,) = store.read(schemas.REJECTED_ROWS).collect()
    assert rejected_row.failed_rules == [
        "negative_volume",
        "overflow_price",
        "null_snapshot_time",
    ]
    assert json.loads(rejected_row.record)["price"] == "1e30"


def test_validation_runs_before_rounding(spark, store):
    rows = [
        reading(index_value=value, source=value) for value in ("100.4", "-0.4", "62.5")
    ]
    assert values(ingest_rows(spark, store, SENTIMENT, rows).rows(), "index_value") == [
        63
    ]


def test_unquoted_json_numbers_are_stored_and_compared_at_full_precision(spark, store):
    bodies = {
        "coingecko_market": '[{"id":"a","current_price":1.2e-06,"market_cap":1,"total_volume":1,'
        '"circulating_supply":589246853017681.2345}]',
        "binance_klines": "[[0,1,1,1,1,12345678901234.5678],"
        "[1,1,1234567890.12345678,1,1234567890.12345679,1]]",
    }
    responses = [make_response(*item, request_symbol="A") for item in bodies.items()]
    for feed in (MARKET, CANDLES):
        batch_df = loading.flatten_responses(
            feed, make_df(spark, schemas.API_RESPONSES, responses), None
        )
        loading.ingest(store, feed, batch_df, NOW)
    assert values(store.read(MARKET.processed), "price", "circulating_supply") == [
        (Decimal("0.0000012"), Decimal("589246853017681.2345"))
    ]
    assert values(store.read(CANDLES.processed), "volume") == [
        Decimal("12345678901234.5678")
    ]
    assert values(store.read(schemas.REJECTED_ROWS), "failed_rules") == [
        ["ohlc_integrity"]
    ]


def test_missing_required_column_rejects_entire_batch(spark, store):
    batch_df = make_df(spark, schemas.CANDLE_BATCH, [candle(), candle()]).drop("close")
    assert loading.ingest(store, CANDLES, batch_df, NOW).row_count == 0
    assert (
        values(store.read(schemas.REJECTED_ROWS), "failed_rules")
        == [["missing_close"]] * 2
    )


def test_ingests_typed_rows_without_delivery_metadata(spark, store):
    for feed, make_row in ((MARKET, snapshot), (CANDLES, candle), (SENTIMENT, reading)):
        batch_df = make_df(
            spark,
            feed.processed,
            [make_row(), make_row(), make_row(**{feed.reading: -1})],
        )
        result = loading.ingest(
            store, feed, batch_df.select(*feed.required), ago(hours=1)
        )
        assert values(result.rows(), "processed_time") == [ago(hours=1)]


def test_ingest_is_idempotent_for_boundary_timestamps(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"), write_data_set(tmp_path, {}))
    timestamps = [
        "0001-01-01 00:00",
        "1582-10-10 00:00",
        "9999-12-31 23:59",
        "0000-06-01 00:00",
    ]
    rows = [
        snapshot(snapshot_time=ts) for ts in [*timestamps, "9999-12-31 23:59-01:00"]
    ]
    assert [ingest_rows(spark, store, MARKET, rows).row_count for _ in range(2)] == [
        3,
        0,
    ]
