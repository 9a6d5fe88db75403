from datetime import datetime
from decimal import Decimal

import pytest

from quotemill import schemas
from quotemill.feeds import CANDLES, MARKET, SENTIMENT
from quotemill.operators import constraints
from quotemill.operators.cleaning import clean
from quotemill.operators.validation import price_spikes, validate
from tests.support import (
    NOW,
    ago,
    candle,
    make_df,
    reading,
    snapshot,
    make_stage_entry,
    values,
)

ROW_FACTORY_BY_FEED = {MARKET: snapshot, CANDLES: candle, SENTIMENT: reading}


def make_batch_df(spark, feed, *row_overrides):
    return make_df(
        spark,
        feed.incoming,
        [ROW_FACTORY_BY_FEED[feed](**overrides) for overrides in row_overrides],
    )


@pytest.mark.parametrize(
    "feed, change, failed_rules",
    [
        (MARKET, {"price": "0", "coin_id": "", "name": None}, []),
        (MARKET, {"price": "-100"}, ["negative_price"]),
        (MARKET, {"price": "NaN"}, ["null_price"]),
        (
            MARKET,
            {"coin_id": None, "market_cap": "-5000"},
            ["null_coin_id", "negative_market_cap"],
        ),
        (CANDLES, {"open": "500"}, []),
        (CANDLES, {"high": "100", "low": "200"}, ["ohlc_integrity"]),
        (CANDLES, {"volume": "-50"}, ["invalid_volume"]),
        (CANDLES, {"high": None}, ["invalid_high"]),
        (SENTIMENT, {"index_value": "62.5"}, []),
        (SENTIMENT, {"index_value": "100.4"}, ["invalid_index_value"]),
        (SENTIMENT, {"index_value": "-5"}, ["invalid_index_value"]),
    ],
)
def test_validation_rules(spark, feed, change, failed_rules):
    batch_df = make_batch_df(spark, feed, {}, change)
    result = validate(batch_df, feed)
    assert result.is_valid
    assert values(result.rejected, "failed_rules") == (
        [failed_rules] if failed_rules else []
    )
    assert values(
        result.valid.union(result.rejected.select(*batch_df.columns))
    ) == values(batch_df)


@pytest.mark.parametrize(
    "feed, column", [(MARKET, "price"), (CANDLES, "close"), (SENTIMENT, "source")]
)
def test_missing_column_rejects_batch_without_raising(spark, feed, column):
    result = validate(make_batch_df(spark, feed, {}, {}).drop(column), feed)
    assert not result.is_valid
    assert column in result.errors[0]
    assert (result.valid.count(), result.rejected.count()) == (0, 2)


def test_dataframe_without_columns_is_rejected(spark):
    assert not validate(spark.range(1).drop("id"), MARKET).is_valid


def test_optional_columns_may_be_absent(spark):
    batch_df = make_batch_df(spark, MARKET, {}).select(*MARKET.required)
    assert validate(batch_df, MARKET).valid.count() == 1
    assert values(clean(batch_df, MARKET, NOW), "price", "name", "price_change_7d") == [
        (100, None, None)
    ]


def test_rejection_reason_lists_all_batch_errors(spark):
    result = validate(
        make_batch_df(spark, MARKET, {"price": None}, {"volume": "-1"}), MARKET
    )
    errors = ["Null values in 'price': 1 rows", "Negative values in 'volume': 1 rows"]
    assert result.errors == errors
    assert values(result.rejected, "rejection_reason") == ["; ".join(errors)] * 2


def test_only_market_batch_fails_when_all_rows_are_rejected(spark):
    assert not validate(make_batch_df(spark, MARKET, {"price": "-1"}), MARKET).is_valid
    assert validate(make_batch_df(spark, CANDLES, {"close": "-1"}), CANDLES).is_valid
    assert validate(make_batch_df(spark, MARKET), MARKET).is_valid


def test_price_spikes_warn_without_rejecting_rows(spark):
    batch_df = make_batch_df(
        spark, MARKET, *[{"price_change_24h": c} for c in ("50", "-50.01", "57", None)]
    )
    result = validate(batch_df, MARKET)
    assert result.warnings == ["Price spike anomalies detected: 2 rows"]
    assert result.valid.count() == 4
    assert values(price_spikes(batch_df), "row_id", "direction") == [
        (2, "down"),
        (3, "up"),
    ]
    assert price_spikes(batch_df, threshold=0.57).collect() == []


def test_numeric_input_is_validated_like_string_input(spark):
    batch_df = spark.createDataFrame(
        [(value, "Fear", NOW, "s") for value in (62.0, float("nan"), 150.0)],
        "index_value double, classification string, timestamp timestamp_ntz, source string",
    )
    assert values(validate(batch_df, SENTIMENT).valid, "index_value") == [62.0]


def test_clean_casts_types_and_drops_only_rows_missing_required_values(spark):
    dirty_fields = {
        "volume": "-1",
        "price_change_24h": "abc",
        "snapshot_time": "2024-06-01T23:30:00-02:00",
    }
    cleaned_df = clean(
        make_batch_df(
            spark, MARKET, {"price": " 45000 ", **dirty_fields}, {"price": None}
        ),
        MARKET,
        NOW,
    )
    assert values(cleaned_df, "price", "volume", "price_change_24h") == [
        (45000, -1, None)
    ]
    assert values(cleaned_df, "snapshot_time", "processed_time") == [
        (datetime(2024, 6, 2, 1, 30), NOW)
    ]


def test_clean_rounds_index_half_away_from_zero(spark):
    batch_df = make_batch_df(
        spark,
        SENTIMENT,
        *[{"index_value": v} for v in ("62.5", "-0.5", "1e5", "1e10", "x")],
    )
    assert values(clean(batch_df, SENTIMENT, NOW), "index_value") == [-1, 63, 100_000]


def test_constraints_apply_to_rounded_values(spark):
    batch_df = make_batch_df(
        spark,
        SENTIMENT,
        *[{"index_value": v} for v in ("100.4", "100.5", "1e9", "abc")],
    )
    assert values(
        constraints.count_violations(batch_df, schemas.PROCESSED_SENTIMENT)
    ) == [
        ("check", "index_value", 1),
        ("not_null", "index_value", 1),
        ("overflow", "index_value", 1),
        ("unique", "key", 1),
    ]


def test_invalid_log_status_violates_check_constraint(spark):
    log_df = make_df(
        spark,
        schemas.RUN_LOG,
        [make_stage_entry(status="skipped"), make_stage_entry(status="ok")],
    )
    assert values(constraints.count_violations(log_df, schemas.RUN_LOG)) == [
        ("check", "status", 1)
    ]


def test_each_insert_is_accepted_or_rejected_atomically(spark):
    earlier_fetch = {"fetched_at": ago(hours=1)}
    batch_df = make_batch_df(
        spark,
        CANDLES,
        {"close": "-1.000000005"},
        earlier_fetch,
        {**earlier_fetch, "open": "1e20"},
    )
    valid_df = constraints.filter_valid_inserts(
        batch_df.drop("source"), schemas.RAW_CANDLES, ["fetched_at"], NOW
    )
    assert valid_df.columns == list(schemas.RAW_CANDLES.columns)
    assert values(valid_df, "close", "source", "created_at") == [
        (Decimal("-1.00000001"), "binance", NOW)
    ]
