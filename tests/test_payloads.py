"""Test response parsing and archiving. All payloads, including malformed ones, are synthetic."""

from datetime import datetime
from decimal import Decimal

from quotemill import schemas
from quotemill.sources import archive, drift, payloads
from tests.support import NOW, ONE_MICROSECOND, ago, make_df, make_response, values

CANDLE_JSON = '[1717243200000,"100","110",90,"105","7.5",1717246799999]'
MALFORMED_PAYLOADS = [
    None,
    "",
    "{bad",
    "<html>",
    '{"code":-1}',
    "[]",
    "null",
    "7",
    '"[]"',
]


def make_responses_df(spark, api_name, *bodies, **overrides):
    rows = [make_response(api_name, body, **overrides) for body in bodies]
    return make_df(spark, schemas.API_RESPONSES, rows)


def make_watchlist_df(spark, *pairs):
    return make_df(
        spark,
        schemas.TRACKED_ASSETS,
        [{"coin_id": "c", "pair_symbol": p} for p in pairs],
    )


def test_malformed_payloads_yield_no_rows(spark):
    parsers = {
        "coingecko_market": payloads.parse_market,
        "coingecko_trending": payloads.parse_trending,
        "binance_klines": payloads.parse_candles,
        "binance_ticker": lambda df: payloads.parse_tickers(
            df, make_watchlist_df(spark, "BTCUSDT")
        ),
        "fear_greed": payloads.parse_sentiment,
    }
    for api_name, parse in parsers.items():
        assert (
            parse(make_responses_df(spark, api_name, *MALFORMED_PAYLOADS)).collect()
            == []
        )


def test_nearly_valid_market_payloads_yield_no_rows(spark):
    bodies = [
        '[{"id":"a"}] trailing',
        '[{"id":"a"}]}',
        '[{"id":"a"}],"x":1',
        '[{"id":"a"}],"x":null}}',
        '[{"id":"a"}],"body":[]',
        "[{'id':'a'}]",
        '{"id":"a"}',
        '[{"id":"a"},5]',
    ]
    assert (
        payloads.parse_market(
            make_responses_df(spark, "coingecko_market", *bodies)
        ).collect()
        == []
    )


def test_valid_payload_with_failed_status_yields_no_rows(spark):
    failed_df = make_responses_df(
        spark, "coingecko_market", '[{"id":"a"}]', status="failed"
    )
    assert payloads.parse_market(failed_df).collect() == []


def test_market_fields_are_parsed_leniently(spark):
    body = '[{"id":" a","symbol":"da\\u00df","current_price":"1e2","total_volume":"NaN"},{"x":1}]'
    market_df = payloads.parse_market(
        make_responses_df(spark, "coingecko_market", body)
    )
    assert values(
        market_df, "item_no", "coin_id", "symbol", "price", "volume", "snapshot_time"
    ) == [
        (0, " a", "DASS", 100, None, NOW),
        (1, None, "", None, None, NOW),
    ]


def test_invalid_candle_drops_only_its_response(spark):
    bodies = [
        f"[{CANDLE_JSON}]",
        f'[{CANDLE_JSON},[1,"1","1"]]',
        f'[{CANDLE_JSON},["soon",1,1,1,1,1]]',
    ]
    candles_df = payloads.parse_candles(
        make_responses_df(spark, "binance_klines", *bodies, request_symbol="A")
    )
    assert values(candles_df) == [
        (1, 0, "A", 100, 110, 90, 105, 7.5, datetime(2024, 6, 1, 12), "binance")
    ]


def test_candle_timestamp_must_be_integer(spark):
    bodies = [
        f"[[{time},1,1,1,1,1]]" for time in ("1000", '"1000"', "1000.0", "1e3", "null")
    ]
    candles_df = payloads.parse_candles(
        make_responses_df(spark, "binance_klines", *bodies)
    )
    assert values(candles_df, "response_id") == [1, 2]


def test_watchlist_matches_exactly_and_ignores_duplicates(spark):
    rows = [
        make_response("binance_klines", f"[{CANDLE_JSON}]", request_symbol=s)
        for s in ("A", "a", None)
    ]
    watchlist_df = make_watchlist_df(spark, "A", "A", None)
    candles_df = payloads.parse_candles(
        make_df(spark, schemas.API_RESPONSES, rows), watchlist_df
    )
    assert values(candles_df, "symbol") == ["A"]


def test_ticker_price_is_validated_only_for_tracked_pairs(spark):
    valid_ticker = '{"symbol":"A","price":"1.5"}'
    invalid_tickers = [
        '{"symbol":"Z","price":"halted"}',
        '{"symbol":null}',
        '{"symbol":"B"}',
        '{"price":1}',
    ]
    responses_df = make_responses_df(
        spark,
        "binance_ticker",
        *[f"[{ticker},{valid_ticker}]" for ticker in invalid_tickers],
    )
    tickers_df = payloads.parse_tickers(
        responses_df, make_watchlist_df(spark, "A", "B")
    )
    assert values(tickers_df, "response_id", "item_no", "price") == [
        (1, 1, 1.5),
        (2, 1, 1.5),
    ]


def test_sentiment_value_must_be_integer(spark):
    bodies = [
        f'{{"data":[{{"value":{v},"timestamp":"1717200000"}}]}}'
        for v in ("150", '"57.5"', "null")
    ]
    sentiment_df = payloads.parse_sentiment(
        make_responses_df(spark, "fear_greed", *bodies)
    )
    assert values(sentiment_df) == [
        (1, 0, 150, "", datetime(2024, 6, 1), "alternative_me")
    ]


def test_trending_entries_without_details_are_retained(spark):
    body = '{"coins":[{"item":{"id":"s","symbol":"sol","market_cap_rank":5}},{},null,{"item":3}]}'
    trending_df = payloads.parse_trending(
        make_responses_df(spark, "coingecko_trending", body)
    )
    assert values(trending_df, "item_no", "coin_id", "symbol", "market_cap_rank") == [
        (0, "s", "SOL", 5),
        *[(item_no, None, "", None) for item_no in (1, 2, 3)],
    ]


def test_poll_succeeds_if_any_response_is_usable(spark):
    rows = [
        make_response("binance_klines", "[]", duration="1.5"),
        make_response("binance_klines", "[]", duration="1.5"),
        make_response("binance_klines", "{bad", duration="2"),
        make_response("binance_klines", "[[1]]", fetched_at=ago(hours=1)),
        make_response("binance_ticker", "[]"),
    ]
    decoded_df = payloads.decode_feed_responses(
        make_df(spark, schemas.API_RESPONSES, rows)
    )
    assert values(payloads.aggregate_polls(payloads.deduplicate_calls(decoded_df))) == [
        ("binance_klines", ago(hours=1), "failed", None),
        ("binance_klines", NOW, "success", Decimal("3.5")),
    ]


def test_schema_drift_distinguishes_json_types_and_missing_fields(spark):
    body = (
        '[{"id":"1"},{"id":1},{"id":null},{"id":[]},{"id":{}},{"id":true},{"ID":1e999}]'
    )
    drift_df = drift.detect_schema_drift(
        make_responses_df(spark, "coingecko_market", body)
    )
    assert values(drift_df.filter("field_name = 'id'"), "json_type") == [
        "absent",
        "array",
        "boolean",
        "null",
        "number",
        "object",
        "string",
    ]
    assert values(drift_df.filter("NOT expected"), "field_name", "json_type") == [
        ("ID", "number")
    ]


def test_archive_round_trip_with_late_and_duplicate_responses(spark, tmp_path):
    bodies = [None, "", 'a "quoted"\r\nline ', "\U0001fa99 \\u0000 \x00", "x" * 200_000]
    rows = [
        make_response(
            "a feed/with=signs", body, fetched_at=NOW + ONE_MICROSECOND, duration="0.1"
        )
        for body in bodies
    ]
    responses_df = make_df(spark, schemas.API_RESPONSES, rows)
    for batch_df in (
        responses_df.limit(0),
        responses_df.filter("response_id < 3"),
        responses_df,
        responses_df,
    ):
        archive.archive_responses(batch_df, str(tmp_path))
    archived_df = archive.read_archive(spark, str(tmp_path)).drop("fetch_date")
    assert values(archived_df) == values(responses_df)
    assert [partition.name for partition in tmp_path.glob("api_name=*/*")] == [
        "fetch_date=2025-06-30"
    ]
