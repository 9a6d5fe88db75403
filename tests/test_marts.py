"""Tests for the marts, views and quality checks, with hand-calculated expected results."""

from decimal import Decimal

import pytest

from quotemill import schemas
from quotemill.analytics import backfill, candles, marts, quality, queries, views
from tests.support import (
    NOW,
    ONE_MICROSECOND,
    ago,
    candle,
    make_df,
    reading,
    snapshot,
    make_stage_entry,
    values,
    write_data_set,
)


def market(spark, *overrides):
    return make_df(
        spark, schemas.PROCESSED_MARKET, [snapshot(**fields) for fields in overrides]
    )


def get_daily_values(df, column):
    return [value for _, value in values(df, "snapshot_date", column)]


@pytest.fixture
def series(spark):
    """Return five snapshots: three on day 1, one on day 2, none on day 3 and one on day 4."""
    quotes = [(75, 100, 10), (74, 110, 20), (73, 90, 30), (48, 120, 0), (0, 150, 50)]
    return market(
        spark,
        *[
            {"snapshot_time": ago(hours=h), "price": p, "volume": v}
            for h, p, v in quotes
        ],
    )


def test_coin_summary_computes_rolling_metrics_over_snapshots(series):
    summary_df = marts.coin_summary(series, NOW)
    assert get_daily_values(summary_df, "rolling_avg_7d") == pytest.approx(
        [101.66666667, 105, 114]
    )
    assert get_daily_values(summary_df, "volatility") == pytest.approx(
        [8.53553391, 12.90994449, 23.02172887]
    )
    assert get_daily_values(summary_df, "latest_price") == [90, 120, 150]


def test_price_history_averages_daily_means(series):
    history_df = marts.price_history(series, NOW)
    assert values(history_df, "open_price", "high_price", "low_price", "close_price")[
        0
    ] == (
        100,
        110,
        90,
        90,
    )
    assert get_daily_values(history_df, "ma_7d") == pytest.approx(
        [100, 110, 123.33333333]
    )


def test_volume_trends_skip_missing_days(series):
    trends_df = marts.volume_trends(series, NOW)
    assert get_daily_values(trends_df, "daily_volume") == [20, 0, 50]
    assert get_daily_values(trends_df, "avg_7d_volume") == pytest.approx(
        [20, 10, 23.33333333]
    )
    assert get_daily_values(trends_df, "volume_change_pct") == [None, -100, None]


def test_volatility_is_null_for_single_price_and_zero_for_constant_prices(spark):
    market_df = market(
        spark, *[{"snapshot_time": ago(days=days), "price": "0.1"} for days in range(9)]
    )
    assert (
        get_daily_values(marts.coin_summary(market_df, NOW), "volatility")
        == [None] + [0.0] * 8
    )


def test_windows_exclude_rows_before_lookback_cutoff(spark):
    cutoff = ago(days=365)
    market_df = market(
        spark,
        {"snapshot_time": cutoff},
        {"snapshot_time": cutoff - ONE_MICROSECOND, "price": 300},
    )
    assert get_daily_values(marts.price_history(market_df, NOW), "ma_7d") == [100]
    assert get_daily_values(
        marts.price_history(market_df, NOW, lookback_days=None), "ma_7d"
    ) == [200]


def test_intraday_rename_yields_one_row_with_labels_from_last_source(spark):
    market_df = market(
        spark,
        {"symbol": "OLD", "source": "a"},
        {"symbol": "NEW", "name": None, "source": "b"},
    )
    assert values(marts.coin_summary(market_df, NOW), "symbol", "coin_name") == [
        ("NEW", None)
    ]


def test_overview_includes_stale_coins_and_rounds_dominance_once(spark):
    stale_coin = {
        "coin_id": "silent",
        "market_cap": 876550004,
        "snapshot_time": ago(days=400),
    }
    overview_df = marts.market_overview(
        market(spark, {"market_cap": 123449996}, stale_coin), NOW
    )
    assert values(overview_df, "coin_count", "btc_dominance", "eth_dominance") == [
        (2, Decimal("12.34"), None)
    ]


def test_top_movers_fall_back_to_older_change_only_when_latest_is_null(spark):
    older = [
        {"coin_id": c, "snapshot_time": ago(days=1), "price_change_24h": 5}
        for c in "abc"
    ]
    newer = [
        {"coin_id": c, "price_change_24h": change}
        for c, change in zip("abc", (None, -1, 0))
    ]
    market_df = market(spark, *older, *newer)
    assert values(marts.top_gainers(market_df, NOW), "coin_id") == ["a"]
    assert values(marts.top_losers(market_df, NOW), "coin_id") == ["b"]


def test_top_gainers_can_exceed_ten_rows_on_ties(spark):
    market_df = market(
        spark, *[{"coin_id": str(n)} for n in range(11)], {"price_change_24h": 1}
    )
    assert values(marts.top_gainers(market_df, NOW), "rank_position") == [1] * 11


def test_sentiment_classification_uses_unrounded_mean(spark):
    levels = [(1, level) for level in (25, 25, 25, 26, 26)] + [(0, 44), (0, 45)]
    readings = [
        reading(timestamp=ago(days=days), index_value=level) for days, level in levels
    ]
    daily_df = marts.sentiment_daily(
        make_df(spark, schemas.PROCESSED_SENTIMENT, readings), NOW
    )
    assert values(daily_df, "avg_index", "classification") == [
        (25, "Fear"),
        (45, "Fear"),
    ]


def test_daily_change_is_null_on_missing_price_day_and_next_day(spark):
    sentiment_df = make_df(
        spark,
        schemas.PROCESSED_SENTIMENT,
        [reading(timestamp=ago(days=d)) for d in range(4)],
    )
    market_df = market(
        spark, *[{"snapshot_time": ago(days=d), "price": 8 - d} for d in (0, 1, 3)]
    )
    view_df = views.sentiment_vs_btc(
        marts.sentiment_daily(sentiment_df, NOW), marts.price_history(market_df, NOW)
    )
    assert [row.btc_daily_change_pct for row in view_df.collect()] == [
        Decimal("14.29"),
        None,
        None,
        None,
    ]


def test_skipped_stages_count_only_in_the_total(spark):
    entries = [
        make_stage_entry(status=s, rows_processed=4)
        for s in ("success", "failed", "skipped")
    ]
    health_df = marts.run_health_daily(make_df(spark, schemas.RUN_LOG, entries), NOW)
    assert values(health_df) == [(NOW.date(), 3, 1, 1, None, 12, 0)]


def test_backfill_forward_fills_missing_days_but_not_null_values(spark):
    market_df = market(
        spark,
        {"snapshot_time": ago(days=3)},
        {"snapshot_time": ago(days=1), "market_cap": None},
        {},
    )
    assert get_daily_values(
        backfill.market_overview_history(market_df), "total_market_cap"
    ) == [
        1000,
        1000,
        None,
        1000,
    ]


def test_rsi_is_stable_over_long_run_of_constant_prices(spark):
    closes = [100, 103, 102] + [102] * 11_997
    rows = [
        candle(timestamp=ago(hours=12_000 - n), close=close)
        for n, close in enumerate(closes)
    ]
    indicators_df = candles.trend_indicators(
        make_df(spark, schemas.PROCESSED_CANDLES, rows)
    )
    rsi_values = [rsi for _, rsi in values(indicators_df, "timestamp", "rsi_14")]
    assert rsi_values[:14] == [None] * 14
    assert rsi_values[14:] == pytest.approx([75] * 11_986)


def test_quality_report_counts_duplicate_keys_and_invalid_rows(spark):
    market_df = market(
        spark, {"price": None}, {"price": -1, "volume": -1}, {"market_cap": None}
    )
    assert values(quality.quality_report(market_df, market_df, NOW)) == [
        (1, 1, 1, 0, False)
    ]


def test_null_prices_and_negative_values_are_counted_separately(spark, tmp_path):
    overrides = [{"price": None}] * 2 + [
        {"price": -1},
        {"volume": -1},
        {"market_cap": -1},
    ]
    invalid_rows = [
        snapshot(coin_id=str(n), **fields) for n, fields in enumerate(overrides)
    ]
    data_dir = write_data_set(tmp_path, {schemas.PROCESSED_MARKET: invalid_rows})
    assert values(queries.null_prices(spark, data_dir)) == [(2,)]
    assert values(queries.negative_values(spark, data_dir)) == [(3,)]
    assert values(queries.quality_report(spark, data_dir)) == [(0, 2, 3, 0, False)]


def test_stale_coins_do_not_fail_quality_check(spark):
    cutoff = ago(hours=2)
    market_df = market(
        spark,
        {"snapshot_time": cutoff},
        {"coin_id": "late", "snapshot_time": cutoff - ONE_MICROSECOND},
    )
    assert values(quality.quality_report(market_df, market_df, NOW)) == [
        (0, 0, 0, 1, True)
    ]


def test_volume_exactly_five_times_baseline_is_not_a_spike(spark):
    def make_volume_rows(coin, baseline_cents, today_cents):
        volumes = [today_cents] + [baseline_cents] * 7
        return [
            {
                "coin_id": coin,
                "snapshot_time": ago(days=days),
                "volume": Decimal(cents) / 100,
            }
            for days, cents in enumerate(volumes)
        ]

    threshold_rows = [
        row
        for cents in range(1, 60)
        for row in make_volume_rows(str(cents), cents, 5 * cents)
    ]
    market_df = market(
        spark, *threshold_rows, *make_volume_rows("above", 10**12, 5 * 10**12 + 1)
    )
    assert values(quality.volume_spikes(market_df), "coin_id", "baseline_days") == [
        ("above", 7)
    ]
