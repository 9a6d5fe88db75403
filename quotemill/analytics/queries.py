"""Named reporting queries over a dataset's stored tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.analytics import (
    alignment,
    backfill,
    candles,
    correlation,
    dashboard,
    marts,
    operations,
    quality,
    returns,
    sketches,
    views,
)
from quotemill.analytics.snapshots import group_by_coin_and_day
from quotemill.functions.times import within_days
from quotemill.sources.dataset import REPORT_TIME, read_table
from quotemill.sources.payloads import parse_trending

_market = partial(read_table, spec=schemas.PROCESSED_MARKET)
_candles = partial(read_table, spec=schemas.PROCESSED_CANDLES)
_sentiment = partial(read_table, spec=schemas.PROCESSED_SENTIMENT)
_watchlist = partial(read_table, spec=schemas.TRACKED_ASSETS)
_run_log = partial(read_table, spec=schemas.RUN_LOG)
_request_log = partial(read_table, spec=schemas.REQUEST_LOG)


# Marts


def coin_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each coin's daily price range, market cap, rolling mean and volatility."""
    return marts.coin_summary(_market(spark, data_dir), as_of)


def market_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return today's market totals, with the price and dominance of bitcoin and ethereum."""
    return marts.market_overview(_market(spark, data_dir), as_of)


def top_gainers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top ten gainers by 24-hour price change, including ties."""
    return marts.top_gainers(_market(spark, data_dir), as_of)


def top_losers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top ten losers by 24-hour price change, including ties."""
    return marts.top_losers(_market(spark, data_dir), as_of)


def volume_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each coin's daily volume, with its moving average and change."""
    return marts.volume_trends(_market(spark, data_dir), as_of)


def price_history(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each coin's daily price bars, with two moving averages."""
    return marts.price_history(_market(spark, data_dir), as_of)


def sentiment_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the daily mean, range and classification of the sentiment index."""
    return marts.sentiment_daily(_sentiment(spark, data_dir), as_of)


def run_health_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return daily run counts, durations and row totals for the logged stages."""
    return marts.run_health_daily(_run_log(spark, data_dir), as_of)


def backfill_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day market totals for every historical date."""
    return backfill.market_overview_history(_market(spark, data_dir))


def backfill_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for every historical date."""
    return backfill.top_movers_history(_market(spark, data_dir))


# Views; each query also registers its result as a temp view


def market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each coin's latest snapshot by market cap, 24-hour change and volume."""
    return views.register_view(
        views.market_ranking(_market(spark, data_dir)), views.MARKET_RANKING_VIEW
    )


def stage_health(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return run and failure counts per day and stage for the past week."""
    health = views.stage_health(_run_log(spark, data_dir), as_of)
    return views.register_view(health, views.STAGE_HEALTH_VIEW)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume per coin, symbol and day over the full history."""
    return views.register_view(
        views.daily_volume(_market(spark, data_dir)), views.DAILY_VOLUME_VIEW
    )


def sentiment_vs_btc(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Join daily sentiment with bitcoin's closing price and daily change."""
    comparison = views.sentiment_vs_btc(
        sentiment_daily(spark, data_dir, as_of), price_history(spark, data_dir, as_of)
    )
    return views.register_view(comparison, views.SENTIMENT_VS_BTC_VIEW)


def api_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return call counts, latency and success rate per feed for the past week."""
    performance = views.api_performance(_request_log(spark, data_dir), as_of)
    return views.register_view(performance, views.API_PERFORMANCE_VIEW)


# Dashboard


def latest_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the display labels for the dashboard's headline metrics."""
    return dashboard.latest_overview(market_overview(spark, data_dir, as_of))


def latest_sentiment(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the data for the dashboard's sentiment tile."""
    return dashboard.latest_sentiment(sentiment_daily(spark, data_dir, as_of))


def top_assets(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return today's top 12 coins by market cap, filtering first to avoid summarizing the rest."""
    market = _market(spark, data_dir)
    recent = market.filter(within_days("snapshot_time", as_of, 1))
    market_caps = group_by_coin_and_day(recent).agg(
        F.max("market_cap").alias("market_cap")
    )
    top_ids = [
        row.coin_id
        for row in dashboard.top_by_market_cap_today(market_caps, as_of).collect()
    ]
    summary = marts.coin_summary(market.filter(F.col("coin_id").isin(top_ids)), as_of)
    return dashboard.top_assets(summary, as_of)


def top_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top five gainers and top five losers."""
    market = _market(spark, data_dir)
    return dashboard.top_movers(
        marts.top_gainers(market, as_of), marts.top_losers(market, as_of), as_of
    )


# Data quality


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return violation counts and a ``passed`` flag for the stored market layers."""
    raw = read_table(spark, data_dir, schemas.RAW_MARKET)
    return quality.quality_report(raw, _market(spark, data_dir), as_of)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated keys in the raw market table."""
    return quality.duplicate_keys(read_table(spark, data_dir, schemas.RAW_MARKET))


def null_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed snapshots with a null price."""
    return quality.count_invalid_values(_market(spark, data_dir)).select("null_prices")


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed snapshots with a negative price, market cap or volume."""
    return quality.count_invalid_values(_market(spark, data_dir)).select(
        "negative_values"
    )


def stale_coins(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Find coins with no snapshot in the last two hours."""
    return quality.stale_coins(
        _market(spark, data_dir), _watchlist(spark, data_dir), as_of
    )


def load_status(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count the snapshots loaded in the last hour."""
    return quality.load_status(_market(spark, data_dir), as_of)


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose price differs from the previous one by more than 50%."""
    return quality.price_jumps(_market(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a coin's volume exceeds five times its trailing average."""
    return quality.volume_spikes(_market(spark, data_dir))


def coin_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's history of symbol and name changes."""
    return quality.label_history(_market(spark, data_dir))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each trading pair's candle history."""
    return candles.candle_gaps(_candles(spark, data_dir))


def snapshot_vs_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often market feed snapshots differ from exchange candles."""
    return alignment.snapshot_vs_candle(
        _market(spark, data_dir), _candles(spark, data_dir), _watchlist(spark, data_dir)
    )


# Operations


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's outages and recoveries."""
    return operations.api_outages(_request_log(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each pipeline run."""
    return operations.run_outcomes(_run_log(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring causes of stage failures."""
    return operations.failure_causes(_run_log(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per feed."""
    return sketches.latency_quantiles(_request_log(spark, data_dir))


# Market analysis


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each trading pair's candles into daily, weekly and monthly bars."""
    return candles.candle_rollups(_candles(spark, data_dir))


def exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading pair's hourly price spread between exchanges."""
    return candles.exchange_spread(_candles(spark, data_dir))


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponential moving averages and the relative strength index for each candle."""
    return candles.trend_indicators(_candles(spark, data_dir))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin to an hourly grid, using its latest non-stale price."""
    return alignment.hourly_price_grid(_market(spark, data_dir))


def trending_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price performance over the day after a coin was trending."""
    trending = parse_trending(read_table(spark, data_dir, schemas.API_RESPONSES))
    return alignment.trending_follow_through(trending, _market(spark, data_dir))


def returns_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize next-day returns by sentiment classification."""
    return returns.returns_by_sentiment(
        _market(spark, data_dir), _sentiment(spark, data_dir)
    )


def coin_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's volatility, maximum drawdown and bitcoin beta."""
    return returns.coin_risk(_market(spark, data_dir))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's moving average crossover dates."""
    return returns.ma_crossovers(_market(spark, data_dir))


def top_coin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the 100 largest coins."""
    return correlation.leader_correlations(_market(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all coins by the large-cap coins they are correlated with."""
    return correlation.comovement_groups(_market(spark, data_dir))


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coins quoted over trailing 1-, 7- and 30-day windows."""
    return sketches.active_coins(_market(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of reported 24-hour price changes."""
    return sketches.change_quantiles(_market(spark, data_dir))
