"""The five reporting views for SQL clients.

Views are evaluated lazily, except that the market ranking aggregates its input when it is built.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quotemill import schemas
from quotemill.analytics.marts import SHORT_WINDOW, count_status
from quotemill.analytics.snapshots import BITCOIN, latest_snapshots
from quotemill.functions.ratios import unrounded_mean, rounded_mean, rounded_percent
from quotemill.functions.times import within_days
from quotemill.operators.ranking import Rank, with_ranks

HEALTH_DAYS = 7

# View names exposed to SQL clients.
MARKET_RANKING_VIEW = "vw_market_summary"
STAGE_HEALTH_VIEW = "vw_pipeline_health"
DAILY_VOLUME_VIEW = "vw_daily_volume"
SENTIMENT_VS_BTC_VIEW = "vw_sentiment_vs_btc"
API_PERFORMANCE_VIEW = "vw_api_performance"

_LATENCY_TYPE = DecimalType(10, 3)
_RATE_TYPE = DecimalType(4, 1)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temp view ``name`` and return that view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def market_ranking(market: DataFrame) -> DataFrame:
    """Rank each coin's latest snapshot by market cap, 24-hour change and volume, nulls first."""
    quote_columns = [
        "symbol",
        "name",
        *schemas.MARKET_AMOUNTS,
        "price_change_24h",
        "price_change_7d",
    ]
    return with_ranks(
        latest_snapshots(market, *quote_columns).select(
            "coin_id", *quote_columns, "snapshot_time"
        ),
        [
            Rank("market_cap_rank", "market_cap"),
            Rank("gainer_rank", "price_change_24h"),
            Rank("volume_rank", "volume", dense=True),
        ],
    )


def stage_health(
    run_log: DataFrame, as_of: datetime, lookback_days: int | None = HEALTH_DAYS
) -> DataFrame:
    """Summarize runs, rows, failures and mean duration per day and stage, newest day first."""
    return (
        run_log.filter(within_days("run_time", as_of, lookback_days))
        .groupBy(F.to_date("run_time").alias("run_date"), "stage")
        .agg(
            F.count("*").alias("total_runs"),
            F.sum("rows_processed").alias("total_rows"),
            F.sum("rows_rejected").alias("rejected_rows"),
            rounded_mean("execution_time", schemas.MEAN_SECONDS).alias(
                "avg_exec_seconds"
            ),
            count_status("success").alias("successes"),
            count_status("failed").alias("failures"),
        )
        .orderBy(F.desc("run_date"), "stage")
    )


def daily_volume(market: DataFrame, window_size: int = SHORT_WINDOW) -> DataFrame:
    """Aggregate all historical volume by coin, symbol and day, with a rolling mean per coin."""
    rolling_window = (
        Window.partitionBy("coin_id")
        .orderBy("trade_date", "symbol")
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    return (
        market.groupBy(
            "coin_id", "symbol", F.to_date("snapshot_time").alias("trade_date")
        )
        .agg(
            unrounded_mean("volume").alias("avg_daily_volume"),
            F.max("volume").alias("max_volume"),
            F.min("volume").alias("min_volume"),
        )
        .withColumn(
            "rolling_7d_avg_volume", F.avg("avg_daily_volume").over(rolling_window)
        )
        .orderBy("coin_id", F.desc("trade_date"))
    )


def sentiment_vs_btc(sentiment_daily: DataFrame, price_history: DataFrame) -> DataFrame:
    """Join the sentiment mart with bitcoin's close from the price history mart, newest first.

    The change is relative to the previous day with sentiment data, so a missing price also
    makes the next day's change null.
    """
    btc_prices = price_history.filter(F.col("coin_id") == BITCOIN).select(
        "snapshot_date",
        F.col("close_price").alias("btc_close"),
        F.col("ma_7d").alias("btc_ma7"),
    )
    close = F.col("btc_close")
    prev_close = F.col("btc_prev_close")
    change_pct = rounded_percent(close - prev_close, prev_close, schemas.WIDE_PERCENT)
    return (
        sentiment_daily.select("snapshot_date", "avg_index", "classification")
        .join(btc_prices, "snapshot_date", "left")
        .withColumn(
            "btc_prev_close", F.lag(close).over(Window.orderBy("snapshot_date"))
        )
        .withColumn("btc_daily_change_pct", change_pct)
        .orderBy(F.desc("snapshot_date"))
    )


def api_performance(
    request_log: DataFrame, as_of: datetime, lookback_days: int | None = HEALTH_DAYS
) -> DataFrame:
    """Summarize calls, failures, latency and success rate per feed."""
    successes = count_status("success")
    return (
        request_log.filter(within_days("timestamp", as_of, lookback_days))
        .groupBy("api_name")
        .agg(
            F.count("*").alias("total_calls"),
            successes.alias("successful_calls"),
            count_status("failed").alias("failed_calls"),
            rounded_mean("duration", _LATENCY_TYPE).alias("avg_duration_sec"),
            F.max("duration").cast(_LATENCY_TYPE).alias("max_duration_sec"),
            rounded_percent(successes, F.count("*"), _RATE_TYPE).alias(
                "success_rate_pct"
            ),
        )
        .orderBy("api_name")
    )
