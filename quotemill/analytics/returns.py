"""Risk and trend metrics computed from each coin's daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.analytics.marts import LONG_WINDOW, moving_averages, sentiment_by_day
from quotemill.analytics.snapshots import (
    BITCOIN,
    daily_coin_window,
    daily_closes,
    daily_returns,
    lead_calendar_days,
    group_by_coin_and_day,
    positive_close,
)
from quotemill.functions.ratios import percent_change, unrounded_mean
from quotemill.operators.ranking import exact_median
from quotemill.sources.files import materialize

MIN_BETA_DAYS = 7
# Relative tolerance for treating moving averages as equal, so rounding can't cause a crossover.
CROSSOVER_TOLERANCE = 1e-9


def coin_risk(market: DataFrame, min_beta_days: int = MIN_BETA_DAYS) -> DataFrame:
    """Compute each coin's daily log return volatility, maximum drawdown and bitcoin beta."""
    # One row per calendar day, so it is safe to broadcast.
    btc_returns = daily_returns(market.filter(F.col("coin_id") == BITCOIN)).select(
        "snapshot_date", F.col("log_return").alias("btc_return")
    )
    drawdown = F.abs(percent_change(F.col("peak"), positive_close()))
    has_enough_days = F.regr_count("log_return", "btc_return") >= min_beta_days
    return (
        daily_returns(market)
        .withColumn("peak", F.max("close").over(daily_coin_window()))
        .join(F.broadcast(btc_returns), "snapshot_date", "left")
        .groupBy("coin_id")
        .agg(
            F.count("log_return").alias("return_days"),
            F.stddev_samp("log_return").alias("return_volatility"),
            F.max(drawdown).alias("max_drawdown_pct"),
            F.when(has_enough_days, F.regr_slope("log_return", "btc_return")).alias(
                "btc_beta"
            ),
        )
    )


def returns_by_sentiment(market: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Summarize next-day close-to-close returns by sentiment classification."""
    # One row per calendar day, so it is safe to broadcast.
    daily_sentiment = sentiment_by_day(sentiment).select(
        "snapshot_date", "classification"
    )
    return_pct = percent_change(
        positive_close(), lead_calendar_days(positive_close(), 1)
    )
    next_day_returns = (
        daily_closes(market)
        .select("snapshot_date", return_pct.alias("return_pct"))
        .filter(F.isnotnull("return_pct"))
        .join(F.broadcast(daily_sentiment), "snapshot_date")
    )
    next_day_returns = materialize(next_day_returns, "next-day-returns")
    totals = next_day_returns.groupBy("classification").agg(
        F.count("*").alias("coin_days"),
        F.count_distinct("snapshot_date").alias("sentiment_days"),
        F.count_if(F.col("return_pct") > 0).alias("rises"),
        F.avg("return_pct").alias("mean_return_pct"),
    )
    medians = exact_median(
        next_day_returns, ["classification"], "return_pct", "median_return_pct"
    )
    return totals.join(medians, "classification")


def ma_crossovers(market: DataFrame) -> DataFrame:
    """Find days when a coin's short and long moving averages cross, given a full long window."""
    ma_diff = F.col("ma_7d") - F.col("ma_30d")
    tolerance = F.col("ma_30d") * CROSSOVER_TOLERANCE
    preceding_window = daily_coin_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        group_by_coin_and_day(market)
        .agg(unrounded_mean("price").alias("mean"))
        .withColumns(
            {
                **moving_averages("mean"),
                "day_no": F.row_number().over(daily_coin_window()),
            }
        )
        .filter(F.col("day_no") >= LONG_WINDOW)
        .withColumn(
            "direction",
            F.when(ma_diff > tolerance, "up").when(-ma_diff > tolerance, "down"),
        )
        .withColumn(
            "previous", F.last("direction", ignorenulls=True).over(preceding_window)
        )
        .filter(F.col("direction") != F.col("previous"))
        .select("coin_id", "snapshot_date", "direction", "ma_7d", "ma_30d")
    )
