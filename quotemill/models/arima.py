"""One ARIMA(1,1,0) model with drift per coin.

The model is a linear regression of each daily log return on its lag, so all coins are fitted in
a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.snapshots import daily_coin_window, daily_returns

MIN_PAIRS = 30


def forecast_next_close(market: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Return each coin's coefficients and forecast close for the day after its latest return.

    Coins with too few pairs of consecutive returns, or with zero variance, are excluded.
    """
    # A day has a return only if the row before it is the previous calendar day.
    lagged_df = daily_returns(market).withColumn(
        "earlier", F.lag("log_return").over(daily_coin_window())
    )
    return_date = F.when(F.isnotnull("log_return"), F.col("snapshot_date"))
    coefficients_df = lagged_df.groupBy("coin_id").agg(
        F.regr_count("log_return", "earlier").alias("pairs"),
        F.regr_intercept("log_return", "earlier").alias("intercept"),
        F.regr_slope("log_return", "earlier").alias("slope"),
        F.date_add(F.max(return_date), 1).alias("forecast_date"),
        F.max_by("log_return", return_date).alias("last_return"),
        F.max_by("close", return_date).cast("double").alias("last_close"),
    )
    next_return = F.col("intercept") + F.col("slope") * F.col("last_return")
    return (
        coefficients_df.filter((F.col("pairs") >= min_pairs) & F.isnotnull("slope"))
        .withColumn("forecast_close", F.col("last_close") * F.exp(next_return))
        .drop("last_return", "last_close")
    )
