"""Build the eight daily reporting tables.

Lookback filters use a timestamp cutoff and run before any window function, so the first day is
partial and moving averages have no warm-up period. ``lookback_days=None`` uses the full history.
Moving windows are row-based: days without data are skipped, not filled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quotemill import schemas
from quotemill.analytics.snapshots import (
    BITCOIN,
    ETHEREUM,
    daily_coin_window,
    last_snapshot,
    latest_snapshots,
    group_by_coin_and_day,
    aggregate_daily,
)
from quotemill.functions.labels import sentiment_band
from quotemill.functions.ratios import (
    unrounded_mean,
    rounded_mean,
    rounded_percent,
    rounded_quotient,
)
from quotemill.functions.times import date_lit, within_days
from quotemill.operators.ranking import top_ranked
from quotemill.operators.series import Series

# Lookback period for each mart, in days.
COIN_SUMMARY_DAYS = 90
VOLUME_TRENDS_DAYS = 60
PRICE_HISTORY_DAYS = 365
SENTIMENT_DAYS = 90
RUN_HEALTH_DAYS = 30

# Moving window sizes in rows, and the rank cutoff for top gainers and losers.
SHORT_WINDOW = 7
LONG_WINDOW = 30
TOP_MOVERS_LIMIT = 10


def coin_summary(
    market: DataFrame,
    as_of: datetime,
    lookback_days: int | None = COIN_SUMMARY_DAYS,
    mean_rows: int = SHORT_WINDOW,
    deviation_rows: int = LONG_WINDOW,
) -> DataFrame:
    """Summarize prices, market cap, supply, price changes and rolling metrics per coin and day.

    The rolling windows span snapshots, not days. ``rolling_avg_7d`` is the daily average of each
    snapshot's trailing mean price, and ``volatility`` is the daily average of its trailing
    standard deviation.
    """
    recent = market.filter(within_days("snapshot_time", as_of, lookback_days))
    preceding_rows = max(mean_rows, deviation_rows) - 1
    # Shuffle only prices for the windows. Other columns are aggregated to daily rows map-side.
    rolling = Series.of(
        recent, ["coin_id"], schemas.SNAPSHOT_ORDER, preceding_rows
    ).with_neighbours(
        recent.select(
            *schemas.MARKET_KEY, F.col("price").cast("double").alias("level")
        ),
        lambda window: {
            "mean": F.avg("level").over(
                window.rowsBetween(1 - mean_rows, Window.currentRow)
            ),
            "deviation": F.stddev_samp("level").over(
                window.rowsBetween(1 - deviation_rows, Window.currentRow)
            ),
        },
    )
    combined = recent.withColumn("is_whole", F.lit(True)).unionByName(
        rolling, allowMissingColumns=True
    )
    latest = last_snapshot("name", "symbol", "price", where=F.col("is_whole"))
    change_columns = ("price_change_24h", "price_change_7d", "price_change_30d")
    return group_by_coin_and_day(combined).agg(
        latest["name"].alias("coin_name"),
        latest["symbol"].alias("symbol"),
        rounded_mean("price", schemas.PRICE).alias("avg_price"),
        F.max("price").alias("highest_price"),
        F.min("price").alias("lowest_price"),
        latest["price"].alias("latest_price"),
        F.max("market_cap").alias("market_cap"),
        F.max("circulating_supply").alias("circulating_supply"),
        F.avg("mean").alias("rolling_avg_7d"),
        F.avg("deviation").alias("volatility"),
        *[
            rounded_mean(column, schemas.PERCENT).alias(column)
            for column in change_columns
        ],
    )


def market_overview(market: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate every coin's latest snapshot into one row of totals with BTC and ETH dominance."""
    total_cap = F.sum("market_cap")
    return latest_snapshots(market, "price", "market_cap", "volume").agg(
        date_lit(as_of).alias("snapshot_date"),
        total_cap.cast(schemas.TOTAL_DOLLARS).alias("total_market_cap"),
        F.sum("volume").cast(schemas.TOTAL_DOLLARS).alias("total_volume"),
        _max_for_coin(BITCOIN, "price").alias("btc_price"),
        _max_for_coin(ETHEREUM, "price").alias("eth_price"),
        dominance(_max_for_coin(BITCOIN, "market_cap"), total_cap).alias(
            "btc_dominance"
        ),
        dominance(_max_for_coin(ETHEREUM, "market_cap"), total_cap).alias(
            "eth_dominance"
        ),
        F.count("*").cast("int").alias("coin_count"),
    )


def dominance(market_cap: Column, total_market_cap: Column) -> Column:
    """Return a coin's market cap as a percentage of the total market cap."""
    return rounded_percent(market_cap, total_market_cap, schemas.SHARE)


def top_gainers(
    market: DataFrame, as_of: datetime, places: int = TOP_MOVERS_LIMIT
) -> DataFrame:
    """Return the top ``places`` gainers by last reported 24-hour change, including ties."""
    return _top_movers(market, as_of, F.col("price_change_24h"), places)


def top_losers(
    market: DataFrame, as_of: datetime, places: int = TOP_MOVERS_LIMIT
) -> DataFrame:
    """Return the top ``places`` losers by last reported 24-hour change, including ties."""
    return _top_movers(market, as_of, -F.col("price_change_24h"), places)


def volume_trends(
    market: DataFrame,
    as_of: datetime,
    lookback_days: int | None = VOLUME_TRENDS_DAYS,
    mean_rows: int = SHORT_WINDOW,
) -> DataFrame:
    """Compute each coin's daily mean volume, its moving average and change from the previous row.

    Snapshots report trailing 24-hour volume, so each day's values are averaged rather than summed.
    """
    recent = market.filter(within_days("snapshot_time", as_of, lookback_days))
    return volume_trends_of(aggregate_daily(recent, ["symbol"]), mean_rows)


def volume_trends_of(days: DataFrame, mean_rows: int = SHORT_WINDOW) -> DataFrame:
    """Compute ``volume_trends`` from the output of ``aggregate_daily``."""
    volume_total = F.col("volume_total")
    quote_count = F.col("volume_quotes")
    mean_volume = F.try_divide(volume_total.cast("double"), quote_count)
    # Cross-multiply to put both days' means over a common denominator and keep their ratio exact.
    with_previous = days.withColumn("symbol", F.col("closing.symbol")).withColumns(
        {
            "today": volume_total * F.lag(quote_count).over(daily_coin_window()),
            "before": F.lag(volume_total).over(daily_coin_window()) * quote_count,
            "avg_7d_volume": F.avg(mean_volume).over(daily_coin_window(mean_rows)),
        }
    )
    change_pct = rounded_percent(
        F.col("today") - F.col("before"), F.col("before"), schemas.WIDE_PERCENT
    )
    return with_previous.select(
        *schemas.COIN_DAY_KEY,
        "symbol",
        rounded_quotient(volume_total, quote_count, schemas.DOLLARS).alias(
            "daily_volume"
        ),
        "avg_7d_volume",
        change_pct.alias("volume_change_pct"),
    )


def price_history(
    market: DataFrame,
    as_of: datetime,
    lookback_days: int | None = PRICE_HISTORY_DAYS,
    short_rows: int = SHORT_WINDOW,
    long_rows: int = LONG_WINDOW,
) -> DataFrame:
    """Compute each coin's daily OHLC bars and two moving averages of the daily mean price."""
    recent = market.filter(within_days("snapshot_time", as_of, lookback_days))
    return price_history_of(
        aggregate_daily(recent, ["symbol", "price"]), short_rows, long_rows
    )


def price_history_of(
    days: DataFrame, short_rows: int = SHORT_WINDOW, long_rows: int = LONG_WINDOW
) -> DataFrame:
    """Compute ``price_history`` from the output of ``aggregate_daily``."""
    price_total = F.col("price_total")
    snapshot_count = F.col("snapshots")
    bars = days.select(
        *schemas.COIN_DAY_KEY,
        "closing.symbol",
        F.col("opening.price").alias("open_price"),
        F.col("closing.price").alias("close_price"),
        "high_price",
        "low_price",
        rounded_quotient(price_total, snapshot_count, schemas.PRICE).alias("avg_price"),
        (price_total.cast("double") / snapshot_count).alias("mean"),
    )
    return bars.withColumns(moving_averages("mean", short_rows, long_rows)).drop("mean")


def moving_averages(
    value_column: str, short_rows: int = SHORT_WINDOW, long_rows: int = LONG_WINDOW
) -> dict[str, Column]:
    """Return ``ma_7d`` and ``ma_30d`` expressions for a column with one value per coin and day."""
    return {
        "ma_7d": F.avg(value_column).over(daily_coin_window(short_rows)),
        "ma_30d": F.avg(value_column).over(daily_coin_window(long_rows)),
    }


def sentiment_daily(
    sentiment: DataFrame, as_of: datetime, lookback_days: int | None = SENTIMENT_DAYS
) -> DataFrame:
    """Apply ``sentiment_by_day`` to the readings within the lookback period."""
    return sentiment_by_day(
        sentiment.filter(within_days("timestamp", as_of, lookback_days))
    )


def sentiment_by_day(sentiment: DataFrame) -> DataFrame:
    """Compute the daily minimum, maximum, mean and classification of the sentiment index.

    The mean is rounded to a whole number, but the classification uses the unrounded mean.
    """
    rounded_index = rounded_mean(
        F.col("index_value").cast(DecimalType(5, 0)), DecimalType(3, 0)
    )
    return sentiment.groupBy(F.to_date("timestamp").alias("snapshot_date")).agg(
        rounded_index.cast(schemas.MEAN_INDEX).alias("avg_index"),
        sentiment_band(unrounded_mean("index_value")).alias("classification"),
        F.min("index_value").alias("min_index"),
        F.max("index_value").alias("max_index"),
    )


def run_health_daily(
    run_log: DataFrame, as_of: datetime, lookback_days: int | None = RUN_HEALTH_DAYS
) -> DataFrame:
    """Compute daily stage counts by status, mean execution time in seconds and row totals.

    Each logged stage counts as a run here. ``operations.run_outcomes`` counts each run once.
    """
    recent = run_log.filter(within_days("run_time", as_of, lookback_days))
    return recent.groupBy(F.to_date("run_time").alias("snapshot_date")).agg(
        F.count("*").cast("int").alias("total_runs"),
        count_status("success").cast("int").alias("successful_runs"),
        count_status("failed").cast("int").alias("failed_runs"),
        rounded_mean("execution_time", schemas.MEAN_SECONDS).alias(
            "avg_execution_time"
        ),
        F.sum("rows_processed").alias("total_rows_processed"),
        F.sum("rows_rejected").alias("total_rows_rejected"),
    )


def count_status(status: str) -> Column:
    """Return an aggregate expression that counts log rows with the given ``status``."""
    return F.count_if(F.col("status") == status)


def _max_for_coin(coin_id: str, column: str) -> Column:
    return F.max(F.when(F.col("coin_id") == coin_id, F.col(column)))


def _top_movers(
    market: DataFrame, as_of: datetime, signed_change: Column, places: int
) -> DataFrame:
    """Return the top coins by positive ``signed_change``.

    Snapshots with a null 24-hour change are skipped, so an older snapshot may be used instead.
    """
    with_change = market.filter(F.isnotnull("price_change_24h"))
    latest = latest_snapshots(with_change, *schemas.QUOTE_COLUMNS)
    ranked = top_ranked(latest.filter(signed_change > 0), [], signed_change, places)
    return ranked.select(
        "coin_id",
        *schemas.QUOTE_COLUMNS,
        "rank_position",
        date_lit(as_of).alias("snapshot_date"),
    ).withColumnRenamed("name", "coin_name")
