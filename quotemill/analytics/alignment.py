"""Align irregular snapshots with an hourly grid, candles and trending lists.

Matching is keyed by coin and time bucket, which spreads frequently quoted coins across buckets to
reduce skew and limits each snapshot to a few candidate matches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.analytics.snapshots import last_snapshot, snapshot_date
from quotemill.functions.ratios import percent_change
from quotemill.functions.times import hour_start
from quotemill.operators.asof import asof_join_within_hour
from quotemill.schemas import EXCHANGE_SOURCE
from quotemill.sources.files import materialize

_DAY = timedelta(days=1)
_LISTING_KEY = ["coin_id", "trend_date"]


def hourly_price_grid(market: DataFrame, max_age_hours: int = 2) -> DataFrame:
    """Forward-fill each coin's latest price onto an hourly grid for up to ``max_age_hours``."""
    snapshot_time = F.col("snapshot_time")
    latest = F.max("last")
    return (
        market.withColumn("hour", hour_start(snapshot_time))
        .groupBy(
            "coin_id",
            "hour",
            (snapshot_time > F.col("hour")).cast("int").alias("first_offset"),
        )
        .agg(last_snapshot("price").alias("last"))
        .withColumn("offset", F.explode(F.lit(list(range(max_age_hours + 1)))))
        .filter(F.col("offset") >= F.col("first_offset"))
        .groupBy(
            "coin_id", F.timestamp_add("HOUR", "offset", "hour").alias("grid_time")
        )
        .agg(
            latest["price"].alias("price"),
            latest["snapshot_time"].alias("snapshot_time"),
        )
    )


def snapshot_vs_candle(
    market: DataFrame,
    candles: DataFrame,
    watchlist: DataFrame,
    exchange: str = EXCHANGE_SOURCE,
) -> DataFrame:
    """Count snapshots priced outside the concurrent candle's range, per tracked pair and day."""
    pairs = watchlist.select("coin_id", "pair_symbol").dropna().distinct()
    quotes = market.select("coin_id", "snapshot_time", "price").join(pairs, "coin_id")
    bars = candles.filter(F.col("source") == exchange).select(
        F.col("symbol").alias("pair_symbol"), "timestamp", "low", "high", "close"
    )
    price, close = F.col("price"), F.col("close")
    return (
        asof_join_within_hour(quotes, bars, "pair_symbol", "snapshot_time", "timestamp")
        .groupBy("coin_id", "pair_symbol", snapshot_date())
        .agg(
            F.count("*").alias("snapshots"),
            F.count("timestamp").alias("matched"),
            F.count_if(~price.between(F.col("low"), F.col("high"))).alias(
                "outside_range"
            ),
            F.max(F.when(close > 0, F.abs(percent_change(close, price)))).alias(
                "max_gap_pct"
            ),
        )
    )


def trending_follow_through(trending: DataFrame, market: DataFrame) -> DataFrame:
    """Return the price at first listing and 24 hours later, per trending coin and day.

    Only snapshots around the listing dates are joined. Earlier history is pre-aggregated to each
    listed coin's latest price.
    """
    listings = (
        trending.filter(F.isnotnull("coin_id"))
        .groupBy("coin_id", F.to_date("snapshot_time").alias("trend_date"))
        .agg(
            F.count_distinct("snapshot_time").alias("mentions"),
            F.min("snapshot_time").alias("first_seen"),
        )
    )
    listings = materialize(listings, "trending")
    date_bounds = listings.agg(F.min("trend_date"), F.max("trend_date")).first()
    first_day, last_day = (F.lit(day).cast("timestamp_ntz") for day in date_bounds)

    snapshot_time = F.col("snapshot_time")
    market = market.join(listings, "coin_id", "semi")
    snapshots_in_range = market.filter(
        (snapshot_time >= first_day) & (snapshot_time < last_day + F.lit(2 * _DAY))
    )
    return (
        _with_prior_day_quote(
            listings, market.filter(snapshot_time < last_day), F.to_date(first_day)
        )
        .join(
            _get_quotes_around_listings(listings, snapshots_in_range),
            _LISTING_KEY,
            "left",
        )
        .select(
            *listings.columns,
            F.coalesce("before.price", "overnight.price").alias("price_before"),
            F.col("after.price").alias("price_after"),
        )
        .withColumn(
            "change_pct", percent_change(F.col("price_before"), F.col("price_after"))
        )
    )


def _with_prior_day_quote(
    listings: DataFrame, market: DataFrame, first_day: Column
) -> DataFrame:
    """Add ``overnight``, the coin's latest snapshot before the listing date, regardless of age."""
    effective_date = F.greatest(F.date_add(F.to_date("snapshot_time"), 1), first_day)
    closing_quotes = market.groupBy("coin_id", effective_date.alias("trend_date")).agg(
        last_snapshot("price").alias("overnight")
    )
    cumulative_window = Window.partitionBy("coin_id").orderBy("trend_date")
    return (
        listings.unionByName(closing_quotes, allowMissingColumns=True)
        .withColumn("overnight", F.max("overnight").over(cumulative_window))
        .filter(F.isnotnull("mentions"))
    )


def _get_quotes_around_listings(listings: DataFrame, market: DataFrame) -> DataFrame:
    """Return the ``before`` and ``after`` snapshots for each listing.

    ``before`` is the latest same-day snapshot at or before ``first_seen``, and ``after`` is the
    latest in the following 24 hours.
    """
    snapshot_time = F.col("snapshot_time")
    first_seen = F.col("first_seen")
    join_dates = F.explode(F.array("trend_date", F.date_add("trend_date", 1)))
    return (
        market.select("*", snapshot_date())
        .join(
            listings.withColumn("snapshot_date", join_dates),
            ["coin_id", "snapshot_date"],
        )
        .filter(snapshot_time <= first_seen + F.lit(_DAY))
        .groupBy(*_LISTING_KEY)
        .agg(
            last_snapshot("price", where=snapshot_time <= first_seen).alias("before"),
            last_snapshot("price", where=snapshot_time > first_seen).alias("after"),
        )
    )
