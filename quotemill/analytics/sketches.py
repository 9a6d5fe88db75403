"""Approximate quantiles and distinct counts, using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.snapshots import snapshot_date
from quotemill.feeds import PRICE_SPIKE_THRESHOLD
from quotemill.operators.validation import is_spike
from quotemill.schemas import SECONDS

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# HyperLogLog (HLL) distinct counts use 2**14 registers, for a standard error of 0.8 percent.
SKETCH_BITS = 14
ACTIVE_SPANS = (1, 7, 30)


def latency_quantiles(request_log: DataFrame) -> DataFrame:
    """Estimate median and tail latency per feed, by day and overall (``period`` is ``all``)."""
    periods = F.array(F.to_date("timestamp"), F.lit(None))
    return (
        request_log.filter(F.isnotnull("duration"))
        .select(
            "api_name",
            F.col("duration").cast(SECONDS),
            F.explode(periods).alias("period"),
        )
        .groupBy("api_name", "period")
        .agg(
            F.count("*").alias("calls"),
            *_quantiles("duration", {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
        )
        .withColumn("period", F.coalesce(F.col("period").cast("string"), F.lit("all")))
    )


def change_quantiles(
    market: DataFrame, threshold: float = PRICE_SPIKE_THRESHOLD
) -> DataFrame:
    """Estimate daily quantiles of reported 24-hour price changes, and count the spikes."""
    return (
        market.filter(F.isnotnull("price_change_24h"))
        .groupBy(snapshot_date())
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(is_spike(F.col("price_change_24h"), threshold)).alias("spikes"),
            *_quantiles("price_change_24h", {"p01": 0.01, "p50": 0.5, "p99": 0.99}),
        )
    )


def active_coins(market: DataFrame) -> DataFrame:
    """Estimate the number of distinct coins quoted over trailing 1-, 7- and 30-day windows.

    The table is scanned once to build an HLL sketch per day. Each sketch is then merged into
    every window that includes its day.
    """
    # IDs are hashed first because the sketch ignores empty strings.
    daily_sketches = market.groupBy(snapshot_date()).agg(
        F.count("*").alias("snapshots"),
        F.hll_sketch_agg(F.xxhash64("coin_id"), SKETCH_BITS).alias("coins"),
    )
    age = F.col("age")

    def estimate_distinct(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("coins")))
        )

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_SPANS) - 1)))
        )
        .groupBy(F.date_add("snapshot_date", age).alias("snapshot_date"))
        .agg(
            F.max(F.when(age == 0, F.col("snapshots"))).alias("snapshots"),
            *[estimate_distinct(days).alias(f"coins_{days}d") for days in ACTIVE_SPANS],
        )
        .filter(F.isnotnull("snapshots"))
    )


def _quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Build quantile aggregates that share one sketch, so that the results are monotonic."""
    values = F.approx_percentile(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [values[index].alias(name) for index, name in enumerate(probabilities)]
