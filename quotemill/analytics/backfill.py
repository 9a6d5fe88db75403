"""Backfill the full history of the marts that a refresh only writes for the current day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.analytics.marts import TOP_MOVERS_LIMIT, dominance
from quotemill.analytics.snapshots import (
    BITCOIN,
    ETHEREUM,
    closing_snapshots,
    daily_coin_window,
)
from quotemill.operators.ranking import top_ranked


def market_overview_history(market: DataFrame) -> DataFrame:
    """Return end-of-day market totals for every calendar day, forward-filling missing snapshots.

    Forward-filling each coin directly would produce a row per coin and calendar day. Instead, each
    closing snapshot contributes its delta from the coin's previous one, and the totals are
    cumulative sums of the daily deltas.
    """
    metrics = {
        "coins": F.lit(1),
        "cap": F.col("market_cap"),
        "traded": F.col("volume"),
        "btc_cap": F.when(F.col("coin_id") == BITCOIN, F.col("market_cap")),
        "eth_cap": F.when(F.col("coin_id") == ETHEREUM, F.col("market_cap")),
    }
    metrics_struct = F.struct(*[metric.alias(name) for name, metric in metrics.items()])
    daily_deltas = (
        closing_snapshots(market, "market_cap", "volume")
        .select(*schemas.COIN_DAY_KEY, metrics_struct.alias("now"))
        .withColumn("before", F.lag("now").over(daily_coin_window()))
        .groupBy("snapshot_date")
        .agg(*[agg_expr for name in metrics for agg_expr in _daily_delta_aggs(name)])
    )

    # The unpartitioned window only sees one row per day.
    cumulative_window = Window.orderBy("snapshot_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("snapshot_date").over(cumulative_window), 1), "snapshot_date"
    )
    totals = daily_deltas.select(
        F.sequence("snapshot_date", fill_end_date).alias("days"),
        *[
            F.when(
                F.sum(f"{name}_known").over(cumulative_window) > 0,
                F.sum(name).over(cumulative_window),
            ).alias(name)
            for name in metrics
        ],
    )
    return totals.select(
        F.explode("days").alias("snapshot_date"),
        F.col("cap").cast(schemas.TOTAL_DOLLARS).alias("total_market_cap"),
        F.col("traded").cast(schemas.TOTAL_DOLLARS).alias("total_volume"),
        dominance(F.col("btc_cap"), F.col("cap")).alias("btc_dominance"),
        dominance(F.col("eth_cap"), F.col("cap")).alias("eth_dominance"),
        F.col("coins").cast("int").alias("coin_count"),
    )


def top_movers_history(market: DataFrame, top_n: int = TOP_MOVERS_LIMIT) -> DataFrame:
    """Return each day's top gainers and losers by last reported 24-hour change, including ties."""
    change = F.col("price_change_24h")
    quote_columns = ("symbol", "price", "price_change_24h")
    movers = (
        closing_snapshots(market.filter(change.isNotNull()), *quote_columns)
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
    )
    ranked = top_ranked(movers, ["snapshot_date", "side"], F.abs(change), top_n)
    return ranked.select(
        "snapshot_date", "coin_id", "side", "rank_position", *quote_columns
    )


def _daily_delta_aggs(name: str) -> list[Column]:
    """Return aggregate expressions for the daily change in a metric's total and non-null count."""
    current = F.col("now")[name]
    previous = F.col("before")[name]
    return [
        (F.zeroifnull(F.sum(current)) - F.zeroifnull(F.sum(previous))).alias(name),
        (F.count(current) - F.count(previous)).alias(f"{name}_known"),
    ]
