"""Market history aggregations shared by many reports.

Partial aggregation reduces a heavily quoted coin to one row per day before the shuffle.
Windows partitioned by coin over the results contain at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.schemas import MARKET_AMOUNTS, QUOTE_COLUMNS, SNAPSHOT_ORDER

BITCOIN = "bitcoin"
ETHEREUM = "ethereum"


def snapshot_date() -> Column:
    """Return the date part of ``snapshot_time``."""
    return F.to_date("snapshot_time").alias("snapshot_date")


def has_valid_amounts() -> Column:
    """Check that a snapshot's price, market cap and volume are all non-null and non-negative."""
    return F.expr(" AND ".join(f"{name} >= 0" for name in MARKET_AMOUNTS))


def first_snapshot(*columns: str) -> Column:
    """Aggregate to a struct of the earliest snapshot's time, source and ``columns``."""
    return F.min(F.struct(*SNAPSHOT_ORDER, *columns))


def last_snapshot(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the latest snapshot's time, source and ``columns``, even if null."""
    snapshot = F.struct(*SNAPSHOT_ORDER, *columns)
    return F.max(snapshot if where is None else F.when(where, snapshot))


def group_by_coin_and_day(market: DataFrame) -> GroupedData:
    """Group snapshots by ``coin_id`` and ``snapshot_date``."""
    return market.groupBy("coin_id", snapshot_date())


def aggregate_daily(
    market: DataFrame, columns: Sequence[str] = QUOTE_COLUMNS
) -> DataFrame:
    """Compute the opening price, closing ``columns``, price range and totals per coin and day."""
    return group_by_coin_and_day(market).agg(
        first_snapshot("price").alias("opening"),
        last_snapshot(*columns).alias("closing"),
        last_snapshot(*columns, where=F.isnotnull("price_change_24h")).alias(
            "last_with_change"
        ),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum("price").alias("price_total"),
        F.count("*").alias("snapshots"),
        F.sum("volume").alias("volume_total"),
        F.count("volume").alias("volume_quotes"),
    )


def daily_coin_window(num_rows: int | None = None) -> WindowSpec:
    """Return a per-coin window ordered by date, optionally limited to the trailing ``num_rows``."""
    window = Window.partitionBy("coin_id").orderBy("snapshot_date")
    return (
        window
        if num_rows is None
        else window.rowsBetween(1 - num_rows, Window.currentRow)
    )


def latest_snapshots(market: DataFrame, *columns: str) -> DataFrame:
    """Return the time, source and ``columns`` of each coin's latest snapshot, regardless of age."""
    latest = market.groupBy("coin_id").agg(last_snapshot(*columns).alias("last"))
    return latest.select("coin_id", "last.*")


def closing_snapshots(market: DataFrame, *columns: str) -> DataFrame:
    """Return the time, source and ``columns`` of the last snapshot per coin and day."""
    closing = group_by_coin_and_day(market).agg(last_snapshot(*columns).alias("last"))
    return closing.select("coin_id", "snapshot_date", "last.*")


def daily_closes(market: DataFrame, *columns: str) -> DataFrame:
    """Return each coin's daily ``close``, with additional ``columns`` from the closing snapshot."""
    closing = closing_snapshots(market, "price", *columns)
    return closing.select(
        "coin_id", "snapshot_date", F.col("price").alias("close"), *columns
    )


def lead_calendar_days(value: Column, offset: int) -> Column:
    """Return a coin's value ``offset`` calendar days later, or null if the range has a date gap."""
    lead_date = F.lead("snapshot_date", offset).over(daily_coin_window())
    return F.when(
        lead_date == F.date_add("snapshot_date", offset),
        F.lead(value, offset).over(daily_coin_window()),
    )


def positive_close() -> Column:
    """Return the daily close if positive, else null, as a zero close gives no meaningful return."""
    return F.when(F.col("close") > 0, F.col("close"))


def log_return() -> Column:
    """Compute the log return since the previous calendar day, if both closes are positive."""
    return F.log(
        positive_close().cast("double")
        / lead_calendar_days(positive_close(), -1).cast("double")
    )


def daily_returns(market: DataFrame, *columns: str) -> DataFrame:
    """Return daily closes with a ``log_return`` column."""
    return daily_closes(market, *columns).withColumn("log_return", log_return())
