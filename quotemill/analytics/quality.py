"""Data quality checks on stored market data: duplicates, staleness, nulls and outliers."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.analytics.snapshots import group_by_coin_and_day, snapshot_date
from quotemill.feeds import PRICE_SPIKE_THRESHOLD
from quotemill.functions.ratios import percent_change, unrounded_mean
from quotemill.functions.times import HOUR, hours_between, timestamp_lit
from quotemill.operators.frames import any_of
from quotemill.operators.runs import label_runs
from quotemill.operators.series import Series

# A coin is stale after this long without a snapshot.
FRESHNESS_THRESHOLD = timedelta(hours=2)
# Daily volume is a spike when it exceeds this multiple of the trailing average.
VOLUME_SPIKE_FACTOR = 5.0
VOLUME_BASELINE_DAYS = 7
# Prevents floating-point error from flagging a volume exactly at the threshold as a spike.
_ROUNDING_TOLERANCE_FACTOR = 1 + 4e-15


def quality_report(
    raw_market: DataFrame,
    market: DataFrame,
    as_of: datetime,
    max_age: timedelta = FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Return one row of violation counts and a ``passed`` flag, scanning each layer once."""
    per_coin = market.groupBy("coin_id").agg(
        *_invalid_value_aggs(), _stale_flag(as_of, max_age)
    )
    return summarize_quality_counts(_flag_duplicate_keys(raw_market), per_coin)


def summarize_quality_counts(*count_dfs: DataFrame) -> DataFrame:
    """Sum DataFrames of partial counts into a single-row quality report.

    Stale coins are reported but never fail the check: they are a feed issue, not a load issue.
    """
    blocking_checks = ("duplicate_rows", "null_prices", "negative_values")
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (*blocking_checks, "missing_snapshots")
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs
    )
    return combined.agg(*totals).withColumn("passed", F.greatest(*blocking_checks) == 0)


def repeats_by_day(raw_market: DataFrame) -> DataFrame:
    """Count the duplicated keys per ``day`` as ``duplicate_rows``."""
    per_day = _flag_duplicate_keys(raw_market).groupBy(_snapshot_date())
    return per_day.agg(F.sum("duplicate_rows").alias("duplicate_rows"))


def faults_by_day(market: DataFrame) -> DataFrame:
    """Compute the ``count_invalid_values`` metrics per ``day``."""
    return market.groupBy(_snapshot_date()).agg(*_invalid_value_aggs())


def flag_stale_coins(market: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per coin, with ``missing_snapshots`` set to 1 if stale and 0 otherwise."""
    return market.groupBy("coin_id").agg(_stale_flag(as_of, FRESHNESS_THRESHOLD))


def count_invalid_values(market: DataFrame) -> DataFrame:
    """Return one row counting the snapshots with ``null_prices`` and with ``negative_values``."""
    return market.agg(*_invalid_value_aggs())


def duplicate_keys(raw_market: DataFrame) -> DataFrame:
    """Find duplicated keys. ``distinct_prices`` above 1 means that the duplicates conflict."""
    return (
        raw_market.groupBy(*schemas.MARKET_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("price").alias("distinct_prices"),
            F.min("id").alias("first_id"),
        )
        .filter(F.col("copies") > 1)
    )


def stale_coins(
    market: DataFrame,
    watchlist: DataFrame,
    as_of: datetime,
    max_age: timedelta = FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Find coins with no snapshot within ``max_age``, flagging those still on the watchlist."""
    tracked = watchlist.select("coin_id", F.lit(True).alias("listed")).distinct()
    return (
        market.groupBy("coin_id")
        .agg(F.max("snapshot_time").alias("last_seen"))
        .filter(F.col("last_seen") < timestamp_lit(as_of - max_age))
        .join(tracked, "coin_id", "left")
        .select(
            "coin_id",
            "last_seen",
            F.floor(hours_between(F.col("last_seen"), timestamp_lit(as_of)))
            .cast("bigint")
            .alias("silent_hours"),
            F.isnotnull("listed").alias("tracked"),
        )
    )


def load_status(
    market: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return the count and latest snapshot time of recently loaded rows, by processing time."""
    return market.filter(
        F.col("processed_time") >= timestamp_lit(as_of - lookback)
    ).agg(
        F.count("*").alias("rows_added"),
        F.max("snapshot_time").alias("latest_snapshot"),
    )


def daily_totals(market: DataFrame) -> DataFrame:
    """Compute daily control totals, used to verify that a table rewrite changed no rows."""
    return market.groupBy(snapshot_date()).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("coin_id").alias("coin_count"),
        F.sum("price").cast("decimal(38,8)").alias("price_total"),
        F.max("processed_time").alias("last_processed_time"),
    )


def price_jumps(
    market: DataFrame, threshold: float = PRICE_SPIKE_THRESHOLD
) -> DataFrame:
    """Find relative price changes above ``threshold`` between a source's consecutive quotes."""
    quotes = market.select("coin_id", "source", "snapshot_time", "price")
    with_previous = Series.of(
        quotes, ["coin_id", "source"], ["snapshot_time"]
    ).with_neighbours(
        quotes,
        lambda window: {
            "previous_time": F.lag("snapshot_time").over(window),
            "previous_price": F.lag("price").over(window),
        },
    )
    price = F.col("price")
    previous = F.col("previous_price")
    is_jump = (previous > 0) & (
        F.abs(price - previous) > previous * Decimal(str(threshold))
    )
    return with_previous.filter(is_jump).withColumn(
        "change_pct", percent_change(previous, price)
    )


def volume_spikes(
    market: DataFrame,
    factor: float = VOLUME_SPIKE_FACTOR,
    baseline_days: int = VOLUME_BASELINE_DAYS,
) -> DataFrame:
    """Find days when a coin's volume exceeds ``factor`` times its trailing calendar-day average."""
    baseline_window = (
        Window.partitionBy("coin_id")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(-baseline_days, -1)
    )
    volume = F.col("daily_volume")
    baseline = F.col("baseline_volume")
    return (
        group_by_coin_and_day(market.filter(F.isnotnull("volume")))
        .agg(unrounded_mean("volume").alias("daily_volume"))
        .withColumns(
            {
                "baseline_volume": F.avg(volume).over(baseline_window),
                "baseline_days": F.count(volume).over(baseline_window).cast("int"),
            }
        )
        .filter(
            (baseline > 0) & (volume > baseline * factor * _ROUNDING_TOLERANCE_FACTOR)
        )
        .withColumn("volume_ratio", volume / baseline)
    )


def label_history(market: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of coin symbols and names. Current rows have no ``valid_to``."""
    return label_runs(
        market, ["coin_id"], schemas.SNAPSHOT_ORDER, ["symbol", "name"]
    ).select(
        "coin_id",
        F.col("run_no").cast("int").alias("version_no"),
        "symbol",
        "name",
        F.col("first.snapshot_time").alias("valid_from"),
        F.col("following.snapshot_time").alias("valid_to"),
        F.col("length").alias("snapshots"),
    )


def _invalid_value_aggs() -> list[Column]:
    is_negative = any_of(F.col(name) < 0 for name in schemas.MARKET_AMOUNTS)
    return [
        F.count_if(F.isnull("price")).alias("null_prices"),
        F.count_if(is_negative).alias("negative_values"),
    ]


def _flag_duplicate_keys(raw_market: DataFrame) -> DataFrame:
    is_duplicate = (F.count("*") > 1).cast("bigint").alias("duplicate_rows")
    return raw_market.groupBy(*schemas.MARKET_KEY).agg(is_duplicate)


def _stale_flag(as_of: datetime, max_age: timedelta) -> Column:
    is_stale = F.max("snapshot_time") < timestamp_lit(as_of - max_age)
    return is_stale.cast("bigint").alias("missing_snapshots")


def _snapshot_date() -> Column:
    """Return the snapshot date, replacing null with ``date.max`` because it is used as a key."""
    return F.coalesce(F.to_date("snapshot_time"), F.lit(date.max)).alias("day")
