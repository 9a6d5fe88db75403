"""Reports on hourly exchange candles. A series is one trading pair on one exchange."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.ratios import percent_change
from quotemill.functions.times import HOUR, hours_between
from quotemill.operators.series import Series
from quotemill.operators.smoothing import decaying_sums
from quotemill.sources.files import materialize

SERIES_KEY = ("symbol", "source")
EMA_SPANS = (7, 30)
RSI_SPAN = 14
# Smoothed price movements below this threshold risk losing precision to underflow.
_UNDERFLOW_THRESHOLD = 1e-100


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Find the gaps in each candle series that need to be refetched."""
    timestamps = candles.select(*SERIES_KEY, "timestamp")
    lagged = Series.of(timestamps, SERIES_KEY, ["timestamp"]).with_neighbours(
        timestamps, lambda window: {"last_before": F.lag("timestamp").over(window)}
    )
    previous_time = F.col("last_before")
    current_time = F.col("timestamp")
    return lagged.filter(current_time > previous_time + F.lit(HOUR)).select(
        *SERIES_KEY,
        previous_time,
        current_time.alias("first_after"),
        (F.ceil(hours_between(previous_time, current_time)) - 1)
        .cast("bigint")
        .alias("missing_candles"),
    )


def candle_rollups(candles: DataFrame) -> DataFrame:
    """Aggregate candles into daily, weekly and monthly OHLCV bars with VWAP.

    Candles are scanned once to build daily bars, which are then rolled up into the longer periods.
    Weeks start on Monday.
    """
    bar_aggs = [
        F.min("opened_at").alias("opened_at"),
        F.min_by("open", "opened_at").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "opened_at").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("candles").alias("candles"),
        F.sum("turnover").alias("turnover"),
    ]
    hourly = candles.withColumns(
        {
            "opened_at": F.col("timestamp"),
            "candles": F.lit(1),
            "turnover": F.col("close").cast("double") * F.col("volume").cast("double"),
        }
    )
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        hourly.groupBy(*SERIES_KEY, F.to_date("timestamp").alias("day"))
        .agg(*bar_aggs)
        .select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy(*SERIES_KEY, "grain", "period_start")
        .agg(*bar_aggs)
        .withColumn("vwap", F.try_divide("turnover", F.col("volume").cast("double")))
        .drop("opened_at", "turnover")
    )


def exchange_spread(candles: DataFrame) -> DataFrame:
    """Return the lowest and highest close for each pair and hour traded on multiple exchanges."""
    lowest = F.min(F.struct("close", "source"))
    highest = F.min(F.struct((-F.col("close")).alias("negated"), "source"))
    return (
        candles.filter((F.col("close") > 0) & (F.col("volume") > 0))
        .groupBy("symbol", "timestamp")
        .agg(
            F.count("*").cast("int").alias("exchanges"),
            lowest["close"].alias("min_close"),
            (-highest["negated"]).alias("max_close"),
            lowest["source"].alias("cheapest_source"),
            highest["source"].alias("dearest_source"),
        )
        .filter(F.col("exchanges") > 1)
        .withColumn(
            "spread_pct", percent_change(F.col("min_close"), F.col("max_close"))
        )
    )


def trend_indicators(
    candles: DataFrame, ema_spans: Sequence[int] = EMA_SPANS, rsi_span: int = RSI_SPAN
) -> DataFrame:
    """Compute exponential moving averages and Wilder's relative strength index for every candle.

    Each EMA is seeded with the first close. The RSI is seeded with the simple average gain and loss
    over the first ``rsi_span`` changes, and stays null until the close has moved at least once.
    """
    closes = candles.select(*SERIES_KEY, "timestamp", "close")
    series = Series.of(closes, SERIES_KEY, ["timestamp"])
    changes = series.with_neighbours(
        series.chunked(closes),
        lambda window: {
            "change": (F.col("close") - F.lag("close").over(window)).cast("double")
        },
    )
    has_changed = (F.col("change") != 0).eqNullSafe(True).cast("int")
    numbered = series.with_running_totals(
        changes, {"position": F.lit(1), "moves": has_changed}
    )
    position = F.col("position")
    close = F.col("close").cast("double")

    weights = {f"ema_{span}": 2 / (span + 1) for span in ema_spans}
    inputs = {
        n: F.when(position == 1, close).otherwise(close * w) for n, w in weights.items()
    }
    decays = {name: 1 - weight for name, weight in weights.items()}

    # Scale up the warm-up changes to offset their decay before the first RSI value.
    rsi_decay = 1 - 1 / rsi_span
    rsi_weight = rsi_decay ** F.least(position - (rsi_span + 1), F.lit(0)) / rsi_span
    for name, signed_change in (("gain", F.col("change")), ("loss", -F.col("change"))):
        inputs[name] = F.greatest(signed_change, F.lit(0.0)) * rsi_weight
        decays[name] = rsi_decay

    smoothed = decaying_sums(
        numbered.withColumns(inputs), SERIES_KEY, "position", decays
    )
    indicators = smoothed.select(
        *SERIES_KEY, "timestamp", *weights, position, "moves", "gain", "loss"
    )
    return _with_rsi(materialize(indicators, "indicators")).select(
        *SERIES_KEY,
        "timestamp",
        *weights,
        F.when(position > rsi_span, F.col("strength")).alias(f"rsi_{rsi_span}"),
    )


def _with_rsi(smoothed: DataFrame) -> DataFrame:
    """Add the RSI as ``strength``: smoothed gains as a percentage of total price movement.

    While the close is flat, gains and losses decay at the same rate until they underflow. Their
    ratio is constant, so it is captured before precision is lost and forward-filled from there.
    """
    movement = F.col("gain") + F.col("loss")
    raw_rsi = 100 * F.try_divide("gain", movement)
    flat_run_key = [*SERIES_KEY, "moves"]
    near_underflow = smoothed.filter(
        movement.between(_UNDERFLOW_THRESHOLD, 1e10 * _UNDERFLOW_THRESHOLD)
    )
    fallback_rsi = near_underflow.groupBy(*flat_run_key).agg(
        F.min_by(raw_rsi, "position").alias("carried")
    )
    rsi = F.when(movement >= _UNDERFLOW_THRESHOLD, raw_rsi).otherwise(F.col("carried"))
    joined = smoothed.join(fallback_rsi.hint("rebalance"), flat_run_key, "left")
    return joined.withColumn("strength", rsi)
