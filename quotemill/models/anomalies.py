"""Detect anomalies by scoring each snapshot against its coin's baseline.

Baselines are estimated per coin from quantiles, which are robust to outliers. Faulty quotes and
real spikes both deviate sharply from preceding prices. They can be distinguished because after a
real move the price stays near its new level and the market cap moves with it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.series import Series
from quotemill.schemas import MARKET_KEY, SNAPSHOT_ORDER
from quotemill.sources.files import materialize

# Outlier thresholds, expressed as robust z-scores.
PRICE_SCORE_LIMIT = 6.0
VOLUME_SCORE_LIMIT = 3.5
# Smaller moves are not worth an alert, even for a coin with very low volatility.
MIN_PRICE_MOVE = math.log(1.1)

# Lower bounds on each coin's scale estimate, in log units, so constant series have finite scores.
_MIN_PRICE_SPREAD = 0.002
_MIN_VOLUME_SPREAD = 0.1
# The upper quartile of the standard normal distribution.
_NORMAL_QUARTILE = 0.6745
_NEIGHBOURS = 3
_QUANTILE_ACCURACY = 1000


def score_snapshots(market: DataFrame) -> DataFrame:
    """Return each snapshot with a ``price_score``, a ``volume_score`` and a ``verdict``.

    The verdict is ``faulty_quote``, ``price_spike``, ``volume_spike`` or ``normal``.
    """
    deviations = materialize(_compute_deviations(market), "anomaly-evidence")
    baselines = materialize(_compute_baselines(deviations), "anomaly-profiles")
    scored = deviations.join(baselines, "coin_id").withColumns(
        {
            "price_score": F.abs("hourly_move") / F.col("price_spread"),
            "volume_score": F.col("volume_move") / F.col("volume_spread"),
        }
    )
    price_move = F.col("move")
    is_outlier = (F.col("price_score") > PRICE_SCORE_LIMIT) & (
        F.abs(price_move) > MIN_PRICE_MOVE
    )

    def explains_most_of_move(deviation: Column) -> Column:
        return F.zeroifnull(F.try_divide(deviation, price_move)) > 0.75

    is_reverted = explains_most_of_move(F.col("above_next"))
    has_cap_mismatch = explains_most_of_move(
        F.col("above_cap") - F.col("usual_above_cap")
    )
    is_new_move = ~explains_most_of_move(F.col("made_earlier"))
    verdict = (
        F.when(
            (F.col("price") == 0) | (is_outlier & (is_reverted | has_cap_mismatch)),
            "faulty_quote",
        )
        .when(is_outlier & is_new_move, "price_spike")
        .when(F.col("volume_score") > VOLUME_SCORE_LIMIT, "volume_spike")
        .otherwise("normal")
    )
    return scored.select(
        *MARKET_KEY,
        "price",
        "volume",
        "price_score",
        "volume_score",
        verdict.alias("verdict"),
    )


def _compute_deviations(market: DataFrame) -> DataFrame:
    """Compute log price and log volume deviations from neighbouring snapshots.

    Each price is also compared with the price implied by its market cap.
    """
    log_price = F.col("level")
    quotes = market.select(
        *MARKET_KEY,
        "price",
        "volume",
        F.log("price").alias("level"),
        (F.log("price") + F.log("circulating_supply") - F.log("market_cap")).alias(
            "above_cap"
        ),
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def neighbour_median(value: Column, *directions: int) -> Column:
            """Return the median of the three nearest values, preferring the first direction."""
            offsets = [
                direction * step
                for direction in directions
                for step in range(1, _NEIGHBOURS + 1)
            ]
            non_null = F.array_compact(
                F.array(*[F.lead(value, offset).over(window) for offset in offsets])
            )
            nearest = F.slice(
                F.concat(non_null, F.array_repeat(value, _NEIGHBOURS)), 1, _NEIGHBOURS
            )
            return F.sort_array(nearest)[_NEIGHBOURS // 2]

        # A coin's first snapshots have no history, so compare them with the following snapshots.
        return {
            "recent_level": neighbour_median(log_price, -1, 1),
            "recent_volume": neighbour_median(F.log("volume"), -1, 1),
            "last_level": F.lag(log_price).over(window),
            "above_next": log_price - neighbour_median(log_price, 1),
            "compared_with": F.coalesce(
                *[F.lead("snapshot_time", offset).over(window) for offset in (-2, 2)]
            ),
        }

    series = Series.of(quotes, ["coin_id"], SNAPSHOT_ORDER, reach=_NEIGHBOURS)
    windowed_quotes = series.with_neighbours(quotes, build_window_columns)
    # Volatility scales with the square root of time, so scale down moves that follow a long gap.
    elapsed_hours = (
        F.abs((F.col("snapshot_time") - F.col("compared_with")).cast("bigint")) / 3600
    )
    price_move = log_price - F.col("recent_level")
    return windowed_quotes.select(
        *MARKET_KEY,
        "price",
        "volume",
        "above_cap",
        "above_next",
        price_move.alias("move"),
        (price_move / F.sqrt(F.greatest(elapsed_hours, F.lit(1)))).alias("hourly_move"),
        (F.col("last_level") - F.col("recent_level")).alias("made_earlier"),
        (F.log("volume") - F.col("recent_volume")).alias("volume_move"),
    )


def _compute_baselines(deviations: DataFrame) -> DataFrame:
    """Compute each coin's robust price and volume scales and its median market cap deviation."""

    def approx_median(value: Column) -> Column:
        return F.approx_percentile(value, 0.5, _QUANTILE_ACCURACY)

    price_spread = approx_median(F.abs("hourly_move")) / _NORMAL_QUARTILE
    volume_spread = approx_median(F.abs("volume_move")) / _NORMAL_QUARTILE
    return deviations.groupBy("coin_id").agg(
        F.greatest(price_spread, F.lit(_MIN_PRICE_SPREAD)).alias("price_spread"),
        F.greatest(volume_spread, F.lit(_MIN_VOLUME_SPREAD)).alias("volume_spread"),
        approx_median(F.col("above_cap")).alias("usual_above_cap"),
    )
