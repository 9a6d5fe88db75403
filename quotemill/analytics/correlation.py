"""Correlate coin returns with those of the leaders, the largest coins by market cap.

Each coin's returns are collected into one row. Only the leaders' rows are broadcast, and each task
correlates its coins with all leaders using matrix multiplication. Coin pairs are only materialized
as rows if they are part of the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.snapshots import daily_returns, latest_snapshots
from quotemill.session import register_module_by_value
from quotemill.sources.files import materialize

register_module_by_value(__name__)

NUM_LEADERS = 100
MIN_COMMON_DAYS = 30
MIN_LINK_CORRELATION = 0.6

_COINS_PER_BATCH = 1024
# A variance below this fraction of the mean square may be mostly rounding error.
_VARIANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _LeaderReturns:
    """Leader returns matrix: one row per leader in id order, one column per day, NaN if missing."""

    ids: np.ndarray
    days: np.ndarray
    returns: np.ndarray


# Builds result rows from coin ids, leader ids, and the coin-by-leader matrices of common day counts
# and correlations.
_ReportFn = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]


def leader_correlations(
    market: DataFrame, leaders: int = NUM_LEADERS, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Compute the Pearson correlation of daily log returns for each pair of leaders.

    Pairs with fewer than ``min_days`` days in common are excluded.
    """
    leader_ids = _get_leader_ids(latest_snapshots(market, "market_cap"), leaders)
    vectors = materialize(
        _build_return_vectors(market.where(F.col("coin_id").isin(leader_ids))),
        "returns",
    )

    def extract_upper_triangle(
        coin_ids, other_ids, common_days, correlations
    ) -> pd.DataFrame:
        row, column = np.nonzero(
            (coin_ids[:, None] < other_ids) & (common_days >= min_days)
        )
        return pd.DataFrame(
            {
                "coin_a": coin_ids[row],
                "coin_b": other_ids[column],
                "common_days": common_days[row, column].astype("int64"),
                "correlation": correlations[row, column],
            }
        )

    schema = "coin_a string, coin_b string, common_days bigint, correlation double"
    return _correlate_with_leaders(vectors, leader_ids, extract_upper_triangle, schema)


def comovement_groups(
    market: DataFrame,
    leaders: int = NUM_LEADERS,
    min_days: int = MIN_COMMON_DAYS,
    min_correlation: float = MIN_LINK_CORRELATION,
) -> DataFrame:
    """Link each coin to its most correlated eligible leader and group by connected component.

    Every link points to a leader, so components can be resolved on the leader subgraph alone,
    regardless of path length. Every other coin inherits its leader's component.
    """
    vectors = materialize(_build_return_vectors(market), "returns")
    leader_ids = _get_leader_ids(vectors, leaders)

    def find_most_correlated_leader(
        coin_ids, other_ids, common_days, correlations
    ) -> pd.DataFrame:
        rounded_corr = np.round(correlations, 6)
        eligible = (
            (rounded_corr >= min_correlation)
            & (common_days >= min_days)
            & (coin_ids[:, None] != other_ids)
        )
        # Append a sentinel column that argmax selects when no leader is eligible.
        scores = np.column_stack(
            [np.where(eligible, rounded_corr, -3.0), np.full(len(coin_ids), -2.0)]
        )
        linked_to = np.append(other_ids, None)[scores.argmax(axis=1)]
        return pd.DataFrame({"coin_id": coin_ids, "linked_to": linked_to})

    links = _correlate_with_leaders(
        vectors,
        leader_ids,
        find_most_correlated_leader,
        "coin_id string, linked_to string",
    )
    links = materialize(links, "links")

    components = _find_connected_components(
        dict(links.where(F.col("coin_id").isin(leader_ids)).collect())
    )
    component_map = F.create_map(
        *[F.lit(coin) for pair in components.items() for coin in pair]
    )
    members = links.withColumn(
        "circle",
        component_map.cast("map<string, string>")[F.coalesce("linked_to", "coin_id")],
    )
    # Small enough to broadcast: at most one row per leader.
    groups = (
        members.where(F.isnotnull("circle"))
        .groupBy("circle")
        .agg(F.min("coin_id").alias("smallest"), F.count("*").alias("size"))
    )
    return members.join(F.broadcast(groups), "circle", "left").select(
        "coin_id",
        "linked_to",
        F.coalesce("smallest", "coin_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _get_leader_ids(coins: DataFrame, count: int) -> list[str]:
    market_caps = coins.select("coin_id", "market_cap").dropna()
    largest = market_caps.orderBy(F.desc("market_cap"), "coin_id").limit(count)
    return [row.coin_id for row in largest.collect()]


def _build_return_vectors(market: DataFrame) -> DataFrame:
    """Return each coin's latest ``market_cap`` and ``returns`` array, at most one entry per day."""
    entry = F.struct(F.unix_date("snapshot_date").alias("day"), "log_return")
    entries = F.collect_list(F.when(F.isnotnull("log_return"), entry))
    return (
        daily_returns(market, "market_cap")
        .groupBy("coin_id")
        .agg(
            F.max_by("market_cap", "snapshot_date").alias("market_cap"),
            entries["day"].alias("days"),
            entries["log_return"].alias("returns"),
        )
    )


def _correlate_with_leaders(
    vectors: DataFrame, leader_ids: Sequence[str], report_fn: _ReportFn, schema: str
) -> DataFrame:
    """Correlate every coin with every leader and build the output rows with ``report_fn``."""
    rows = sorted(vectors.where(F.col("coin_id").isin(leader_ids)).collect())
    days = np.array(sorted({day for row in rows for day in row.days}), dtype="int64")
    returns = _align_to_calendar(
        [row.days for row in rows], [row.returns for row in rows], days
    )
    ids = np.array([row.coin_id for row in rows], dtype=object)
    leaders_broadcast = vectors.sparkSession.sparkContext.broadcast(
        (ids, days, returns)
    )

    def correlate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaders = _LeaderReturns(*leaders_broadcast.value)
        for batch in batches:
            for start in range(0, len(batch), _COINS_PER_BATCH):
                coins = batch.iloc[start : start + _COINS_PER_BATCH]
                coin_returns = _align_to_calendar(
                    list(coins["days"]), list(coins["returns"]), leaders.days
                )
                common_days, correlations = _pearson(coin_returns, leaders.returns)
                yield report_fn(
                    coins["coin_id"].to_numpy(), leaders.ids, common_days, correlations
                )

    return vectors.mapInPandas(correlate_batches, schema)


def _align_to_calendar(
    days: Sequence, returns: Sequence, calendar: np.ndarray
) -> np.ndarray:
    """Align each coin's returns to the sorted ``calendar``, dropping days that are not in it."""
    matrix = np.full((len(days), len(calendar)), np.nan)
    if matrix.size:
        coin_indices = np.repeat(
            np.arange(len(days)), [len(coin_days) for coin_days in days]
        )
        flat_days = np.concatenate(days)
        flat_returns = np.concatenate(returns)
        in_calendar = np.isin(flat_days, calendar)
        matrix[
            coin_indices[in_calendar], np.searchsorted(calendar, flat_days[in_calendar])
        ] = flat_returns[in_calendar]
    return matrix


def _pearson(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and Pearson correlation for each pair of left and right rows.

    The correlation is NaN if either row is constant over the common days.
    """
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    common_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = (x * x) @ has_y
    sum_sq_y = has_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlations = (x @ y - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    is_unstable = (sq_dev_x < _VARIANCE_TOLERANCE * sum_sq_x) | (
        sq_dev_y < _VARIANCE_TOLERANCE * sum_sq_y
    )
    correlations[is_unstable] = np.nan
    for row, column in zip(*np.nonzero(is_unstable & (common_days > 1))):
        overlap_mask = np.isfinite(left[row] + right[column])
        a = left[row, overlap_mask]
        b = right[column, overlap_mask]
        if np.ptp(a) and np.ptp(b):
            correlations[row, column] = np.corrcoef(a, b)[0, 1]
    return common_days, np.clip(correlations, -1, 1)


def _find_connected_components(links: Mapping[str, str | None]) -> dict[str, str]:
    """Map each leader to the representative of its connected component."""
    components = {leader: leader for leader in links}
    for leader, target in links.items():
        if target is not None:
            source_root, target_root = components[leader], components[target]
            components = {
                coin: target_root if root == source_root else root
                for coin, root in components.items()
            }
    return components
