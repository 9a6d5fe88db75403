"""Predict the probability that a coin's next daily close is higher, with one model for all coins.

The model is a fixed-structure decision tree with hierarchical smoothing: each node's positive rate
is shrunk towards its parent's, so splits with little data have little effect. Training only
aggregates counts per leaf, so it is single-pass and deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.snapshots import (
    daily_coin_window,
    daily_closes,
    lead_calendar_days,
    positive_close,
)
from quotemill.functions.ratios import percent_change
from quotemill.sources.files import materialize

# Bucket boundaries for the absolute daily price change, in percent.
MOVE_BUCKET_BOUNDS = (0.5, 1.5, 3.0, 6.0, 12.0, 60.0)
# Weight of the parent's probability in a child's estimate, as a pseudo-count of examples.
SMOOTHING = 100

# The tree splits on the day's direction, then its magnitude, then the previous day's direction.
_BRANCHING_FACTORS = (3, len(MOVE_BUCKET_BOUNDS) + 1, 4)


@dataclass(frozen=True)
class DirectionModel:
    """A fitted tree, stored as the probability of a price rise for each leaf."""

    chances: list[float]

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace each example's ``leaf`` with its predicted probability, ``p_rise``."""
        return examples.withColumn("p_rise", F.get(F.lit(self.chances), "leaf")).drop(
            "leaf"
        )


def build_direction_examples(market: DataFrame) -> DataFrame:
    """Build one example per coin and day between two other priced days, labelled with ``rose``.

    ``rose`` is true if the next close is higher. ``leaf`` encodes the features, without look-ahead.
    """
    close = positive_close()
    pct_change = F.col("move")
    changes_df = daily_closes(market).withColumns(
        {
            "move": percent_change(lead_calendar_days(close, -1), close),
            "rose": lead_calendar_days(close, 1) > close,
        }
    )
    bucket = sum(
        (F.abs(pct_change) > bound).cast("int") for bound in MOVE_BUCKET_BOUNDS
    )
    prev_direction = F.coalesce(
        _encode_direction(F.lag(pct_change).over(daily_coin_window())), F.lit(3)
    )
    leaf = (
        _encode_direction(pct_change) * _BRANCHING_FACTORS[1] + bucket
    ) * _BRANCHING_FACTORS[2] + prev_direction
    return changes_df.select(
        "coin_id", "snapshot_date", "rose", leaf.alias("leaf")
    ).dropna()


def train(examples: DataFrame) -> DirectionModel:
    """Fit the model to labelled examples."""
    leaf_counts = (
        examples.groupBy("leaf").agg(F.count_if("rose"), F.count("*")).collect()
    )
    return DirectionModel(
        _smooth_leaf_probabilities(
            {leaf: (rises, total) for leaf, rises, total in leaf_counts}
        )
    )


def backtest(market: DataFrame, test_from: date) -> DataFrame:
    """Train on the days before ``test_from`` and predict every example from that day on."""
    examples = materialize(build_direction_examples(market), "direction-examples")
    is_training = F.col("snapshot_date") < test_from
    return train(examples.filter(is_training)).predict(examples.filter(~is_training))


def _encode_direction(pct_change: Column) -> Column:
    """Encode a price change as 0 (down), 1 (unchanged) or 2 (up)."""
    return F.signum(pct_change).cast("int") + 1


def _smooth_leaf_probabilities(
    leaf_counts: Mapping[int, tuple[int, int]],
) -> list[float]:
    """Compute smoothed probabilities top-down, with minimal smoothing on the first split."""
    probabilities = [0.5]
    for depth, num_branches in enumerate(_BRANCHING_FACTORS):
        prior_weight = SMOOTHING if depth else 1
        rises = [
            prior_weight * prior for prior in probabilities for _ in range(num_branches)
        ]
        totals = [prior_weight] * len(rises)
        for leaf, (leaf_rises, leaf_total) in sorted(leaf_counts.items()):
            node = leaf // math.prod(_BRANCHING_FACTORS[depth + 1 :])
            rises[node] += leaf_rises
            totals[node] += leaf_total
        probabilities = [
            node_rises / node_total for node_rises, node_total in zip(rises, totals)
        ]
    return probabilities
