"""Exponential smoothing with window sums, so no task has to iterate over an entire series."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Base-10 exponents: maximum weight growth within a block, and where a double underflows to zero.
_BLOCK_GROWTH = 200
_UNDERFLOW_EXPONENT = 324


def decaying_sums(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    decays: Mapping[str, float],
) -> DataFrame:
    """Replace each column in ``decays`` with the recurrence ``s = decay * previous s + value``.

    ``position_column`` must number each key's rows consecutively from 1, and every decay must be
    strictly between 0 and 1.

    Within a block of rows, ``s`` is computed by scaling values up according to their step, taking
    a running sum and scaling back down. Each full block propagates its final ``s`` to later blocks
    as an extra leading row, until its contribution underflows in double precision.
    """
    block_size = max(1, int(_BLOCK_GROWTH / -math.log10(min(decays.values()))))
    horizon = 1 + math.ceil(
        _UNDERFLOW_EXPONENT / (-math.log10(max(decays.values())) * block_size)
    )
    step, lead = F.col("_step"), F.col("_ahead")

    index = F.col(position_column) - 1
    blocks_df = df.withColumns(
        {"_block": F.floor(index / block_size), "_step": index % block_size}
    )
    carryover_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(
            F.count("*").alias("_rows"),
            *[
                F.sum(F.col(n) * d ** (block_size - 1 - step)).alias(n)
                for n, d in decays.items()
            ],
        )
        .filter(F.col("_rows") == block_size)
        .withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            *keys,
            (F.col("_block") + lead).alias("_block"),
            (-lead).alias("_step"),
            *[
                (F.col(n) * d ** ((lead - 1) * block_size + 1)).alias(n)
                for n, d in decays.items()
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks_df.withColumns({n: F.col(n) * d**-step for n, d in decays.items()})
        .unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {n: F.sum(n).over(running_window) * d**step for n, d in decays.items()}
        )
        .filter(step >= 0)
        .drop("_block", "_step")
    )
