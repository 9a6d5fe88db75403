"""An as-of join, which Spark lacks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import HOUR, hour_start

_ASOF_TOLERANCE = HOUR - timedelta(microseconds=1)


def asof_join_within_hour(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    left_time_col: str,
    right_time_col: str,
) -> DataFrame:
    """Join each left row to its key's latest right row at or before it and less than an hour older.

    Unmatched left rows get nulls. The right side should have few rows per key and hour, as hourly
    candles do. These candidates are collected into one array for an equi-join, so adaptive query
    execution can split skewed partitions however many left rows share an hour.
    """
    right_ts = F.col(right_time_col)
    left_ts = F.col(left_time_col)
    hour_buckets = F.array_distinct(
        F.array(hour_start(right_ts), hour_start(right_ts + F.lit(_ASOF_TOLERANCE)))
    )
    right_cols = [name for name in right.columns if name != join_key]
    candidate_struct = F.struct(
        right_ts.alias("since"), F.struct(*right_cols).alias("row")
    )
    candidates_df = (
        right.withColumn("_hour", F.explode(hour_buckets))
        .groupBy(join_key, "_hour")
        .agg(F.collect_list(candidate_struct).alias("_offers"))
        # Leaving this side partitioned by the join key would prevent skew join optimization.
        .hint("rebalance")
    )

    def is_within_tolerance(candidate: Column) -> Column:
        return left_ts.between(
            candidate["since"], candidate["since"] + F.lit(_ASOF_TOLERANCE)
        )

    return (
        left.withColumn("_hour", hour_start(left_ts))
        .join(candidates_df, [join_key, "_hour"], "left")
        .withColumn(
            "_match", F.array_max(F.filter("_offers", is_within_tolerance))["row"]
        )
        .select(*left.columns, "_match.*")
    )
