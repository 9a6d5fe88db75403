"""Gaps-and-islands operators: find runs of equal labels and merge nearby intervals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.times import EPOCH, timestamp_lit
from quotemill.operators.series import Series


def label_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``labels`` (null-safe).

    Besides keys and labels, the result has ``run_no`` (1-based within the key), ``length``, and
    three structs of the ``order_by`` columns: for the run's ``first`` and ``last`` rows, and for
    the row ``following`` it, which is null at the end of the series.
    """
    df = df.select(*keys, *order_by, *labels)
    series = Series.of(df, keys, order_by)
    label = F.struct(*labels)
    sort_key = F.struct(*order_by)
    flagged_df = series.with_neighbours(
        series.chunked(df),
        lambda window: {
            "opens": ~label.eqNullSafe(F.lag(label).over(window)),
            "closes": ~label.eqNullSafe(F.lead(label).over(window)),
            "following": F.lead(sort_key).over(window),
        },
    )
    numbered_df = series.with_running_totals(
        flagged_df, {"run_no": F.col("opens").cast("int"), "row_no": F.lit(1)}
    )
    return (
        numbered_df.filter(F.col("opens") | F.col("closes"))
        .groupBy(*keys, "run_no", *labels)
        .agg(
            (F.max("row_no") - F.min("row_no") + 1).alias("length"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.max(F.when(F.col("closes"), F.col("following"))).alias("following"),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart.

    ``aggregations`` maps extra columns to aggregate functions, such as ``{"events": F.sum}``. The
    result can be merged again with more intervals, in any order. Intervals are pre-aggregated
    into start-time buckets of ``gap / 2``, so the window processes only a few rows per key and
    day, even for hot keys.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {
            start_col: F.min,
            end_col: F.max,
            **(aggregations or {}),
        }.items()
    ]
    time_bucket = F.floor(
        (F.col(start_col) - timestamp_lit(EPOCH)).cast("bigint")
        / (gap / 2).total_seconds()
    )
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, time_bucket.alias("slot"))
        .agg(*agg_exprs)
        .withColumn("detached", F.col(start_col) > prev_max_end + F.lit(gap))
        .withColumn("stretch", F.count_if("detached").over(window))
        .groupBy(*keys, "stretch")
        .agg(*agg_exprs)
        .drop("stretch")
    )
