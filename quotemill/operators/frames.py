"""Helpers for combining and deduplicating DataFrames and building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return F.coalesce(
        reduce(lambda a, b: a | b, conditions, F.lit(False)), F.lit(False)
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown inlines a projected column's expression at every reference in a filter.
    Filters on a generator's output cannot be pushed down, so the value goes through ``explode``.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order_by``, with partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by``, with partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("picked")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"picked.{name}" for name in df.columns]
    )
