"""Table write operations. Each reads and rewrites only the affected partitions.

Writes return a ``Change``; the table is unchanged until it is committed.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.constraints import fit, count_violations
from quotemill.schemas import TableSpec
from quotemill.sources.store import (
    Change,
    Table,
    on_days,
    partition_for_day,
    distinct_partitions,
)

# Up to this many partitions, writing a file per task and partition is cheaper than another shuffle.
FEW_PERIODS = 31


class ConstraintError(ValueError):
    """Raised when a write is rejected because rows violate the table's constraints."""


def with_ids(table: Table, rows: DataFrame) -> DataFrame:
    """Add a deterministic ``id`` hashed from the key, so reloads produce the same IDs."""
    return rows.withColumn("id", F.xxhash64(*table.spec.key))


def filter_new_rows(
    table: Table, rows: DataFrame, periods: Collection[date] | None = None
) -> DataFrame:
    """Return rows whose key is not stored. ``periods`` are the partitions of ``rows``, if known."""
    join_keys = list(table.spec.key)
    if periods is None:
        periods = [] if table.is_blank else distinct_partitions(rows, table.spec)
    return rows.join(table.read(periods).select(*join_keys), join_keys, "anti")


def append_new(
    table: Table, rows: DataFrame, periods: Collection[date] | None = None
) -> Change:
    """Append rows whose key is not stored yet. The first write wins, so replays are idempotent."""
    return table.stage(filter_new_rows(table, rows, periods))


def append_checked(
    table: Table,
    batch: DataFrame,
    as_of: datetime,
    violations_df: DataFrame | None = None,
) -> Change:
    """Append a loosely typed batch in full, or raise ``ConstraintError`` and write nothing.

    ``violations_df`` is the batch's ``count_violations`` result, if already computed.
    """
    spec = table.spec
    violations = (
        count_violations(batch, spec) if violations_df is None else violations_df
    ).collect()
    if violations:
        details = ", ".join(
            f"{kind} {column} ({count})" for kind, column, count in violations
        )
        raise ConstraintError(f"{spec.name} refuses the write: {details}")

    rows = fit(batch, spec, as_of).select()
    if spec.unique:
        conflicts = table.read(distinct_partitions(rows, spec)).join(
            rows, list(spec.key), "semi"
        )
        if not conflicts.isEmpty():
            raise ConstraintError(
                f"{spec.name} refuses the write: a key is already stored"
            )
    return table.stage(rows)


def upsert(
    table: Table,
    rows: DataFrame,
    periods: Collection[date] | None = None,
    rebalance: bool = True,
) -> Change:
    """Insert new keys and update existing ones, preserving ``labels`` columns and unmatched rows.

    Updates overwrite every measure, even with null. ``periods`` must include every existing
    partition that ``rows`` fall into; passing them avoids computing ``rows`` twice.
    """
    if periods is None:
        periods = [] if table.is_blank else distinct_partitions(rows, table.spec)
    merged_df = _merge_rows(table.spec, table.read(periods), rows) if periods else rows
    return table.stage(merged_df, periods, rebalance)


def upsert_days(table: Table, rows: DataFrame, days: Collection[date]) -> Change:
    """Upsert rows that all fall on ``days``. Other days in their partitions bypass the join."""
    spec = table.spec
    periods = {partition_for_day(spec, day) for day in days}
    existing_df = table.read(periods)
    is_affected = on_days(spec, days)
    merged_df = _merge_rows(spec, existing_df.filter(is_affected), rows).unionByName(
        existing_df.filter(~is_affected)
    )
    return table.stage(merged_df, periods, rebalance=len(periods) > FEW_PERIODS)


def replace_day(table: Table, rows: DataFrame, day: date) -> Change:
    """Overwrite the table's data for ``day`` with ``rows``, even if ``rows`` is empty."""
    periods = [partition_for_day(table.spec, day)]
    other_days = table.read(periods).filter(F.to_date(table.spec.time_column) != day)
    return table.stage(
        other_days.unionByName(rows.select(*table.spec.columns)), replacing=periods
    )


def _merge_rows(spec: TableSpec, existing_df: DataFrame, rows: DataFrame) -> DataFrame:
    value_columns = [name for name in spec.columns if name not in spec.key]
    old_df = existing_df.select(*spec.key, F.struct(*value_columns).alias("old"))
    new_df = rows.select(*spec.key, F.struct(*value_columns).alias("new"))

    def merge_column(name: str) -> Column:
        preferred, fallback = ("old", "new") if name in spec.labels else ("new", "old")
        return F.when(F.isnotnull(preferred), F.col(preferred)[name]).otherwise(
            F.col(fallback)[name]
        )

    joined_df = old_df.join(new_df, list(spec.key), "full")
    return joined_df.withColumns(
        {name: merge_column(name) for name in value_columns}
    ).select(*spec.columns)
