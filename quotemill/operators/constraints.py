"""Cast loosely typed rows to a table's schema and detect constraint violations.

Parquet enforces no constraints, so they are checked here before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quotemill import schemas
from quotemill.functions.numbers import round_to_type
from quotemill.functions.times import timestamp_lit, to_utc
from quotemill.operators.frames import any_of, with_column_evaluated_once
from quotemill.operators.validation import with_parsed_measures
from quotemill.schemas import TableSpec


@dataclass(frozen=True)
class CastBatch:
    """A batch with the expressions that cast it to a table's schema and check its constraints.

    Attributes:
        rows: The batch, with internal columns that the expressions below refer to.
        values: The batch's columns, with numbers parsed but not yet rounded.
        fitted: The table's columns, cast to their target types.
        faults: Violation conditions, keyed by constraint type and column name.
    """

    rows: DataFrame
    values: dict[str, Column]
    fitted: dict[str, Column]
    faults: dict[tuple[str, str], Column]

    def select(self, *extra_cols: str | Column) -> DataFrame:
        """Select the columns cast to the table's schema, followed by ``extra_cols``."""
        return self.rows.select(
            *[value.alias(name) for name, value in self.fitted.items()], *extra_cols
        )


def fit(batch: DataFrame, spec: TableSpec, as_of: datetime | None = None) -> CastBatch:
    """Cast a batch to a table's schema. Missing columns get their default or the write timestamp.

    A number that is too large for its column is reported only as an ``overflow``. ``not_null``
    and ``check`` apply to the rounded values, and a null passes a check.
    """
    source_types = {field.name: field.dataType for field in batch.schema}
    cols_to_parse = [
        name
        for name, target_type in spec.columns.items()
        if isinstance(target_type, NumericType)
        and source_types.get(name, target_type) != target_type
    ]
    df, parsed_cols = with_parsed_measures(batch, cols_to_parse)

    def cast_column(name: str) -> Column:
        target_type = spec.columns[name]
        if name not in source_types:
            use_write_time = name == spec.stamp and as_of is not None
            return (
                timestamp_lit(as_of)
                if use_write_time
                else F.lit(spec.defaults.get(name)).cast(target_type)
            )
        if name in cols_to_parse:
            return round_to_type(F.col(name), parsed_cols[name], target_type)
        return (
            to_utc(F.col(name), source_types[name])
            if target_type == schemas.TIMESTAMP
            else F.col(name).cast(target_type)
        )

    df = with_column_evaluated_once(
        df, "_fitted", F.struct(*[cast_column(n).alias(n) for n in spec.columns])
    )
    cast_cols = {name: F.col("_fitted")[name] for name in spec.columns}
    violations = {}
    for name, cast_value in cast_cols.items():
        parsed_value = parsed_cols[name] if name in cols_to_parse else cast_value
        if name in cols_to_parse:
            violations["overflow", name] = (
                parsed_value.isNotNull() & cast_value.isNull()
            )
        if name in spec.mandatory:
            violations["not_null", name] = parsed_value.isNull()
        if name in spec.checks:
            violations["check", name] = ~F.expr(f"_fitted.{name} {spec.checks[name]}")
    return CastBatch(df, parsed_cols, cast_cols, violations)


def count_violations(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Count violations by ``kind`` and ``column_name``; the result is empty for a valid batch.

    The ``unique`` kind counts keys that are duplicated within the batch.
    """
    cast_batch = fit(batch, spec)
    count_exprs = [
        _violation_struct(*constraint, F.count_if(violated))
        for constraint, violated in cast_batch.faults.items()
    ]
    counts_df = cast_batch.rows.agg(F.array(*count_exprs).alias("tallies"))
    if spec.unique:
        keys_df = fit(
            batch.select([n for n in batch.columns if n in spec.key]), spec
        ).select()
        key_counts_df = keys_df.dropna(subset=list(spec.key)).groupBy(*spec.key).count()
        duplicate_count = _violation_struct(
            "unique", "key", F.count_if(F.col("count") > 1)
        )
        counts_df = counts_df.unionByName(
            key_counts_df.agg(F.array(duplicate_count).alias("tallies"))
        )
    return counts_df.select(F.inline("tallies")).filter(F.col("violations") > 0)


def filter_valid_inserts(
    batch: DataFrame,
    spec: TableSpec,
    insert_key: Sequence[str],
    as_of: datetime | None = None,
) -> DataFrame:
    """Cast a batch to the table's schema and keep only inserts with no constraint violations.

    Rows that share an ``insert_key`` form one atomic insert: one invalid row rejects them all.
    """
    cast_batch = fit(batch, spec, as_of)
    insert_id = F.struct(*insert_key).alias("_insert")
    rejected_df = (
        cast_batch.rows.filter(any_of(cast_batch.faults.values()))
        .select(insert_id)
        .distinct()
    )
    return (
        cast_batch.select(insert_id)
        .join(rejected_df, "_insert", "anti")
        .drop("_insert")
    )


def _violation_struct(kind: str, column: str, count: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(column).alias("column_name"),
        count.alias("violations"),
    )
