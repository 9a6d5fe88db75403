"""Column expressions and join helpers shared by the corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Either may be null or
duplicated, so results are keyed by a digest of the text rather than by ID. Other columns may have
any name, but are overwritten if the name matches an operator's output column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def text_key() -> Column:
    """Return the SHA-256 digest that identifies a text."""
    return F.unhex(F.sha2(text_bytes(), 256))


def id_nulls_last() -> Column:
    """Return ``doc_id`` as a sort key for choosing the first document, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts into ``key``, ``body`` (bytes), ``copies``, ``first_id`` and ``text_id``.

    ``text_id`` is compact and unique but non-deterministic, so materialize the result before reuse.
    """
    return (
        docs.select(
            text_key().alias("key"),
            text_bytes().alias("body"),
            id_nulls_last().alias("id"),
        )
        .groupBy("key")
        .agg(
            F.first("body").alias("body"),
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to source rows that may have skewed keys.

    Adaptive query execution splits a skewed join only if neither side is already partitioned by
    the join key.
    """
    return aggregated.hint("rebalance")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a DataFrame that grows with the corpus.

    Spark estimates table size from file size. Positions and ranks compress so well that a table
    that looks small enough to broadcast can exhaust driver memory.
    """
    return df.hint("merge")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_name = unique_column_name(df, "new_fields")
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: F.col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


def join_results(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results`` on its ``key`` column and add the fields of ``build_struct(result)``.

    ``result`` is the matching row as a struct, or null if there is no match.
    """
    temp_name = unique_column_name(df, "finding")
    result = F.col(temp_name)
    result_structs = results.select(F.struct("*").alias(temp_name))
    joined = df.join(result_structs, join_key.eqNullSafe(result["key"]), "left")
    return with_struct_fields(joined, build_struct(result)).drop(temp_name)
