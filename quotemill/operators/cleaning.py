"""Standardize a batch: cast numbers, convert to UTC, add a processing time, drop incomplete rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quotemill import schemas
from quotemill.feeds import Feed
from quotemill.functions.numbers import round_to_type, parse_number
from quotemill.functions.times import timestamp_lit, to_utc


def clean(batch: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Parse a batch's measures and timestamps, and drop rows missing a required value.

    Unparseable values and missing columns become null. No other validation is applied: negative
    values, duplicate keys and columns outside the feed's schema are preserved.
    """
    missing_cols = [name for name in feed.columns if name not in batch.columns]
    aligned_df = batch.withColumns(
        {name: F.lit(None).cast("string") for name in missing_cols}
    )
    time_col = feed.processed.time_column
    conversions = {
        **{name: _parse_measure(name, feed) for name in feed.measures},
        time_col: to_utc(F.col(time_col), aligned_df.schema[time_col].dataType),
        feed.processed.stamp: timestamp_lit(as_of),
    }
    return aligned_df.withColumns(conversions).dropna(subset=list(feed.essential))


def _parse_measure(name: str, feed: Feed) -> Column:
    number = parse_number(F.col(name))
    if isinstance(feed.processed.columns[name], IntegralType):
        return round_to_type(F.col(name), number, schemas.INT)
    return number
