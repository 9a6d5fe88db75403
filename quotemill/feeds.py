"""Definitions of the three input feeds: batch schemas, validation rules and target tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from quotemill import schemas
from quotemill.schemas import TableSpec

# Column expressions by name, with measure columns parsed as numbers.
ColumnMap = Mapping[str, Column]

# A price change greater than this fraction of the price counts as a spike.
PRICE_SPIKE_THRESHOLD = 0.5

# Uses the largest scale that still fits any storable price.
_UNROUNDED_PRICE_TYPE = DecimalType(38, 22)


@dataclass(frozen=True)
class ValidationRule:
    """A row-level validation rule. A condition that evaluates to null is not a violation."""

    name: str
    label: str
    is_broken: Callable[[ColumnMap], Column]


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for one input feed.

    Attributes:
        name: Feed name used in reports and logs.
        incoming: Staging table for flattened batches.
        raw: Table storing every valid row from the first delivery of each key.
        processed: Deduplicated table with one row per key.
        required: Columns that must be present, or the whole batch is rejected.
        rules: Row-level validation rules, in reporting order.
        essential: Columns that must be non-null, or the row is dropped during cleaning.
        entity: Column identifying the measured entity, if any.
        reading: Primary measure column.
        spike_measure: Percent change column monitored for spikes, if any.
        needs_valid_rows: Whether a batch fails when all of its rows are rejected.
    """

    name: str
    incoming: TableSpec
    raw: TableSpec
    processed: TableSpec
    required: tuple[str, ...]
    rules: tuple[ValidationRule, ...]
    essential: tuple[str, ...]
    entity: str | None
    reading: str
    spike_measure: str | None = None
    needs_valid_rows: bool = False

    @property
    def columns(self) -> list[str]:
        """Names of the columns supplied by the feed."""
        return [
            name
            for name in self.processed.columns
            if name not in ("id", self.processed.stamp)
        ]

    @property
    def measures(self) -> list[str]:
        """Names of the feed's numeric columns."""
        column_types = self.processed.columns
        return [
            name for name in self.columns if isinstance(column_types[name], NumericType)
        ]


def _not_null_rule(column: str) -> ValidationRule:
    return ValidationRule(
        f"null_{column}", f"Null values in '{column}'", lambda row: row[column].isNull()
    )


def _non_negative_rule(column: str) -> ValidationRule:
    return ValidationRule(
        f"negative_{column}",
        f"Negative values in '{column}'",
        lambda row: row[column] < 0,
    )


def _required_non_negative_rule(column: str) -> ValidationRule:
    return ValidationRule(
        f"invalid_{column}",
        f"Invalid values in '{column}'",
        lambda row: row[column].isNull() | (row[column] < 0),
    )


def _is_invalid_candle(row: ColumnMap) -> Column:
    """Return whether a candle violates ``low <= close <= high``. The open is not checked.

    Prices that are equal as doubles are compared as decimals cast from the source values.
    """

    def exceeds(left: str, right: str) -> Column:
        decimal_gt = F.col(left).try_cast(_UNROUNDED_PRICE_TYPE) > F.col(
            right
        ).try_cast(_UNROUNDED_PRICE_TYPE)
        return F.when(row[left] == row[right], decimal_gt).otherwise(
            row[left] > row[right]
        )

    return exceeds("low", "close") | exceeds("close", "high") | exceeds("low", "high")


def _is_index_out_of_range(row: ColumnMap) -> Column:
    return ~row["index_value"].between(0, 100).eqNullSafe(True)


MARKET = Feed(
    "market",
    incoming=schemas.MARKET_BATCH,
    raw=schemas.RAW_MARKET,
    processed=schemas.PROCESSED_MARKET,
    required=("coin_id", "symbol", *schemas.MARKET_AMOUNTS, "snapshot_time", "source"),
    rules=(
        *map(_not_null_rule, ("coin_id", "symbol", *schemas.MARKET_AMOUNTS)),
        *map(_non_negative_rule, schemas.MARKET_AMOUNTS),
    ),
    essential=("coin_id", "price", "market_cap"),
    entity="coin_id",
    reading="price",
    spike_measure="price_change_24h",
    needs_valid_rows=True,
)
CANDLES = Feed(
    "candles",
    incoming=schemas.CANDLE_BATCH,
    raw=schemas.RAW_CANDLES,
    processed=schemas.PROCESSED_CANDLES,
    required=tuple(schemas.CANDLE_COLUMNS),
    rules=(
        *map(_required_non_negative_rule, schemas.CANDLE_MEASURES),
        ValidationRule(
            "ohlc_integrity", "OHLC integrity violations", _is_invalid_candle
        ),
    ),
    essential=("symbol", "close", "volume"),
    entity="symbol",
    reading="close",
)
SENTIMENT = Feed(
    "sentiment",
    incoming=schemas.SENTIMENT_BATCH,
    raw=schemas.RAW_SENTIMENT,
    processed=schemas.PROCESSED_SENTIMENT,
    required=tuple(schemas.SENTIMENT_COLUMNS),
    rules=(
        ValidationRule(
            "invalid_index_value",
            "Invalid index_value (must be 0-100)",
            _is_index_out_of_range,
        ),
    ),
    essential=("index_value", "timestamp"),
    entity=None,
    reading="index_value",
)
FEEDS = (MARKET, CANDLES, SENTIMENT)
