"""Columns, keys, constraints and partitioning for every table the library reads or writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
SHORT = ShortType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(24, 8)
DOLLARS = DecimalType(30, 2)
TOTAL_DOLLARS = DecimalType(36, 2)
QUANTITY = DecimalType(30, 4)
PERCENT = DecimalType(10, 4)
WIDE_PERCENT = DecimalType(38, 2)
SHARE = DecimalType(6, 2)
MEAN_INDEX = DecimalType(5, 2)
SECONDS = DecimalType(10, 4)
TOTAL_SECONDS = DecimalType(20, 4)
MEAN_SECONDS = DecimalType(10, 2)

NON_NEGATIVE = ">= 0"
IN_INDEX_RANGE = "BETWEEN 0 AND 100"

# The ``source`` values of the three providers.
MARKET_SOURCE = "coingecko"
EXCHANGE_SOURCE = "binance"
SENTIMENT_SOURCE = "alternative_me"

# Pipeline stage names used in the run log.
LOAD_RAW = "load_raw"
LOAD_PROCESSED = "load_processed"
BUILD_ANALYTICS = "build_analytics"
FULL_PIPELINE = "full_pipeline"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, constraints and partitioning.

    Attributes:
        name: The table's directory and SQL name.
        columns: Column names and types, in order.
        key: The columns that identify a row.
        unique: Whether the key must be unique.
        time_column: The date or timestamp column used for partitioning.
        period: The partition granularity: ``day``, ``week``, ``month`` or ``year``.
        not_null: Non-nullable columns, in addition to the key.
        checks: Per column, a SQL predicate suffix that its non-null values must satisfy.
        defaults: Default values for columns missing from a batch.
        stamp: The audit column that records when a row was written.
        labels: Columns that keep their existing value when a row is updated.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    unique: bool = True
    time_column: str | None = None
    period: str = "day"
    not_null: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamp: str | None = None
    labels: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def mandatory(self) -> list[str]:
        """The columns that must not be null, in table order."""
        return [
            name for name in self.columns if name in self.key or name in self.not_null
        ]


MARKET_MEASURES = {
    "price": PRICE,
    "market_cap": DOLLARS,
    "volume": DOLLARS,
    "circulating_supply": QUANTITY,
    "price_change_24h": PERCENT,
    "price_change_7d": PERCENT,
    "price_change_30d": PERCENT,
}
MARKET_COLUMNS = {
    "coin_id": TEXT,
    "symbol": TEXT,
    "name": TEXT,
    **MARKET_MEASURES,
    "snapshot_time": TIMESTAMP,
    "source": TEXT,
}
MARKET_AMOUNTS = ("price", "market_cap", "volume")
MARKET_KEY = ("coin_id", "snapshot_time", "source")
QUOTE_COLUMNS = ("symbol", "name", "price", "price_change_24h", "market_cap", "volume")
# Two sources can quote a coin at the same timestamp, so the source breaks ties.
SNAPSHOT_ORDER = ("snapshot_time", "source")

CANDLE_MEASURES = {
    "open": PRICE,
    "high": PRICE,
    "low": PRICE,
    "close": PRICE,
    "volume": QUANTITY,
}
CANDLE_COLUMNS = {
    "symbol": TEXT,
    **CANDLE_MEASURES,
    "timestamp": TIMESTAMP,
    "source": TEXT,
}
CANDLE_KEY = ("symbol", "timestamp", "source")

SENTIMENT_COLUMNS = {
    "index_value": SHORT,
    "classification": TEXT,
    "timestamp": TIMESTAMP,
    "source": TEXT,
}
SENTIMENT_KEY = ("timestamp", "source")

COIN_DAY_KEY = ("coin_id", "snapshot_date")

# Input tables, written by the collectors.

API_RESPONSES = TableSpec(
    "api_responses",
    {
        "response_id": LONG,
        "api_name": TEXT,
        "request_symbol": TEXT,
        "fetched_at": TIMESTAMP,
        "status": TEXT,
        "duration": SECONDS,
        "body": TEXT,
    },
)
TRACKED_ASSETS = TableSpec("tracked_assets", {"coin_id": TEXT, "pair_symbol": TEXT})
MARKET_BATCH = TableSpec(
    "market_batch",
    {"row_id": LONG, **dict.fromkeys(MARKET_COLUMNS, TEXT), "fetched_at": TIMESTAMP},
)
CANDLE_BATCH = TableSpec(
    "candle_batch",
    {
        "row_id": LONG,
        **CANDLE_COLUMNS,
        **dict.fromkeys(CANDLE_MEASURES, TEXT),
        "fetched_at": TIMESTAMP,
    },
)
SENTIMENT_BATCH = TableSpec(
    "sentiment_batch",
    {"row_id": LONG, **SENTIMENT_COLUMNS, "index_value": TEXT, "fetched_at": TIMESTAMP},
)

# Raw layer: all valid rows from a key's first delivery. ``id`` references the source batch row.

RAW_MARKET = TableSpec(
    "raw_coin_market",
    {"id": LONG, **MARKET_COLUMNS, "created_at": TIMESTAMP},
    key=MARKET_KEY,
    unique=False,
    time_column="snapshot_time",
    not_null=("symbol",),
    defaults={"source": MARKET_SOURCE},
    stamp="created_at",
)
RAW_CANDLES = TableSpec(
    "raw_exchange_prices",
    {"id": LONG, **CANDLE_COLUMNS, "created_at": TIMESTAMP},
    key=CANDLE_KEY,
    unique=False,
    time_column="timestamp",
    defaults={"source": EXCHANGE_SOURCE},
    stamp="created_at",
)
RAW_SENTIMENT = TableSpec(
    "raw_fear_greed",
    {"id": LONG, **SENTIMENT_COLUMNS, "created_at": TIMESTAMP},
    key=SENTIMENT_KEY,
    unique=False,
    time_column="timestamp",
    period="year",
    not_null=("index_value", "classification"),
    checks={"index_value": IN_INDEX_RANGE},
    defaults={"source": SENTIMENT_SOURCE},
    stamp="created_at",
)
REJECTED_ROWS = TableSpec(
    "rejected_rows",
    {
        "feed": TEXT,
        "row_id": LONG,
        "fetched_at": TIMESTAMP,
        "failed_rules": ArrayType(TEXT),
        "record": TEXT,
        "created_at": TIMESTAMP,
    },
    key=("feed", "row_id", "fetched_at"),
    time_column="fetched_at",
    stamp="created_at",
)

# Processed layer: one row per key. ``id`` is stable for the lifetime of the row.

PROCESSED_MARKET = TableSpec(
    "processed_market",
    {"id": LONG, **MARKET_COLUMNS, "processed_time": TIMESTAMP},
    key=MARKET_KEY,
    time_column="snapshot_time",
    not_null=("symbol", "price"),
    checks=dict.fromkeys(MARKET_AMOUNTS, NON_NEGATIVE),
    stamp="processed_time",
)
PROCESSED_CANDLES = TableSpec(
    "processed_exchange",
    {"id": LONG, **CANDLE_COLUMNS, "processed_time": TIMESTAMP},
    key=CANDLE_KEY,
    time_column="timestamp",
    not_null=tuple(CANDLE_MEASURES),
    checks=dict.fromkeys(CANDLE_MEASURES, NON_NEGATIVE),
    stamp="processed_time",
    labels=("id",),
)
PROCESSED_SENTIMENT = TableSpec(
    "processed_sentiment",
    {"id": LONG, **SENTIMENT_COLUMNS, "processed_time": TIMESTAMP},
    key=SENTIMENT_KEY,
    time_column="timestamp",
    period="year",
    not_null=("index_value", "classification"),
    checks={"index_value": IN_INDEX_RANGE},
    stamp="processed_time",
)

# Audit logs.

RUN_LOG = TableSpec(
    "etl_run_logs",
    {
        "id": LONG,
        "run_id": TEXT,
        "attempt": INT,
        "stage": TEXT,
        "status": TEXT,
        "rows_processed": LONG,
        "rows_rejected": LONG,
        "execution_time": SECONDS,
        "error_message": TEXT,
        "run_time": TIMESTAMP,
    },
    key=("id",),
    time_column="run_time",
    not_null=(
        "run_id",
        "stage",
        "status",
        "rows_processed",
        "rows_rejected",
        "run_time",
    ),
    checks={"status": "IN ('success', 'failed', 'skipped')"},
    defaults={"rows_processed": 0, "rows_rejected": 0},
)
REQUEST_LOG = TableSpec(
    "api_request_logs",
    {
        "id": LONG,
        "api_name": TEXT,
        "status": TEXT,
        "duration": TOTAL_SECONDS,
        "timestamp": TIMESTAMP,
    },
    key=("api_name", "timestamp"),
    unique=False,
    time_column="timestamp",
    not_null=("status",),
    checks={"status": "IN ('success', 'failed')"},
    labels=("id",),
)
# Per-response detail for the request log, so a late-arriving response can update its poll's entry.
REQUEST_CALLS = TableSpec(
    "api_request_calls",
    {
        "api_name": TEXT,
        "fetched_at": TIMESTAMP,
        "digest": TEXT,
        "duration": SECONDS,
        "usable": BOOLEAN,
    },
    key=("api_name", "fetched_at", "digest"),
    time_column="fetched_at",
)
# Each run's quality report, or the error raised while computing it.
QUALITY_LOG = TableSpec(
    "quality_log",
    {
        "run_id": TEXT,
        "as_of": TIMESTAMP,
        "duplicate_rows": LONG,
        "null_prices": LONG,
        "negative_values": LONG,
        "missing_snapshots": LONG,
        "passed": BOOLEAN,
        "error_message": TEXT,
    },
    key=("run_id",),
)

# Marts: daily reporting tables. A refresh rewrites weeks of data, so they use coarser partitions.


def mart_spec(name: str, columns: Mapping[str, DataType]) -> TableSpec:
    """Define a mart with one row per day, or per coin and day if it has a ``coin_id`` column."""
    per_coin = "coin_id" in columns
    return TableSpec(
        f"analytics_{name}",
        {**columns, "snapshot_date": DATE, "updated_at": TIMESTAMP},
        key=COIN_DAY_KEY if per_coin else ("snapshot_date",),
        time_column="snapshot_date",
        period="month" if per_coin else "year",
        stamp="updated_at",
        labels=("symbol", "coin_name"),
    )


_MOVER_COLUMNS = {
    "coin_id": TEXT,
    "symbol": TEXT,
    "coin_name": TEXT,
    "price": PRICE,
    "price_change_24h": PERCENT,
    "market_cap": DOLLARS,
    "volume": DOLLARS,
    "rank_position": INT,
}
COIN_SUMMARY = mart_spec(
    "coin_summary",
    {
        "coin_id": TEXT,
        "coin_name": TEXT,
        "symbol": TEXT,
        "avg_price": PRICE,
        "highest_price": PRICE,
        "lowest_price": PRICE,
        "latest_price": PRICE,
        "market_cap": DOLLARS,
        "circulating_supply": QUANTITY,
        "rolling_avg_7d": DOUBLE,
        "volatility": DOUBLE,
        "price_change_24h": PERCENT,
        "price_change_7d": PERCENT,
        "price_change_30d": PERCENT,
    },
)
MARKET_OVERVIEW = mart_spec(
    "market_overview",
    {
        "total_market_cap": TOTAL_DOLLARS,
        "total_volume": TOTAL_DOLLARS,
        "btc_price": PRICE,
        "eth_price": PRICE,
        "btc_dominance": SHARE,
        "eth_dominance": SHARE,
        "coin_count": INT,
    },
)
TOP_GAINERS = mart_spec("top_gainers", _MOVER_COLUMNS)
TOP_LOSERS = mart_spec("top_losers", _MOVER_COLUMNS)
VOLUME_TRENDS = mart_spec(
    "volume_trends",
    {
        "coin_id": TEXT,
        "symbol": TEXT,
        "daily_volume": DOLLARS,
        "avg_7d_volume": DOUBLE,
        "volume_change_pct": WIDE_PERCENT,
    },
)
PRICE_HISTORY = mart_spec(
    "price_history",
    {
        "coin_id": TEXT,
        "symbol": TEXT,
        "open_price": PRICE,
        "close_price": PRICE,
        "high_price": PRICE,
        "low_price": PRICE,
        "avg_price": PRICE,
        "ma_7d": DOUBLE,
        "ma_30d": DOUBLE,
    },
)
SENTIMENT_DAILY = mart_spec(
    "sentiment",
    {
        "avg_index": MEAN_INDEX,
        "classification": TEXT,
        "min_index": SHORT,
        "max_index": SHORT,
    },
)
RUN_HEALTH_DAILY = mart_spec(
    "pipeline_health",
    {
        "total_runs": INT,
        "successful_runs": INT,
        "failed_runs": INT,
        "avg_execution_time": MEAN_SECONDS,
        "total_rows_processed": LONG,
        "total_rows_rejected": LONG,
    },
)

# Derived tables that let incremental runs skip unchanged data.


def _snapshot_type(*columns: str) -> StructType:
    names = (*SNAPSHOT_ORDER, *columns)
    return StructType([StructField(name, MARKET_COLUMNS[name]) for name in names])


COIN_DAY_ROLLUP = TableSpec(
    "coin_day_rollup",
    {
        "coin_id": TEXT,
        "snapshot_date": DATE,
        "opening": _snapshot_type("price"),
        "closing": _snapshot_type(*QUOTE_COLUMNS),
        "last_with_change": _snapshot_type(*QUOTE_COLUMNS),
        "high_price": PRICE,
        "low_price": PRICE,
        "price_total": DecimalType(34, 8),
        "snapshots": LONG,
        "volume_total": DecimalType(38, 2),
        "volume_quotes": LONG,
        "revision": LONG,
    },
    key=COIN_DAY_KEY,
    time_column="snapshot_date",
    period="month",
)
# Each coin's latest snapshot and latest with a non-null 24h change: the only input to three marts.
LATEST_SNAPSHOTS = TableSpec(
    "newest_snapshots",
    {
        **{name: MARKET_COLUMNS[name] for name in (*MARKET_KEY, *QUOTE_COLUMNS)},
        "updated_at": TIMESTAMP,
    },
    key=MARKET_KEY,
    stamp="updated_at",
)
DAILY_DUPLICATES = TableSpec(
    "daily_repeats", {"day": DATE, "duplicate_rows": LONG}, key=("day",)
)
DAILY_VIOLATIONS = TableSpec(
    "daily_faults",
    {"day": DATE, "null_prices": LONG, "negative_values": LONG},
    key=("day",),
)

RAW_TABLES = (RAW_MARKET, RAW_CANDLES, RAW_SENTIMENT)
PROCESSED_TABLES = (PROCESSED_MARKET, PROCESSED_CANDLES, PROCESSED_SENTIMENT)
LOG_TABLES = (RUN_LOG, REQUEST_LOG)
MART_TABLES = (
    COIN_SUMMARY,
    MARKET_OVERVIEW,
    TOP_GAINERS,
    TOP_LOSERS,
    VOLUME_TRENDS,
    PRICE_HISTORY,
    SENTIMENT_DAILY,
    RUN_HEALTH_DAILY,
)
STORED_TABLES = (
    *RAW_TABLES,
    REJECTED_ROWS,
    *PROCESSED_TABLES,
    *LOG_TABLES,
    REQUEST_CALLS,
    QUALITY_LOG,
    *MART_TABLES,
)
