"""Live tables of daily price bars and latest quotes. Neither depends on snapshot arrival order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from quotemill.analytics.snapshots import has_valid_amounts, snapshot_date
from quotemill.functions.ratios import rounded_quotient
from quotemill.operators.frames import last_per_key
from quotemill.plans.writes import upsert, upsert_days
from quotemill.schemas import (
    COIN_DAY_KEY,
    DATE,
    DOLLARS,
    LONG,
    PERCENT,
    PRICE,
    SNAPSHOT_ORDER,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from quotemill.sources.store import Change, Store, Table, distinct_partitions
from quotemill.streaming.runner import start_merge_stream

_QUOTE_SCHEMA = (
    StructType().add("snapshot_time", TIMESTAMP).add("source", TEXT).add("price", PRICE)
)

# Bars store partial aggregates to merge with later rows; ``daily_prices`` derives the final values.
PRICE_BARS = TableSpec(
    "live_price_bars",
    {
        "coin_id": TEXT,
        "snapshot_date": DATE,
        "opening": _QUOTE_SCHEMA,
        "closing": _QUOTE_SCHEMA,
        "high_price": PRICE,
        "low_price": PRICE,
        "price_total": DecimalType(34, 8),
        "snapshots": LONG,
    },
    key=COIN_DAY_KEY,
    time_column="snapshot_date",
    period="week",
)
LATEST_QUOTES = TableSpec(
    "live_quotes",
    {
        "coin_id": TEXT,
        "symbol": TEXT,
        "price": PRICE,
        "market_cap": DOLLARS,
        "volume": DOLLARS,
        "price_change_24h": PERCENT,
        "snapshot_time": TIMESTAMP,
        "source": TEXT,
    },
    key=("coin_id",),
)


def start_daily_prices(
    market: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains one price bar per coin and day.

    The stored bars are the stream's only state, so it holds no history in memory and rewrites
    only the partitions that a batch affects.
    """
    return start_merge_stream(
        market, store, PRICE_BARS, _merge_bars, _build_bars, every
    )


def daily_prices(store: Store) -> DataFrame:
    """Return the current OHLC prices, average price and snapshot count per coin and day."""
    return store.read(PRICE_BARS).select(
        *COIN_DAY_KEY,
        F.col("opening.price").alias("open_price"),
        F.col("closing.price").alias("close_price"),
        "high_price",
        "low_price",
        rounded_quotient(F.col("price_total"), F.col("snapshots"), PRICE).alias(
            "avg_price"
        ),
        "snapshots",
    )


def start_latest_quotes(
    raw_market: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each coin's latest valid quote, breaking ties by lowest id."""
    return start_merge_stream(
        _get_latest_quotes(raw_market), store, LATEST_QUOTES, upsert, every=every
    )


def update_daily_prices(store: Store, market: Table, days: list[date] | None) -> Change:
    """Recompute and stage the price bars for ``days``, or for all days if ``None``."""
    table = store.table(PRICE_BARS)
    bars = _build_bars(market.read(days))
    return (
        upsert(table, bars, rebalance=False)
        if days is None
        else upsert_days(table, bars, days)
    )


def update_latest_quotes(
    store: Store, raw_market: Table, days: list[date] | None
) -> Change:
    """Stage an update of the latest quotes from ``days``, or from all days if ``None``.

    Each day is read in full with all its duplicates, so an incoming quote wins ties with a stored one.
    """
    table = store.table(LATEST_QUOTES)
    incoming_quotes = _get_latest_quotes(raw_market.read(days))
    quotes = incoming_quotes.unionByName(table.read(), allowMissingColumns=True)
    latest_quotes = last_per_key(quotes, ["coin_id"], [*SNAPSHOT_ORDER, "precedence"])
    return table.stage(latest_quotes, replacing=table.periods())


def _get_latest_quotes(raw_market: DataFrame) -> DataFrame:
    value_cols = [
        name
        for name in LATEST_QUOTES.columns
        if name not in ("coin_id", *SNAPSHOT_ORDER)
    ]
    latest_quote = F.max(
        F.struct(*SNAPSHOT_ORDER, F.bitwise_not("id").alias("precedence"), *value_cols)
    )
    return (
        raw_market.filter(has_valid_amounts())
        .groupBy("coin_id")
        .agg(latest_quote.alias("quote"))
        .select("coin_id", "quote.*")
    )


def _build_bars(market: DataFrame) -> DataFrame:
    quote = F.struct(*_QUOTE_SCHEMA.names)
    single_quote_bars = market.select(
        "coin_id",
        snapshot_date(),
        quote.alias("opening"),
        quote.alias("closing"),
        *[
            F.col("price").alias(name)
            for name in ("high_price", "low_price", "price_total")
        ],
        F.lit(1).alias("snapshots"),
    )
    return _combine_bars(single_quote_bars)


def _combine_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*COIN_DAY_KEY).agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("price_total").alias("price_total"),
        F.sum("snapshots").alias("snapshots"),
    )


def _merge_bars(table: Table, bars: DataFrame) -> Change:
    partitions = distinct_partitions(bars, table.spec)
    return table.stage(
        _combine_bars(table.read(partitions).unionByName(bars)), replacing=partitions
    )
