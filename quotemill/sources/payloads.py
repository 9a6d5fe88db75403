"""Flatten captured HTTP responses into rows.

Every parser takes any number of captured responses and returns one row per item, with the
``response_id`` it came from and its ``item_no`` in the payload. A response that failed, or whose
body is not well-formed JSON matching the feed's schema, is dropped without affecting the others.
Values are not validated here.

The ``*_items`` functions keep numbers as strings so that loads can cast them without losing
precision. The other parsers return doubles.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.numbers import (
    is_integer,
    is_number,
    parse_integer,
    parse_number,
)
from quotemill.functions.times import from_epoch
from quotemill.operators.frames import any_of, union_all

# Maps each output column to its source field in the market feed.
MARKET_FIELDS = {
    "coin_id": "id",
    "symbol": "symbol",
    "name": "name",
    "price": "current_price",
    "market_cap": "market_cap",
    "volume": "total_volume",
    "circulating_supply": "circulating_supply",
    "price_change_24h": "price_change_percentage_24h",
    "price_change_7d": "price_change_percentage_7d_in_currency",
    "price_change_30d": "price_change_percentage_30d_in_currency",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"}


@dataclass(frozen=True)
class Endpoint:
    """The response schema and parsing rules for one API.

    Attributes:
        api_name: The API's name in captured responses.
        item_type: The DDL type of one item.
        items_field: The field of the body that holds the items; ``None`` if the body is the array.
        spoils: Predicate that is true if an item invalidates its whole response.
        as_text: Casts the variant values in the items to strings.
    """

    api_name: str
    item_type: str
    items_field: str | None = None
    spoils: Callable[[Column], Column] = F.isnull
    as_text: Callable[[Column], Column] = lambda items: items

    def decode(self, responses: DataFrame) -> DataFrame:
        """Parse this API's response bodies into ``items``, which is null for unusable responses.

        The body is replaced by its digest. Already decoded responses are returned unchanged, so
        several consumers can share one decoded DataFrame.
        """
        if "items" in responses.columns:
            return responses
        body_type = f"array<{self.item_type}>"
        items = body = F.col("decoded.envelope")["body"]
        if self.items_field:
            body_type = f"struct<{self.items_field}: {body_type}>"
            items = F.coalesce(items[self.items_field], F.array())

        # At the top level, Spark ignores trailing text and parses an object as a one-element array.
        # Wrapping the body in an envelope makes both errors. The sentinel key that ends the
        # envelope is the body's own hash, so the body cannot spoof it.
        sentinel = F.xxhash64("body").cast("string")
        envelope = F.concat(
            F.lit('{"envelope":{"body":'),
            "body",
            F.lit(',"'),
            sentinel,
            F.lit('":null}}'),
        )
        decoded = F.from_json(
            F.when(F.col("status") == "success", envelope),
            f"envelope map<string, {body_type}>, damage string",
            _STRICT_JSON,
        )
        has_expected_keys = F.map_keys("decoded.envelope") == F.array(
            F.lit("body"), sentinel
        )
        is_well_formed = has_expected_keys & F.isnull("decoded.damage")
        is_usable = is_well_formed & body.isNotNull() & ~F.exists("items", self.spoils)
        columns = {
            "items": F.when(is_usable, F.col("items")),
            "body_digest": F.sha2("body", 256),
        }
        return (
            responses.filter(F.col("api_name") == self.api_name)
            .withColumn("decoded", decoded)
            .withColumn("items", self.as_text(items))
            .withColumns(columns)
            .drop("body", "decoded")
        )

    def items(self, responses: DataFrame) -> DataFrame:
        """Explode this API's usable responses into one row per ``item``."""
        # An inner explode would add a filter that parses every body again.
        return (
            self.decode(responses.filter(F.col("status") == "success"))
            .select(
                "response_id",
                "request_symbol",
                "fetched_at",
                F.posexplode_outer("items").alias("item_no", "item"),
            )
            .filter(F.isnotnull("item_no"))
        )


def _build_struct_ddl(
    names: Iterable[str], variant_fields: Collection[str] = ()
) -> str:
    """Build the DDL for a struct of strings, with ``variant_fields`` typed as variants.

    An unquoted number parsed as a string goes through a double; a variant keeps its precision.
    """
    fields = (
        f"{name}: {'variant' if name in variant_fields else 'string'}" for name in names
    )
    return f"struct<{', '.join(fields)}>"


def _candle_as_text(candle: Column) -> Column:
    """Cast a candle's timestamp and measures to strings.

    Returns null unless the timestamp is an integer or string, as the cast could drop a fraction.
    """
    values = F.slice(candle, 1, 1 + len(schemas.CANDLE_MEASURES)).cast("array<string>")
    return F.when(
        F.schema_of_variant(F.get(candle, 0)).isin("BIGINT", "STRING"), values
    )


def _candle_time(candle: Column) -> Column:
    return from_epoch(parse_integer(F.get(candle, 0)), "MILLISECOND")


def _candle_measures(candle: Column) -> dict[str, Column]:
    return {
        name: F.get(candle, index)
        for index, name in enumerate(schemas.CANDLE_MEASURES, 1)
    }


def _is_malformed_candle(candle: Column) -> Column:
    has_non_numeric = any_of(
        ~is_number(value) for value in _candle_measures(candle).values()
    )
    return has_non_numeric | _candle_time(candle).isNull()


def _sentiment_time(reading: Column) -> Column:
    return from_epoch(parse_integer(reading["timestamp"]), "SECOND")


def _is_malformed_sentiment(reading: Column) -> Column:
    return ~is_integer(reading["value"]) | _sentiment_time(reading).isNull()


MARKET_API = Endpoint(
    "coingecko_market",
    _build_struct_ddl(
        MARKET_FIELDS.values(),
        [MARKET_FIELDS[name] for name in schemas.MARKET_MEASURES],
    ),
    as_text=lambda coins: coins.cast(
        f"array<{_build_struct_ddl(MARKET_FIELDS.values())}>"
    ),
)
CANDLE_API = Endpoint(
    "binance_klines",
    "array<variant>",
    spoils=_is_malformed_candle,
    as_text=lambda candles: F.transform(candles, _candle_as_text),
)
SENTIMENT_API = Endpoint(
    "fear_greed",
    _build_struct_ddl(["value", "value_classification", "timestamp"]),
    items_field="data",
    spoils=_is_malformed_sentiment,
)
TRENDING_API = Endpoint(
    "coingecko_trending",
    "string",
    items_field="coins",
    spoils=lambda entry: F.lit(False),
)
TICKER_API = Endpoint(
    "binance_ticker",
    "map<string, string>",
    spoils=lambda ticker: ticker.isNull() | ~F.map_contains_key(ticker, "symbol"),
)


def market_items(responses: DataFrame) -> DataFrame:
    """Extract coin snapshots, timestamped by fetch time so reloads produce the same keys."""
    fields = {column: F.col("item")[field] for column, field in MARKET_FIELDS.items()}
    fields["symbol"] = _normalize_symbol(fields["symbol"])
    return MARKET_API.items(responses).select(
        "response_id",
        "item_no",
        *[value.alias(column) for column, value in fields.items()],
        *_snapshot_metadata(schemas.MARKET_SOURCE),
        "fetched_at",
    )


def candle_items(responses: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """Extract hourly candles, filtered to the pairs on ``watchlist`` if one is given."""
    if watchlist is not None:
        responses = _filter_tracked_pairs(responses, "request_symbol", watchlist)
    return CANDLE_API.items(responses).select(
        "response_id",
        "item_no",
        F.col("request_symbol").alias("symbol"),
        *[value.alias(name) for name, value in _candle_measures(F.col("item")).items()],
        _candle_time(F.col("item")).alias("timestamp"),
        F.lit(schemas.EXCHANGE_SOURCE).alias("source"),
        "fetched_at",
    )


def sentiment_items(responses: DataFrame) -> DataFrame:
    """Extract daily readings of the sentiment index."""
    return SENTIMENT_API.items(responses).select(
        "response_id",
        "item_no",
        F.col("item.value").alias("index_value"),
        F.coalesce("item.value_classification", F.lit("")).alias("classification"),
        _sentiment_time(F.col("item")).alias("timestamp"),
        F.lit(schemas.SENTIMENT_SOURCE).alias("source"),
        "fetched_at",
    )


def parse_market(responses: DataFrame) -> DataFrame:
    """Parse each market response into one row per coin."""
    return _with_doubles(market_items(responses), schemas.MARKET_MEASURES)


def parse_candles(
    responses: DataFrame, watchlist: DataFrame | None = None
) -> DataFrame:
    """Return one row per candle, dropping any response with an incomplete or malformed candle."""
    return _with_doubles(candle_items(responses, watchlist), schemas.CANDLE_MEASURES)


def parse_sentiment(responses: DataFrame) -> DataFrame:
    """Return one row per reading, dropping any response with a non-integer value or timestamp."""
    readings_df = sentiment_items(responses).drop("fetched_at")
    return readings_df.withColumn(
        "index_value", parse_integer(F.col("index_value"), "int")
    )


def parse_trending(responses: DataFrame) -> DataFrame:
    """Return one row per trending list entry; entries without coin details yield nulls."""
    coin_ddl = _build_struct_ddl(["id", "symbol", "name", "market_cap_rank"])
    entries_df = TRENDING_API.items(responses)
    return entries_df.withColumn(
        "coin", F.from_json("item", f"item {coin_ddl}")["item"]
    ).select(
        "response_id",
        "item_no",
        F.col("coin.id").alias("coin_id"),
        _normalize_symbol(F.col("coin.symbol")).alias("symbol"),
        "coin.name",
        parse_integer(F.col("coin.market_cap_rank"), "int").alias("market_cap_rank"),
        *_snapshot_metadata(schemas.MARKET_SOURCE),
    )


def parse_tickers(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return prices for tracked pairs, dropping any response where one cannot be parsed."""
    tickers_df = TICKER_API.items(responses).select(
        "response_id",
        "item_no",
        F.col("item")["symbol"].alias("symbol"),
        parse_number(F.col("item")["price"]).alias("price"),
        *_snapshot_metadata(schemas.EXCHANGE_SOURCE),
    )
    has_all_prices = F.bool_and(F.isnotnull("price")).over(
        Window.partitionBy("response_id")
    )
    tracked_df = _filter_tracked_pairs(tickers_df, "symbol", watchlist)
    return (
        tracked_df.withColumn("usable", has_all_prices).filter("usable").drop("usable")
    )


def decode_feed_responses(responses: DataFrame) -> list[DataFrame]:
    """Decode the responses of the market, candle and sentiment feeds."""
    return [api.decode(responses) for api in (MARKET_API, CANDLE_API, SENTIMENT_API)]


def deduplicate_calls(decoded_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return one row per distinct API call, with its duration in seconds and a ``usable`` flag.

    Responses are compared by ``digest`` to avoid shuffling their bodies.
    """
    content = F.struct("request_symbol", "status", "duration", "body_digest")
    calls_df = union_all(
        responses.select(
            "api_name",
            "fetched_at",
            F.sha2(F.to_json(content), 256).alias("digest"),
            "duration",
            F.isnotnull("items").alias("usable"),
        )
        for responses in decoded_dfs
    )
    return calls_df.distinct()


def aggregate_polls(calls_df: DataFrame) -> DataFrame:
    """Aggregate calls into one audit record per feed and poll, with total duration in seconds.

    A poll succeeds if any of its calls was usable.
    """
    return calls_df.groupBy("api_name", F.col("fetched_at").alias("timestamp")).agg(
        F.when(F.bool_or("usable"), "success").otherwise("failed").alias("status"),
        F.sum("duration").alias("duration"),
    )


def _normalize_symbol(symbol: Column) -> Column:
    return F.coalesce(F.upper(symbol), F.lit(""))


def _snapshot_metadata(source: str) -> list[Column]:
    return [F.col("fetched_at").alias("snapshot_time"), F.lit(source).alias("source")]


def _filter_tracked_pairs(
    df: DataFrame, pair_col: str, watchlist: DataFrame
) -> DataFrame:
    return df.join(
        watchlist.select("pair_symbol"), F.col(pair_col) == F.col("pair_symbol"), "semi"
    )


def _with_doubles(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    numeric_columns = {name: parse_number(F.col(name)) for name in measures}
    return df.withColumns(numeric_columns).drop("fetched_at")
