"""Dashboard queries. Each function reads from the marts and returns a small result set."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.labels import large_amount, mood, short_decimal, whole_dollars
from quotemill.functions.times import date_lit
from quotemill.operators.frames import union_all
from quotemill.operators.ranking import top_listed

TOP_ASSETS_LIMIT = 12
TOP_MOVERS_LIMIT = 5


def latest_overview(market_overview: DataFrame) -> DataFrame:
    """Return the latest market totals formatted as display labels."""
    return _get_latest_row(market_overview).select(
        "snapshot_date",
        large_amount(F.col("total_market_cap")).alias("market_cap_label"),
        large_amount(F.col("total_volume")).alias("volume_label"),
        whole_dollars(F.col("btc_price")).alias("btc_price_label"),
        short_decimal(F.col("btc_dominance"), "%").alias("btc_dominance_label"),
    )


def latest_sentiment(sentiment_daily: DataFrame) -> DataFrame:
    """Return the latest daily sentiment index with its display label and mood."""
    return _get_latest_row(sentiment_daily).select(
        "snapshot_date",
        "avg_index",
        "classification",
        short_decimal(F.col("avg_index"), "/100").alias("index_label"),
        mood(F.col("avg_index")).alias("mood"),
    )


def top_by_market_cap_today(
    daily_coins: DataFrame, as_of: datetime, top_n: int = TOP_ASSETS_LIMIT
) -> DataFrame:
    """Return the top rows by ``market_cap`` on the ``as_of`` date.

    Nulls sort first so that missing data is noticed.
    """
    today = daily_coins.filter(F.col("snapshot_date") == date_lit(as_of))
    return top_listed(today, [-F.col("market_cap"), F.col("coin_id")], top_n)


def top_assets(
    coin_summary: DataFrame, as_of: datetime, top_n: int = TOP_ASSETS_LIMIT
) -> DataFrame:
    """Return the largest coins by market cap on the ``as_of`` date."""
    return top_by_market_cap_today(coin_summary, as_of, top_n).select(
        "list_position",
        "coin_id",
        "coin_name",
        "symbol",
        "latest_price",
        "price_change_24h",
        "market_cap",
        "rolling_avg_7d",
        (F.col("price_change_24h") > 0).eqNullSafe(True).alias("is_up"),
    )


def top_movers(
    top_gainers: DataFrame,
    top_losers: DataFrame,
    as_of: datetime,
    top_n: int = TOP_MOVERS_LIMIT,
) -> DataFrame:
    """Return the top gainers and top losers on the ``as_of`` date."""
    return union_all(
        top_listed(
            ranked.filter(F.col("snapshot_date") == date_lit(as_of)),
            [F.col("rank_position"), F.col("coin_id")],
            top_n,
        ).select(
            F.lit(side).alias("side"),
            "list_position",
            "coin_id",
            "symbol",
            "price_change_24h",
        )
        for side, ranked in (("gainer", top_gainers), ("loser", top_losers))
    )


def _get_latest_row(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("snapshot_date")).limit(1)
