"""Named queries that validate and clean a data set's flat batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feeds import CANDLES, MARKET, SENTIMENT, Feed
from quotemill.operators import cleaning, validation
from quotemill.operators.frames import union_all
from quotemill.sources.dataset import LOAD_TIME, read_batch, read_batches


def validate_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each market row against the null and sign rules."""
    return _validate_rows(read_batch(spark, data_dir, MARKET), MARKET)


def validate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each candle against the sign and range rules."""
    return _validate_rows(read_batch(spark, data_dir, CANDLES), CANDLES)


def validate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sentiment reading against the feed's single range rule."""
    return _validate_rows(read_batch(spark, data_dir, SENTIMENT), SENTIMENT).drop(
        "failed_rules"
    )


def flag_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming market rows that report a price spike."""
    spikes_df = validation.price_spikes(read_batch(spark, data_dir, MARKET))
    return spikes_df.select("row_id", "coin_id", "price_change_24h", "direction")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, errors, warnings and validation status for each fetch of each feed."""
    return union_all(
        validation.validation_report(batch, feed)
        for feed, batch in read_batches(spark, data_dir).items()
    )


def clean_market(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Return cleaned market rows with numeric measures and UTC timestamps."""
    return cleaning.clean(read_batch(spark, data_dir, MARKET), MARKET, as_of).drop(
        "fetched_at"
    )


def clean_candles(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Return cleaned candles with numeric measures."""
    return cleaning.clean(read_batch(spark, data_dir, CANDLES), CANDLES, as_of)


def clean_sentiment(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Return cleaned sentiment readings with an integer index value."""
    return cleaning.clean(read_batch(spark, data_dir, SENTIMENT), SENTIMENT, as_of)


def _validate_rows(batch: DataFrame, feed: Feed) -> DataFrame:
    validated_df, _ = validation.judge(batch, feed)
    return validated_df.select(
        "row_id",
        (F.size("failed_rules") == 0).alias("is_valid"),
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
        "rejection_reason",
    )
