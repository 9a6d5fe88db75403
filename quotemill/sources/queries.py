"""Named queries over a dataset's captured API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import API_RESPONSES, TRACKED_ASSETS
from quotemill.sources import archive, drift, payloads
from quotemill.sources.dataset import read_table
from quotemill.sources.files import scratch_folder


def parse_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each market response into one row per coin."""
    return payloads.parse_market(read_table(spark, data_dir, API_RESPONSES))


def parse_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trending list into one row per entry."""
    return payloads.parse_trending(read_table(spark, data_dir, API_RESPONSES))


def parse_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candle for every requested pair, tracked or not."""
    return payloads.parse_candles(read_table(spark, data_dir, API_RESPONSES))


def collect_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candle for tracked pairs only."""
    return payloads.parse_candles(
        read_table(spark, data_dir, API_RESPONSES),
        read_table(spark, data_dir, TRACKED_ASSETS),
    )


def parse_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prices for tracked pairs from each all-symbols ticker response."""
    return payloads.parse_tickers(
        read_table(spark, data_dir, API_RESPONSES),
        read_table(spark, data_dir, TRACKED_ASSETS),
    )


def parse_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sentiment response into one row per reading."""
    return payloads.parse_sentiment(read_table(spark, data_dir, API_RESPONSES))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the market feed's fields, their JSON types and when each was seen."""
    return drift.detect_schema_drift(read_table(spark, data_dir, API_RESPONSES))


def archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all responses as JSON Lines, then read the archive back and summarize it."""
    archive_dir = scratch_folder(spark, "archive")
    archive.archive_responses(read_table(spark, data_dir, API_RESPONSES), archive_dir)
    return archive.archive_inventory(archive.read_archive(spark, archive_dir))
