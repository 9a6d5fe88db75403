"""Named queries that stream all available rows of a source table and return the stored result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.dataset import REPORT_TIME, scratch_store
from quotemill.streaming.live_tables import LIVE_TABLES


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price bars for each coin."""
    return _run_available_now(spark, data_dir, "daily_prices")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each coin."""
    return _run_available_now(spark, data_dir, "latest_quotes")


def stream_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price spike episodes for each coin."""
    return _run_available_now(spark, data_dir, "spike_episodes")


def stream_stale_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the gaps of more than two hours in each coin's feed."""
    return _run_available_now(spark, data_dir, "stale_alerts", as_of)


def stream_api_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and latency per API over a one-hour sliding window."""
    return _run_available_now(spark, data_dir, "api_alerts")


def stream_unfinished_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the load attempts whose run did not finish within one hour."""
    return _run_available_now(spark, data_dir, "unfinished_runs", as_of)


def _run_available_now(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    store = scratch_store(spark)
    live_table = LIVE_TABLES[name]
    live_table.follow(data_dir, store).awaitTermination()
    return live_table.read(store, as_of)
