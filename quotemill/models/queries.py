"""Named queries that fit a model to a data set's history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import anomalies, arima, direction, price_paths, segments
from quotemill.schemas import PROCESSED_MARKET, PROCESSED_TABLES, TRACKED_ASSETS
from quotemill.sources.dataset import REPORT_TIME, read_table

# Hold out the reporting month from training.
TEST_FROM = REPORT_TIME.date().replace(day=1)


def price_forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next close with a separate ARIMA model per coin."""
    return arima.forecast_next_close(read_table(spark, data_dir, PROCESSED_MARKET))


def price_direction_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return the predicted probability of a higher close and the outcome for each held-out day."""
    return direction.backtest(read_table(spark, data_dir, PROCESSED_MARKET), test_from)


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five segments with k-means."""
    return segments.cluster_coins(read_table(spark, data_dir, PROCESSED_MARKET))


def price_forecast_lstm(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Forecast each coin's next three closes with an LSTM."""
    tables = [
        read_table(spark, data_dir, spec)
        for spec in (*PROCESSED_TABLES, TRACKED_ASSETS)
    ]
    return price_paths.forecast_price_paths(*tables, as_of)


def snapshot_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each snapshot as normal, a bad quote or a real spike."""
    return anomalies.score_snapshots(read_table(spark, data_dir, PROCESSED_MARKET))
