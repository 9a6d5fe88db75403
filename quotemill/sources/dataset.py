"""Readers for a dataset: a directory that stores each input table as ``<table>.parquet``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.feeds import FEEDS, Feed
from quotemill.schemas import TableSpec
from quotemill.sources.files import scratch_folder
from quotemill.sources.store import Store

# Named queries never read the system clock, so their results are reproducible. By default, they
# report as of the end of the stored history and load as of the next incoming batch.
REPORT_TIME = datetime(2025, 6, 30, 18, 30)
LOAD_TIME = datetime(2025, 7, 1, 14, 30)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table with its declared schema."""
    df = spark.read.schema(spec.schema).parquet(f"{data_dir}/{spec.name}.parquet")
    return df.to(spec.schema)


def read_batch(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the flat, unvalidated rows of one feed."""
    return read_table(spark, data_dir, feed.incoming)


def read_batches(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the flat, unvalidated rows of every feed."""
    return {feed: read_batch(spark, data_dir, feed) for feed in FEEDS}


def stream_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a table's files as they arrive, oldest first."""
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob pattern so the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{spec.name}.parquet}}")


def scratch_store(spark: SparkSession, data_dir: str | None = None) -> Store:
    """Create a temporary store for a trial run, with the dataset as its read-only history."""
    return Store(spark, scratch_folder(spark, "store"), history=data_dir)
