"""Materialize intermediate tables in the shared scratch folder so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import scratch_folder, short_lived_folder

Materializer = Callable[[DataFrame], DataFrame]

# Keep batches small: a Python worker retains the memory of its largest batch, even while idle.
ARROW_BATCH_BYTES = 8 << 20

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a temporary table and reads it back.

    The tables are deleted on exit. Use ``materialize_result`` for data that is needed afterwards.
    """
    table_ids = count()
    with short_lived_folder(spark, label) as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{next(table_ids)}")


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a table that persists for the application's lifetime and read it back."""
    return _write_and_reload(df, f"{scratch_folder(df.sparkSession, label)}/rows")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet with eager shuffle file cleanup, then read it back.

    Arrow batches are limited to ``ARROW_BATCH_BYTES`` unless the session sets its own limit.
    """
    spark = df.sparkSession
    batch_bytes = spark.conf.get(_ARROW_BATCH_BYTES_SETTING, str(ARROW_BATCH_BYTES))
    with _temporary_setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ), _temporary_setting(spark, _ARROW_BATCH_BYTES_SETTING, batch_bytes):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)
