"""Table maintenance jobs: retention, repair, compaction and history import."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import feeds, schemas
from quotemill.analytics.snapshots import has_valid_amounts
from quotemill.functions.times import as_utc, timestamp_lit
from quotemill.operators.frames import first_per_key, last_per_key
from quotemill.plans.loading import screened
from quotemill.plans.writes import append_new, upsert, with_ids
from quotemill.session import background_jobs
from quotemill.sources.files import materialize
from quotemill.sources.store import (
    Change,
    Store,
    Table,
    partition_for_day,
    distinct_partitions,
)

LOG_RETENTION_DAYS = 90
SMALL_FILE_BYTES = 8 * 1024 * 1024


def expire_logs(
    store: Store, as_of: datetime, retention_days: int = LOG_RETENTION_DAYS
) -> None:
    """Delete run and request log rows that are strictly older than the retention period."""
    cutoff = as_utc(as_of) - timedelta(days=retention_days)
    log_tables = map(store.table, (*schemas.LOG_TABLES, schemas.REQUEST_CALLS))
    with background_jobs(store.spark) as submit:
        for future in [submit(expire_rows, table, cutoff) for table in log_tables]:
            future.result()


def expire_rows(table: Table, cutoff: datetime) -> None:
    """Delete rows older than ``cutoff``. Only the partition containing the cutoff is rewritten."""
    is_expired = F.col(table.spec.time_column) < timestamp_lit(cutoff)
    affected_partitions = distinct_partitions(
        table.read().filter(is_expired), table.spec
    )
    if affected_partitions:
        boundary = {partition_for_day(table.spec, cutoff.date())}.intersection(
            affected_partitions
        )
        table.stage(
            table.read(boundary).filter(~is_expired), replacing=affected_partitions
        ).commit()


def replay_raw_market(store: Store, as_of: datetime) -> Change:
    """Backfill the processed layer with snapshots that an interrupted load wrote only to raw."""
    table = store.table(schemas.PROCESSED_MARKET)
    raw_df = store.read(schemas.RAW_MARKET).filter(has_valid_amounts())
    deduped_df = first_per_key(raw_df, table.spec.key, ["created_at", "id"])
    processed_df = with_ids(table, deduped_df).withColumn(
        table.spec.stamp, timestamp_lit(as_of)
    )
    return append_new(
        table, processed_df, distinct_partitions(raw_df, table.spec)
    ).commit()


def merge_candle_revisions(
    store: Store, batch: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert candles, updating those stored while still open and inserting missing ones.

    The latest valid row for a key replaces the stored candle if it differs and was fetched after
    that candle was stored. Returns the changed candles with their ``action`` and ``old_close``.
    """
    table = store.table(schemas.PROCESSED_CANDLES)
    keys = list(table.spec.key)
    measures = F.struct(*schemas.CANDLE_MEASURES)
    with screened({feeds.CANDLES: batch}, as_of) as (validated,):
        existing_df = table.read(validated.periods).select(
            *keys, measures.alias("old"), F.col("processed_time").alias("stored_at")
        )
        is_revised = (F.col("fetched_at") > F.col("stored_at")) & (
            measures != F.col("old")
        )
        revisions_df = (
            last_per_key(validated.valid, keys, [*validated.delivery, "row_id"])
            .join(existing_df, keys, "left")
            .filter(F.isnull("old") | is_revised)
            .select(
                *table.spec.columns,
                F.when(F.isnull("old"), "insert").otherwise("update").alias("action"),
                F.col("old.close").alias("old_close"),
            )
        )
        revisions_df = materialize(revisions_df, "candle-revisions")
    upsert(table, with_ids(table, revisions_df)).commit()
    return revisions_df.drop("id", table.spec.stamp)


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> list[date]:
    """Compact partitions with small files from multiple writes, and return their partition dates.

    Writes with large files are skipped. The old files remain active until the new ones are
    complete, so an interrupted run loses no data.
    """
    candidates = [
        period for period in table.own_periods() if len(table.folders([period])) > 1
    ]
    if not candidates:
        return []
    to_compact = (
        table.files(candidates)
        .groupBy("period", "write")
        .agg(F.avg("bytes").alias("bytes"))
        .filter(F.col("bytes") < small_file_bytes)
        .groupBy("period")
        .agg(F.collect_list("write").alias("writes"))
        .filter(F.size("writes") > 1)
        .collect()
    )
    if to_compact:
        table.rewrite(
            [(write, period) for period, writes in to_compact for write in writes]
        )
    return sorted(period for period, _ in to_compact)


def import_history(table: Table) -> None:
    """Copy the read-only history into the table's own partitions, then detach it.

    Before the import, every load scans the keys of the entire history. Afterwards, a load reads
    only the partitions that it affects.
    """
    if table.version.history:
        table.stage(table.read(), replacing=table.periods()).commit()
        table.publish(history=None, replaced=[])
