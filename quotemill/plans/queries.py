"""Named queries that run a job against a dataset and return the stored results.

Each query uses a scratch store seeded from the dataset, so the source tables are not modified.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.analytics.marts import market_overview
from quotemill.feeds import CANDLES, FEEDS, MARKET, SENTIMENT, Feed
from quotemill.operators.constraints import count_violations
from quotemill.operators.frames import union_all
from quotemill.plans import audit, hourly, loading, maintenance, refresh, writes
from quotemill.session import background_jobs
from quotemill.sources.database import configured_database
from quotemill.sources.dataset import (
    LOAD_TIME,
    REPORT_TIME,
    read_batch,
    read_batches,
    read_table,
    scratch_store,
)
from quotemill.sources.files import materialize
from quotemill.sources.payloads import decode_feed_responses
from quotemill.sources.store import Store


def hourly_etl_run(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Run the full pipeline on all captured responses and return a one-row summary."""
    store = scratch_store(spark, data_dir)
    run = hourly.hourly_run(
        spark, data_dir, str(store.folder), as_of=as_of, history_dir=data_dir
    )
    labels = {
        MARKET.name: "market",
        CANDLES.name: "exchange",
        SENTIMENT.name: "sentiment",
    }
    counts = {
        **{f"raw_{labels[feed]}_rows": n for feed, n in run.loaded.raw_rows.items()},
        **{
            f"processed_{labels[feed]}_rows": n
            for feed, n in run.loaded.processed_rows.items()
        },
        "rejected_rows": run.loaded.rejected_rows,
    }
    if run.marts_refreshed:
        overview = store.table(schemas.MARKET_OVERVIEW).read_since(
            run.started_at.date()
        )
    else:
        overview = market_overview(store.read(schemas.PROCESSED_MARKET), as_of)
    return overview.select(
        *[F.lit(count).cast("bigint").alias(name) for name, count in counts.items()],
        "coin_count",
        "total_market_cap",
        F.lit(run.quality_passed).cast("boolean").alias("quality_passed"),
    )


def ingest_market_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Ingest the captured market responses and return the inserted coin snapshots."""
    return _ingest(spark, data_dir, MARKET, as_of)


def ingest_candle_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Ingest the tracked pairs' overlapping responses and return the inserted candles."""
    return _ingest(spark, data_dir, CANDLES, as_of)


def ingest_sentiment_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Ingest the overlapping sentiment responses and return the inserted index readings."""
    return _ingest(spark, data_dir, SENTIMENT, as_of)


def load_raw(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Load the three flat batches into the raw layer and return the union of inserted rows."""
    staged = loading.load_raw(
        scratch_store(spark, data_dir), read_batches(spark, data_dir), as_of
    )
    return union_all(
        loading.to_common_schema(feed, write.rows(), F.col("id").alias("row_id"))
        for feed, write in staged.items()
    )


def load_raw_market(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Load the market batch into its raw table and return the new rows with all columns."""
    return _load_raw(spark, data_dir, MARKET, as_of)


def load_raw_candles(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Load the candle batch into its raw table and return the new rows with all columns."""
    return _load_raw(spark, data_dir, CANDLES, as_of)


def load_raw_sentiment(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Load the sentiment batch into its raw table and return the new rows with all columns."""
    return _load_raw(spark, data_dir, SENTIMENT, as_of)


def load_processed_market(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Load the market batch into its processed table and return the inserted snapshots."""
    return _load_processed(spark, data_dir, MARKET, as_of)


def load_processed_candles(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Load the candle batch into its processed table and return the inserted candles."""
    return _load_processed(spark, data_dir, CANDLES, as_of)


def load_processed_sentiment(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Load the sentiment batch into its processed table and return the inserted readings."""
    return _load_processed(spark, data_dir, SENTIMENT, as_of)


def check_constraints(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Try appending unvalidated batches to the processed tables and return violation counts."""
    store = scratch_store(spark, data_dir)

    def try_append(feed: Feed) -> DataFrame:
        batch = read_batch(spark, data_dir, feed)
        violations = materialize(count_violations(batch, feed.processed), "violations")
        with suppress(writes.ConstraintError):
            writes.append_checked(
                store.table(feed.processed), batch, as_of, violations
            ).commit()
        return violations.select(F.lit(feed.name).alias("feed"), "*")

    with background_jobs(spark) as submit:
        return union_all(
            future.result() for future in [submit(try_append, feed) for feed in FEEDS]
        )


def log_run(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Load the three flat batches into the raw and processed layers and return the audit rows."""
    store = scratch_store(spark, data_dir)
    log = audit.RunLog(store, None, as_of)
    hourly.load_batches(store, read_batches(spark, data_dir), log, as_of)
    return log.rows().select("stage", "status", "rows_processed", "rows_rejected")


def log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request log using only the captured responses."""
    responses = read_table(spark, data_dir, schemas.API_RESPONSES)
    entries = audit.log_requests(
        scratch_store(spark), decode_feed_responses(responses)
    ).rows()
    return entries.select("api_name", "timestamp", "status", "duration")


def refresh_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Refresh the eight marts and return summary statistics per mart and day."""
    store = scratch_store(spark, data_dir)
    refresh.refresh_marts(store, as_of)
    return refresh.mart_inventory(store.read)


def upsert_table(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the stored daily volumes after upserting yesterday's run and then today's."""
    store = scratch_store(spark, data_dir)
    refresh.replay_refreshes(
        store, schemas.VOLUME_TRENDS, [as_of - timedelta(days=1), as_of]
    )
    volumes = store.read(schemas.VOLUME_TRENDS)
    return volumes.select(*schemas.COIN_DAY_KEY, "symbol", "daily_volume", "updated_at")


def replace_date(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the stored top gainers after three runs 12 hours apart, each overwriting its day."""
    store = scratch_store(spark, data_dir)
    run_times = [as_of - timedelta(hours=hours) for hours in (24, 12, 0)]
    refresh.replay_refreshes(store, schemas.TOP_GAINERS, run_times)
    return store.read(schemas.TOP_GAINERS).select(
        "snapshot_date",
        "coin_id",
        "symbol",
        "price_change_24h",
        "rank_position",
        "updated_at",
    )


def replay_raw_market(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Replay the raw market table and return the recovered snapshots."""
    return (
        maintenance.replay_raw_market(scratch_store(spark, data_dir), as_of)
        .rows()
        .drop("id")
    )


def merge_candle_revisions(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the candle batch and return the updated or inserted candles."""
    batch = read_batch(spark, data_dir, CANDLES)
    return maintenance.merge_candle_revisions(
        scratch_store(spark, data_dir), batch, as_of
    )


def expire_logs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    retention_days: int = maintenance.LOG_RETENTION_DAYS,
) -> DataFrame:
    """Apply the retention policy to both audit logs and count retained and deleted rows per day."""
    store = scratch_store(spark, data_dir)
    counts_before = _daily_log_stats(store).select(
        "log_table", "log_date", F.col("rows").alias("rows_before")
    )
    maintenance.expire_logs(store, as_of, retention_days)
    retained_count = F.zeroifnull("rows")
    return counts_before.join(
        _daily_log_stats(store), ["log_table", "log_date"], "left"
    ).select(
        "log_table",
        "log_date",
        retained_count.alias("rows_kept"),
        (F.col("rows_before") - retained_count).alias("rows_deleted"),
        F.col("oldest").alias("oldest_kept"),
    )


def _ingest(
    spark: SparkSession, data_dir: str, feed: Feed, as_of: datetime
) -> DataFrame:
    responses = read_table(spark, data_dir, schemas.API_RESPONSES)
    watchlist = (
        read_table(spark, data_dir, schemas.TRACKED_ASSETS) if feed is CANDLES else None
    )
    batch = loading.flatten_responses(feed, responses, watchlist)
    return (
        loading.ingest(scratch_store(spark, data_dir), feed, batch, as_of)
        .rows()
        .drop("id")
    )


def _load_raw(
    spark: SparkSession, data_dir: str, feed: Feed, as_of: datetime
) -> DataFrame:
    batches = {feed: read_batch(spark, data_dir, feed)}
    return loading.load_raw(scratch_store(spark, data_dir), batches, as_of)[feed].rows()


def _load_processed(
    spark: SparkSession, data_dir: str, feed: Feed, as_of: datetime
) -> DataFrame:
    store = scratch_store(spark, data_dir)
    batch = read_batch(spark, data_dir, feed)
    return loading.load_processed(store, feed, batch, as_of).rows().drop("id")


def _daily_log_stats(store: Store) -> DataFrame:
    """Return the row count and earliest timestamp per audit log and day, as of this call."""
    timestamps = union_all(
        store.read(spec).select(
            F.lit(spec.name).alias("log_table"), F.col(spec.time_column).alias("time")
        )
        for spec in schemas.LOG_TABLES
    )
    return timestamps.groupBy("log_table", F.to_date("time").alias("log_date")).agg(
        F.count("*").alias("rows"), F.min("time").alias("oldest")
    )
