"""Hourly pipeline: load captured responses, refresh the marts and run data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.feeds import FEEDS, Feed
from quotemill.functions.times import as_utc, utc_now
from quotemill.plans import audit, loading
from quotemill.plans.audit import RunLog, StageOutcome
from quotemill.plans.refresh import refresh_marts
from quotemill.plans.verdicts import check_quality
from quotemill.session import background_jobs, cached
from quotemill.sources.dataset import read_table
from quotemill.sources.payloads import decode_feed_responses
from quotemill.sources.store import Change, Store


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load.

    Attributes:
        raw_rows: Rows appended to the raw layer, by feed name.
        processed_rows: Rows appended to the processed layer, by feed name.
        rejected_rows: Rows rejected across all feeds.
    """

    raw_rows: dict[str, int]
    processed_rows: dict[str, int]
    rejected_rows: int


@dataclass(frozen=True)
class RunSummary:
    """Summary of one run. ``quality`` holds the data quality report, if one could be generated."""

    run_id: str
    started_at: datetime
    loaded: LoadCounts
    marts_refreshed: bool
    quality: dict[str, int | bool]
    elapsed_seconds: float

    @property
    def quality_passed(self) -> bool | None:
        """Whether the quality checks passed, or ``None`` if they did not run."""
        return self.quality.get("passed")


def hourly_run(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    run_id: str | None = None,
    as_of: datetime | None = None,
    history_dir: str | None = None,
    incremental: bool = True,
) -> RunSummary:
    """Process the responses and the watchlist in ``input_dir`` into the store in ``store_dir``.

    Loads are idempotent, so a failed run can be retried without creating duplicates.
    """
    return process_responses(
        Store(spark, store_dir, history_dir),
        read_table(spark, input_dir, schemas.API_RESPONSES),
        read_table(spark, input_dir, schemas.TRACKED_ASSETS),
        run_id,
        as_utc(as_of or utc_now()),
        incremental,
    )


def process_responses(
    store: Store,
    responses_df: DataFrame,
    watchlist: DataFrame,
    run_id: str | None,
    as_of: datetime,
    incremental: bool = True,
    log_once: bool = False,
) -> RunSummary:
    """Log the requests, load all feeds, refresh the marts and run data quality checks.

    A feed without a usable response loads no rows. A failed load raises. A failed refresh is
    logged and the run continues, and the stored quality result is advisory. If ``incremental`` is
    false, the marts are fully recomputed even if their inputs are unchanged.
    """
    store.create_missing(schemas.STORED_TABLES)
    log = RunLog(store, run_id, as_of, once=log_once)
    with log.stage(schemas.FULL_PIPELINE) as pipeline_outcome, ExitStack() as stack:
        decoded = [
            stack.enter_context(cached(df))
            for df in decode_feed_responses(responses_df)
        ]
        submit = stack.enter_context(background_jobs(store.spark))
        request_log_future = submit(audit.log_requests, store, decoded)
        batches = {
            feed: loading.flatten_responses(feed, df, watchlist)
            for feed, df in zip(FEEDS, decoded)
        }
        counts = load_batches(store, batches, log, as_of)
        pipeline_outcome.rows_processed = sum(counts.processed_rows.values())
        pipeline_outcome.rows_rejected = counts.rejected_rows

        quality_future = submit(check_quality, store, log.run_id, as_of)
        with log.stage(schemas.BUILD_ANALYTICS, fatal=False) as refresh:
            refresh_marts(store, as_of, incremental)
        pipeline_outcome.error = refresh.error
        request_log_future.result()
    return RunSummary(
        log.run_id,
        as_of,
        counts,
        not refresh.error,
        quality_future.result(),
        log.elapsed_seconds,
    )


def load_batches(
    store: Store, batches: Mapping[Feed, DataFrame], log: RunLog, as_of: datetime
) -> LoadCounts:
    """Run and log the raw and processed load stages.

    All tables are written concurrently but committed in order, raw before processed. Appends
    committed before a failure are not rolled back.
    """
    processed_outcome = StageOutcome()

    def stage_processed(batch: loading.ValidatedBatch) -> Change:
        with processed_outcome.working():
            return loading.stage_processed(store, batch)

    with ExitStack() as stack:
        with log.stage(schemas.LOAD_RAW) as raw_outcome:
            validated = stack.enter_context(loading.screened(batches, as_of))
            submit = stack.enter_context(background_jobs(store.spark))
            raw_futures = {
                b.feed: submit(loading.stage_raw, store, b, as_of) for b in validated
            }
            processed_futures = {b.feed: submit(stage_processed, b) for b in validated}
            loading.stage_rejected(store, validated, as_of).commit()
            raw_rows = _commit_in_order(raw_futures, raw_outcome)
        with log.stage(schemas.LOAD_PROCESSED, begun=processed_outcome):
            processed_outcome.rows_rejected = sum(
                batch.rejected_rows for batch in validated
            )
            processed_rows = _commit_in_order(processed_futures, processed_outcome)
    return LoadCounts(raw_rows, processed_rows, processed_outcome.rows_rejected)


def _commit_in_order(
    futures: Mapping[Feed, Future[Change]], outcome: StageOutcome
) -> dict[str, int]:
    counts = {}
    for feed, future in futures.items():
        counts[feed.name] = future.result().commit().row_count
        outcome.rows_processed += counts[feed.name]
    return counts
