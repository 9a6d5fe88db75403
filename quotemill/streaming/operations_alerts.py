"""Operational alerts: failing APIs and unfinished pipeline runs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.analytics.marts import count_status
from quotemill.functions.times import HOUR, hour_start, timestamp_lit
from quotemill.plans.writes import upsert
from quotemill.schemas import (
    BOOLEAN,
    LOAD_RAW,
    LONG,
    SECONDS,
    TEXT,
    TIMESTAMP,
    FULL_PIPELINE,
    TableSpec,
)
from quotemill.sources.store import (
    Change,
    Store,
    Table,
    partition_for_day,
    distinct_partitions,
)
from quotemill.streaming.runner import start_merge_stream

# A window raises an alert when at least this many calls failed and the failure rate exceeds 50%.
MIN_FAILED_CALLS = 3

API_WINDOWS = TableSpec(
    "alert_api_periods",
    {
        "api_name": TEXT,
        "period_start": TIMESTAMP,
        "calls": LONG,
        "failed_calls": LONG,
        "max_duration": SECONDS,
        "alert": BOOLEAN,
    },
    key=("api_name", "period_start"),
    time_column="period_start",
    period="month",
)
# Unfinished load attempts, plus all finish events, which are kept to match late-arriving attempts.
RUN_EVENTS = TableSpec(
    "alert_run_events",
    {"run_id": TEXT, "run_time": TIMESTAMP, "is_finish": BOOLEAN},
    key=("run_id", "run_time", "is_finish"),
    time_column="run_time",
    period="week",
)


def start_api_alerts(
    request_log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Stream calls, failures and max latency per API over 1-hour windows sliding by 15 minutes."""
    return start_merge_stream(
        _aggregate_api_windows(request_log), store, API_WINDOWS, upsert, every=every
    )


def start_unfinished_runs(
    run_log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks load attempts whose run did not succeed within one hour."""
    return start_merge_stream(
        _extract_run_events(run_log), store, RUN_EVENTS, _merge_run_events, every=every
    )


def update_api_alerts(
    store: Store, request_log: Table, days: list[date] | None
) -> Change:
    """Recompute and stage the windows that overlap ``days``, since log entries can be corrected."""
    table = store.table(API_WINDOWS)
    if days is None:
        return table.stage(_aggregate_api_windows(request_log.read()))
    days_to_read = {
        day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)
    }
    window_start = F.col("period_start")
    overlaps_days = F.to_date(window_start).isin(days) | F.to_date(
        window_start + F.lit(HOUR)
    ).isin(days)
    windows = _aggregate_api_windows(request_log.read(days_to_read)).filter(
        overlaps_days
    )
    return upsert(
        table, windows, {partition_for_day(API_WINDOWS, day) for day in days_to_read}
    )


def update_unfinished_runs(
    store: Store, run_log: Table, days: list[date] | None
) -> Change:
    """Stage an idempotent update of the run events from the log entries in ``days``."""
    return _merge_run_events(
        store.table(RUN_EVENTS), _extract_run_events(run_log.read(days))
    )


def unfinished_runs(store: Store, as_of: datetime) -> DataFrame:
    """Return the unfinished attempts that have reached their one-hour deadline by ``as_of``."""
    attempts = store.read(RUN_EVENTS).filter(~F.col("is_finish"))
    return attempts.filter(F.col("run_time") <= timestamp_lit(as_of - HOUR)).select(
        "run_id",
        F.col("run_time").alias("raw_loaded_at"),
        (F.col("run_time") + F.lit(HOUR)).alias("deadline"),
    )


def _aggregate_api_windows(request_log: DataFrame) -> DataFrame:
    call_count = F.count("*")
    failure_count = count_status("failed")
    return (
        request_log.groupBy("api_name", F.window("timestamp", "1 hour", "15 minutes"))
        .agg(
            call_count.alias("calls"),
            failure_count.alias("failed_calls"),
            F.max("duration").alias("max_duration"),
            (
                (failure_count >= MIN_FAILED_CALLS) & (2 * failure_count > call_count)
            ).alias("alert"),
        )
        .withColumn("period_start", F.col("window.start"))
    )


def _extract_run_events(run_log: DataFrame) -> DataFrame:
    is_finish = (F.col("stage") == FULL_PIPELINE) & (F.col("status") == "success")
    return run_log.filter((F.col("stage") == LOAD_RAW) | is_finish).select(
        "run_id", "run_time", is_finish.alias("is_finish")
    )


def _merge_run_events(table: Table, arrived: DataFrame) -> Change:
    run_time = F.col("run_time")
    time_bounds = F.explode(
        F.array(run_time - F.lit(HOUR), run_time + F.lit(HOUR))
    ).alias("run_time")
    partitions = distinct_partitions(arrived.select(time_bounds), table.spec)
    events = table.read(partitions).unionByName(arrived).distinct()
    finish_events = events.filter("is_finish")

    # Match each attempt only against the last finish in its clock hour and the first in the next.
    # Those two are sufficient and avoid a many-to-many join for runs with many retries.
    hourly_finishes = (
        finish_events.withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy(
            "run_id",
            F.timestamp_add("HOUR", -F.col("back"), hour_start(run_time)).alias("hour"),
        )
        .agg(
            F.max(F.when(F.col("back") == 0, run_time)).alias("last_in_hour"),
            F.min(F.when(F.col("back") == 1, run_time)).alias("first_in_next"),
        )
    )
    is_finished = (F.col("last_in_hour") >= run_time) | (
        F.col("first_in_next") <= run_time + F.lit(HOUR)
    )
    unfinished_attempts = (
        events.filter(~F.col("is_finish"))
        .withColumn("hour", hour_start(run_time))
        .join(hourly_finishes, ["run_id", "hour"], "left")
        .filter(~is_finished.eqNullSafe(True))
        .select(*events.columns)
    )
    return table.stage(
        finish_events.unionByName(unfinished_attempts), replacing=partitions
    )
