"""Operational reports on API feeds and pipeline runs, built from the audit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.marts import count_status
from quotemill.operators.runs import label_runs
from quotemill.schemas import LOAD_PROCESSED, LOAD_RAW, FULL_PIPELINE

# Fewer consecutive failed calls than this are treated as transient errors.
MIN_OUTAGE_CALLS = 3


def api_outages(request_log: DataFrame, min_calls: int = MIN_OUTAGE_CALLS) -> DataFrame:
    """Find each API's streaks of failed calls. ``recovered_at`` is null for ongoing outages."""
    streaks = label_runs(request_log, ["api_name"], ["timestamp", "id"], ["status"])
    return streaks.filter(
        (F.col("status") == "failed") & (F.col("length") >= min_calls)
    ).select(
        "api_name",
        F.col("first.id").alias("first_id"),
        F.col("first.timestamp").alias("started_at"),
        F.col("last.timestamp").alias("last_failed_at"),
        F.col("following.timestamp").alias("recovered_at"),
        F.col("length").alias("failed_calls"),
    )


def run_outcomes(run_log: DataFrame) -> DataFrame:
    """Classify each run as ``clean``, ``troubled`` (had failures or retries) or ``incomplete``.

    Duplicate log rows are counted once. Error messages can be very long, so they are hashed before
    deduplication.
    """
    deduped_log = (
        run_log.withColumn("error_message", F.sha2("error_message", 256))
        .drop("id")
        .distinct()
    )
    stage = F.col("stage")
    succeeded = F.col("status") == "success"
    attempts = F.count_if(stage == LOAD_RAW)
    failures = count_status("failed")
    rows_loaded = F.when(
        succeeded & (stage == LOAD_PROCESSED), F.col("rows_processed")
    ).otherwise(0)
    outcome = (
        F.when(~F.bool_or(succeeded & (stage == FULL_PIPELINE)), "incomplete")
        .when((failures > 0) | (attempts > 1), "troubled")
        .otherwise("clean")
    )
    return deduped_log.groupBy("run_id").agg(
        F.min("run_time").alias("first_logged"),
        F.max("run_time").alias("last_logged"),
        attempts.alias("attempts"),
        failures.alias("failed_stages"),
        F.sum(rows_loaded).alias("rows_loaded"),
        outcome.alias("outcome"),
    )


def failure_causes(run_log: DataFrame) -> DataFrame:
    """Count failures, affected runs and failures not resolved by a retry, per stage and cause.

    The cause is the first line of the error message with each digit sequence replaced by ``#``, so
    errors that differ only in ids or timings are grouped together. Duplicate log rows are counted
    once.
    """
    first_line = F.substring_index(F.coalesce("error_message", F.lit("")), "\n", 1)
    failures = (
        run_log.filter(F.col("status") == "failed")
        .withColumn("cause", F.regexp_replace(first_line, "[0-9]+", "#"))
        .withColumn("error_message", F.sha2("error_message", 256))
        .drop("id")
        .distinct()
    )
    successes = (
        run_log.filter(F.col("status") == "success")
        .groupBy("run_id", "stage")
        .agg(F.max("run_time").alias("last_success"))
        # A run with many failures skews the join. Spark only splits the skewed partition if this
        # side is reshuffled.
        .hint("rebalance")
    )
    is_resolved = (F.col("last_success") > F.col("run_time")).eqNullSafe(True)
    return (
        failures.join(successes, ["run_id", "stage"], "left")
        .groupBy("stage", "cause")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("run_id").alias("runs"),
            F.count_if(~is_resolved).alias("unresolved"),
            F.min("run_time").alias("first_seen"),
            F.max("run_time").alias("last_seen"),
        )
    )
