"""Incremental data quality checks that cover the entire market tables without a full scan.

Violation counts are stored per day and recomputed for days that any job has modified since. Keys
include the timestamp, so duplicates never span two days and the daily counts sum to exact totals.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from quotemill import schemas
from quotemill.analytics import quality
from quotemill.plans.audit import format_error, single_row
from quotemill.plans.writes import upsert
from quotemill.sources.store import Store, Table

logger = logging.getLogger(__name__)


def check_quality(store: Store, run_id: str, as_of: datetime) -> dict[str, int | bool]:
    """Store and return the quality report. If a check raises, store the error and return ``{}``.

    Check errors and failed checks do not raise. A rerun overwrites the result for its ``run_id``.
    """
    try:
        report, error = current_report(store, as_of).first().asDict(), None
        logger.log(
            logging.INFO if report["passed"] else logging.WARNING, "quality: %s", report
        )
    except Exception as exc:
        report, error = {}, format_error(exc)
        logger.warning("the quality checks could not be run: %s", error)
    table = store.table(schemas.QUALITY_LOG)
    result_df = single_row(
        table, run_id=run_id, as_of=as_of, error_message=error, **report
    )
    upsert(table, result_df).commit()
    return report


def current_report(store: Store, as_of: datetime) -> DataFrame:
    """Incrementally compute the equivalent of ``quality_report`` for the current market tables."""
    raw = store.table(schemas.RAW_MARKET)
    market = store.table(schemas.PROCESSED_MARKET)
    duplicates = _refresh_counts(
        store.table(schemas.DAILY_DUPLICATES), raw, quality.repeats_by_day
    )
    violations = _refresh_counts(
        store.table(schemas.DAILY_VIOLATIONS), market, quality.faults_by_day
    )
    latest = store.table(schemas.LATEST_SNAPSHOTS)
    snapshots = market.read(latest.pending(market)).unionByName(
        latest.read(), allowMissingColumns=True
    )
    return quality.summarize_quality_counts(
        duplicates, violations, quality.flag_stale_coins(snapshots, as_of)
    )


def _refresh_counts(
    target: Table, source: Table, count_by_day: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    pending_days = target.pending(source)
    if pending_days != []:
        upsert(target, count_by_day(source.read(pending_days))).commit(
            progress=source.version.number
        )
    return target.read()
