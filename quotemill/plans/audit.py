"""Audit logging: one row per pipeline stage in a run, and one per feed poll."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.times import timestamp_lit
from quotemill.plans.writes import append_new, upsert, with_ids
from quotemill.session import cached
from quotemill.sources.payloads import deduplicate_calls, aggregate_polls
from quotemill.sources.store import Change, Store, Table, distinct_partitions

logger = logging.getLogger(__name__)


@dataclass
class StageOutcome:
    """Metrics and error state that a stage updates as it runs. Logged even on failure."""

    rows_processed: int = 0
    rows_rejected: int = 0
    error: str | None = None
    _spells: list[tuple[float, float]] = field(default_factory=list)

    @contextmanager
    def working(self) -> Iterator[None]:
        """Count the time spent in a block, on any thread, towards this stage's duration."""
        start = time.monotonic()
        try:
            yield
        finally:
            self._spells.append((start, time.monotonic()))

    @property
    def seconds(self) -> float:
        """Wall-clock time during which at least one of the stage's jobs was running."""
        total = latest_end = 0.0
        for start, end in sorted(self._spells):
            total += max(0.0, end - max(start, latest_end))
            latest_end = max(latest_end, end)
        return total


class RunLog:
    """Writes the audit rows for one run attempt, incrementing the last stored attempt number.

    If no ``run_id`` is given, a new one is generated and the log lookup is skipped. With ``once``,
    a stage and status pair that is already logged is not written again, so replaying a micro-batch
    does not create duplicate entries.
    """

    def __init__(
        self, store: Store, run_id: str | None, as_of: datetime, once: bool = False
    ):
        self._store = store
        self.run_id = run_id or str(uuid4())
        self._as_of = as_of
        self._began = time.monotonic()
        prior_entries = []
        if run_id:
            prior_entries = (
                self.rows().groupBy("stage", "status").agg(F.max("attempt")).collect()
            )
        self._skipped = {(stage, status) for stage, status, _ in prior_entries if once}
        self.attempt = 1 + max(
            (attempt or 1 for _, _, attempt in prior_entries), default=0
        )

    @property
    def elapsed_seconds(self) -> float:
        """Seconds since this attempt started."""
        return time.monotonic() - self._began

    def rows(self) -> DataFrame:
        """Return the stored audit rows for all attempts of this run."""
        return self._store.read(schemas.RUN_LOG).filter(F.col("run_id") == self.run_id)

    @contextmanager
    def stage(
        self, name: str, fatal: bool = True, begun: StageOutcome | None = None
    ) -> Iterator[StageOutcome]:
        """Time a block and log its outcome. Exceptions are re-raised only if ``fatal``.

        Pass an existing outcome as ``begun`` if the stage's jobs were started before the block.
        """
        outcome = begun or StageOutcome()
        try:
            with outcome.working():
                yield outcome
        except Exception as error:
            logger.error("run %s: stage %s failed: %s", self.run_id, name, error)
            outcome.error = format_error(error)
            self._append(name, outcome)
            if fatal:
                raise
        else:
            self._append(name, outcome)

    def _append(self, stage: str, outcome: StageOutcome) -> None:
        status = "failed" if outcome.error else "success"
        if (stage, status) in self._skipped:
            return
        table = self._store.table(schemas.RUN_LOG)
        entry_df = single_row(
            table,
            run_id=self.run_id,
            attempt=self.attempt,
            stage=stage,
            status=status,
            rows_processed=outcome.rows_processed,
            rows_rejected=outcome.rows_rejected,
            execution_time=outcome.seconds,
            error_message=outcome.error,
            run_time=self._as_of + timedelta(seconds=self.elapsed_seconds),
        )
        table.append(
            entry_df.withColumn("id", F.xxhash64("run_id", "attempt", "stage"))
        )


def log_requests(store: Store, decoded: Iterable[DataFrame]) -> Change:
    """Upsert a request log entry for each poll in the decoded responses.

    Deduplicated calls are stored, so an entry is the same regardless of how its responses were
    split across batches.
    """
    log_table = store.table(schemas.REQUEST_LOG)
    calls_table = store.table(schemas.REQUEST_CALLS)
    with cached(deduplicate_calls(decoded)) as calls_df:
        days = distinct_partitions(calls_df, calls_table.spec)
        append_new(calls_table, calls_df, days).commit()
        polls_df = aggregate_polls(
            calls_table.read(days).join(calls_df, ["api_name", "fetched_at"], "semi")
        )
        return upsert(log_table, with_ids(log_table, polls_df), days).commit()


def single_row(table: Table, **values: object) -> DataFrame:
    """Build a single-row DataFrame for ``table``. Unspecified columns are null."""
    columns = []
    for name, dtype in table.spec.columns.items():
        value = values.get(name)
        literal = (
            timestamp_lit(value)
            if isinstance(value, datetime)
            else F.lit(value).cast(dtype)
        )
        columns.append(literal.alias(name))
    return table.spark.range(0, 1, numPartitions=1).select(*columns)


def format_error(error: Exception) -> str:
    """Format an exception as ``<type>: <message>`` for logging."""
    return f"{type(error).__name__}: {error}"
