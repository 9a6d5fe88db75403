"""Load batches into the raw and processed layers.

Each batch is parsed and validated once, against its feed rules and table constraints, and then
cached. Both layers insert only new keys, so loads are idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill import feeds, schemas
from quotemill.feeds import Feed
from quotemill.functions.times import timestamp_lit
from quotemill.operators.constraints import fit
from quotemill.operators.frames import any_of, first_per_key, union_all
from quotemill.operators.validation import (
    SPIKE_LABEL,
    is_spike,
    missing_columns,
    true_condition_names,
)
from quotemill.plans.writes import FEW_PERIODS, append_new, filter_new_rows, with_ids
from quotemill.session import background_jobs, cached
from quotemill.sources import payloads
from quotemill.sources.store import Change, Store, partition_column

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch cast to its target schema, with validation statistics collected in a single pass.

    Attributes:
        feed: The feed that the batch belongs to.
        rows: All rows. Rejected rows include their ``failed_rules`` and original ``record``.
        periods: The partition dates of the valid rows.
        rejected_days: The fetch dates of the rejected rows.
        rejected_rows: The number of rejected rows.
    """

    feed: Feed
    rows: DataFrame
    periods: list[date]
    rejected_days: list[date]
    rejected_rows: int

    @property
    def valid(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.filter(F.isnull("record")).drop("failed_rules", "record")

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows, as received, with the rules that they violate."""
        return self.rows.filter(F.isnotnull("record")).select(
            F.lit(self.feed.name).alias("feed"),
            "row_id",
            "fetched_at",
            "failed_rules",
            "record",
        )

    @property
    def delivery(self) -> list[str]:
        """The columns that identify and order the source responses."""
        return [
            name for name in ("fetched_at", "response_id") if name in self.rows.columns
        ]


def flatten_responses(
    feed: Feed, df: DataFrame, watchlist: DataFrame | None
) -> DataFrame:
    """Flatten one feed's captured responses into a batch. The watchlist only filters candles."""
    flatteners = {
        feeds.MARKET: payloads.market_items,
        feeds.CANDLES: partial(payloads.candle_items, watchlist=watchlist),
        feeds.SENTIMENT: payloads.sentiment_items,
    }
    # Row IDs are deterministic across replays and ascending within a response.
    row_id = F.shiftright(F.xxhash64("response_id"), 1) + F.col("item_no")
    return flatteners[feed](df).withColumn("row_id", row_id)


@contextmanager
def screened(
    batches: Mapping[Feed, DataFrame], as_of: datetime
) -> Iterator[list[ValidatedBatch]]:
    """Validate batches and keep them cached until the context exits."""
    spark = next(iter(batches.values())).sparkSession
    with ExitStack() as stack:

        def validate_batch(feed: Feed) -> ValidatedBatch:
            return _profile_batch(
                feed,
                stack.enter_context(
                    cached(_cast_and_validate(batches[feed], feed, as_of))
                ),
            )

        with background_jobs(spark) as submit:
            futures = [submit(validate_batch, feed) for feed in batches]
        yield [future.result() for future in futures]


def stage_raw(store: Store, batch: ValidatedBatch, as_of: datetime) -> Change:
    """For each new key, stage all of its valid rows from the earliest response that has any."""
    table = store.table(batch.feed.raw)
    # Spark pushes the rank limit into each task, so few rows from later responses are shuffled.
    response_rank = F.rank().over(
        Window.partitionBy(*table.spec.key).orderBy(*batch.delivery)
    )
    earliest_df = batch.valid.withColumn("turn", response_rank).filter(
        F.col("turn") == 1
    )
    raw_df = earliest_df.withColumns(
        {"id": F.col("row_id"), table.spec.stamp: timestamp_lit(as_of)}
    )
    return _stage_new_keys(table, raw_df, batch.periods)


def stage_processed(store: Store, batch: ValidatedBatch) -> Change:
    """Stage the earliest received valid row for each new key."""
    table = store.table(batch.feed.processed)
    deduped_df = first_per_key(batch.valid, table.spec.key, [*batch.delivery, "row_id"])
    return _stage_new_keys(table, with_ids(table, deduped_df), batch.periods)


def stage_rejected(
    store: Store, batches: Sequence[ValidatedBatch], as_of: datetime
) -> Change:
    """Stage the rejected rows that are not already quarantined."""
    rejected_df = union_all(batch.rejected for batch in batches)
    days = {day for batch in batches for day in batch.rejected_days}
    table = store.table(schemas.REJECTED_ROWS)
    return append_new(
        table, rejected_df.withColumn(table.spec.stamp, timestamp_lit(as_of)), days
    )


def load_raw(
    store: Store, batches: Mapping[Feed, DataFrame], as_of: datetime
) -> dict[Feed, Change]:
    """Validate batches and append their new keys to the raw layer."""
    with screened(batches, as_of) as validated, background_jobs(store.spark) as submit:
        futures = {
            batch.feed: submit(stage_raw, store, batch, as_of) for batch in validated
        }
        return {feed: future.result().commit() for feed, future in futures.items()}


def load_processed(
    store: Store, feed: Feed, batch: DataFrame, as_of: datetime
) -> Change:
    """Validate and clean a batch, and append its new keys to the processed layer."""
    with screened({feed: batch}, as_of) as (validated,):
        return stage_processed(store, validated).commit()


def ingest(store: Store, feed: Feed, batch: DataFrame, as_of: datetime) -> Change:
    """Load a batch into both layers and quarantine rejected rows. Return the processed write."""
    with screened({feed: batch}, as_of) as (validated,), background_jobs(
        store.spark
    ) as submit:
        rejected_future = submit(stage_rejected, store, [validated], as_of)
        raw_future = submit(stage_raw, store, validated, as_of)
        processed_future = submit(stage_processed, store, validated)
        rejected_future.result().commit()
        raw_future.result().commit()
        return processed_future.result().commit()


def to_common_schema(
    feed: Feed, df: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Project a feed's stored rows onto a schema shared by all feeds, so they can be unioned."""
    return df.select(
        F.lit(feed.name).alias("feed"),
        *extra_columns,
        (F.col(feed.entity) if feed.entity else F.lit("")).alias("entity"),
        F.col(feed.processed.time_column).alias("event_time"),
        "source",
        F.col(feed.reading).cast(schemas.PRICE).alias("reading"),
    )


def _stage_new_keys(table: Table, df: DataFrame, periods: list[date]) -> Change:
    """Stage the rows with new keys. Assumes ``df`` has just been shuffled by key."""
    return table.stage(
        filter_new_rows(table, df, periods), rebalance=len(periods) > FEW_PERIODS
    )


def _cast_and_validate(batch: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Cast and validate every row. A batch without response metadata counts as one response."""
    record = F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"})
    defaults = {"fetched_at": timestamp_lit(as_of), "row_id": F.xxhash64(record)}
    input_df = batch.withColumns(
        {n: v for n, v in defaults.items() if n not in batch.columns}
    )
    cast_result = fit(input_df.drop("id", feed.processed.stamp), feed.processed, as_of)

    missing = missing_columns(batch, feed)
    if missing:
        violations = {f"missing_{name}": F.lit(True) for name in missing}
    else:
        violations = {
            rule.name: rule.is_broken(cast_result.values) for rule in feed.rules
        }
        for (kind, name), is_violated in cast_result.faults.items():
            if kind == "overflow":
                violations[f"overflow_{name}"] = is_violated
            elif kind == "not_null" and name not in feed.measures:
                violations[f"null_{name}"] = is_violated

    is_rejected = any_of(violations.values())
    return cast_result.select(
        *[
            name
            for name in ("fetched_at", "response_id", "row_id")
            if name in input_df.columns
        ],
        F.when(is_rejected, true_condition_names(violations)).alias("failed_rules"),
        F.when(is_rejected, record).alias("record"),
    )


def _profile_batch(feed: Feed, df: DataFrame) -> ValidatedBatch:
    is_valid = F.isnull("record")
    stats_df = df.agg(
        F.collect_set(F.when(is_valid, partition_column(feed.processed))),
        F.collect_set(F.when(~is_valid, partition_column(schemas.REJECTED_ROWS))),
        F.count_if(~is_valid),
        F.count_if(
            is_spike(F.col(feed.spike_measure)) if feed.spike_measure else F.lit(False)
        ),
    )
    periods, rejected_days, rejected_count, spike_count = stats_df.first()
    if spike_count:
        logger.warning("%s: %d rows", SPIKE_LABEL, spike_count)
    return ValidatedBatch(feed, df, periods, rejected_days, rejected_count)
