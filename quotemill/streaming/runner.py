"""Start streaming queries that write micro-batches to a store.

These streams have no watermark, because late data must update its table regardless of age.
Checkpoints are kept inside the store, so starting a stream on the same store resumes it.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.schemas import TableSpec
from quotemill.session import cached
from quotemill.sources.files import Location
from quotemill.sources.store import Change, Store, Table


def checkpoint_location(store: Store, name: str) -> Location:
    """Return the checkpoint location of the named stream."""
    return store.folder / f"streams/{name}"


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``on_batch`` for each micro-batch, with at-least-once semantics.

    If ``every`` is a trigger interval such as ``"1 hour"``, the stream keeps running. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", str(checkpoint_location(store, name)))
        .trigger(**trigger)
        .start()
    )


def start_merge_stream(
    stream_df: DataFrame,
    store: Store,
    spec: TableSpec,
    merge: Callable[[Table, DataFrame], Change],
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into a table exactly once, applying ``pre_aggregate`` first if given.

    The batch ID is committed atomically with the data, so a replayed batch is detected and skipped.
    """
    if (
        store.table(spec).version.progress >= 0
        and not checkpoint_location(store, spec.name).exists()
    ):
        raise RuntimeError(
            f"{spec.name} follows the store's own loads, or lost its checkpoint"
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = store.table(spec)
        if batch_id < table.version.progress:
            raise RuntimeError(
                f"{spec.name} is ahead of its stream; was the checkpoint lost?"
            )
        if batch_id == table.version.progress:
            # Force evaluation: a stateful stream saves its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        incoming_df = pre_aggregate(batch_df) if pre_aggregate else batch_df
        # Cache for partitioned tables: the merge takes an extra pass to find affected partitions.
        with cached(incoming_df) if spec.time_column else nullcontext():
            merge(table, incoming_df).commit(progress=batch_id)

    return start_stream(stream_df, store, spec.name, merge_batch, every)
