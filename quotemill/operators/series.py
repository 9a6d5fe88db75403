"""Skew-resistant window functions over ordered series.

A window partitioned by coin sends all of a coin's rows to one task, and one coin can account for
a third of a table. ``Series`` detects such skewed keys by sampling and splits them into chunks
that are processed in parallel. Sampling only determines the split points; results are exact
wherever they fall. Other keys are not split and cost no more than with a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Chunks are a fraction of an average shuffle partition, with a minimum size to limit task overhead.
CHUNKS_PER_PARTITION = 8
MIN_CHUNK_ROWS_SETTING = "spark.quotemill.series.minChunkRows"
MIN_CHUNK_ROWS = 50_000
# Bounds the data that is collected and broadcast. Chunk size grows to stay within this limit.
MAX_SPLIT_POINTS = 50_000
# Sampled rows per chunk: enough to keep chunks evenly sized and their overlaps relatively small.
MIN_SAMPLES = 32
SAMPLES_PER_OVERLAP = 8

_CHUNK = "_chunk"
_REPLICATED_TO = "_lent_to"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class _SplitPoints:
    """Split points for skewed series, as sort keys: structs of the key and ordering columns.

    Attributes:
        applies: Whether a row belongs to a series that is split.
        tree: The split points as a binary search tree: one literal array per level, root first.
        margin_starts: For each split point, a sort key at least ``reach`` rows before it.
        margin_ends: For each split point, a sort key at least ``reach`` rows after it.
    """

    applies: Column
    tree: Sequence[Column]
    margin_starts: Column
    margin_ends: Column


@dataclass(frozen=True)
class Series:
    """Window partitioning and ordering, with split points for skewed keys.

    Attributes:
        keys: The columns that identify a series.
        order: Columns that define a deterministic ascending order within a series.
        reach: Maximum number of rows a window may look back or ahead.
        cuts: The split points, or ``None`` if no series needs splitting.
    """

    keys: Sequence[str]
    order: Sequence[str]
    reach: int
    cuts: _SplitPoints | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int = 1
    ) -> Series:
        """Build a ``Series`` by sampling ``df``. This scans it, so it should be cheap to read."""
        return cls(
            keys,
            order,
            reach,
            _find_split_points(df.select(*keys, *order), keys, order, reach),
        )

    def chunked(self, df: DataFrame) -> DataFrame:
        """Add a chunk ID to each row, so that subsequent operations share one shuffle.

        The ID is the number of split points before the chunk; each tree level contributes one bit.
        """
        if not self.cuts or _CHUNK in df.columns:
            return df
        node = F.col(_CHUNK)
        df = df.withColumns({_CHUNK: F.lit(0), "_is_long": self.cuts.applies})
        for level in self.cuts.tree:
            is_after_split = F.col("_is_long") & (F.get(level, node) < self._place())
            df = df.withColumn(
                _CHUNK, 2 * node + F.when(is_after_split, 1).otherwise(0)
            )
        return df.drop("_is_long")

    def with_neighbours(
        self, df: DataFrame, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> DataFrame:
        """Add window columns that look at most ``reach`` rows back or ahead.

        ``df`` must contain the rows passed to ``of``, though its columns may differ. Rows near a
        split point are replicated to the adjacent chunk, and the replicas are dropped afterwards.
        """
        window_columns = dict(build_columns(self._window()))
        if not self.cuts:
            return df.withColumns(window_columns)

        chunk, sort_key = F.col(_CHUNK), self._place()
        chunk_offsets = (
            F.when(~self.cuts.applies, F.lit([0]))
            .when(sort_key > F.get(self.cuts.margin_starts, chunk), F.lit([0, 1]))
            .when(sort_key <= F.get(self.cuts.margin_ends, chunk - 1), F.lit([0, -1]))
            .otherwise(F.lit([0]))
        )
        return (
            self.chunked(df)
            .withColumn(_REPLICATED_TO, F.explode(chunk_offsets))
            .withColumn(_CHUNK, chunk + F.col(_REPLICATED_TO))
            .withColumns(window_columns)
            .filter(F.col(_REPLICATED_TO) == 0)
            .select(*df.columns, *window_columns)
        )

    def with_running_totals(
        self, df: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add a per-series cumulative sum for each named amount. Amounts must be non-null."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        chunk_sums = {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }
        if not self.cuts:
            return df.withColumns(chunk_sums)

        chunked_df = self.chunked(df)
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(_CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Safe to broadcast: one row per chunk of a split series, at most 2 * MAX_SPLIT_POINTS.
        offsets_df = (
            chunked_df.filter(self.cuts.applies)
            .groupBy(*self.keys, _CHUNK)
            .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
            .select(
                F.struct(*self.keys, _CHUNK).alias("_place"),
                F.struct(*[F.sum(n).over(preceding).alias(n) for n in amounts]).alias(
                    "_carried"
                ),
            )
        )
        return (
            chunked_df.withColumns(
                {**chunk_sums, "_place": F.struct(*self.keys, _CHUNK)}
            )
            .join(F.broadcast(offsets_df), "_place", "left")
            .withColumns(
                {n: F.col(n) + F.coalesce(f"_carried.{n}", F.lit(0)) for n in amounts}
            )
            .select(*df.columns, *amounts)
        )

    def _place(self) -> Column:
        return F.struct(*self.keys, *self.order)

    def _window(self) -> WindowSpec:
        partition_columns = [*self.keys, _CHUNK] if self.cuts else self.keys
        return Window.partitionBy(*partition_columns).orderBy(*self.order)


def _find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int
) -> _SplitPoints | None:
    """Choose split points at regular intervals in each key's sample.

    The sample is a subset of the data, so an overlap of ``reach`` sampled rows always covers at
    least ``reach`` input rows.
    """
    total_rows = df.count()
    chunk_rows = _target_chunk_rows(df.sparkSession, total_rows)
    if total_rows <= chunk_rows:
        return None

    samples_per_chunk = max(MIN_SAMPLES, SAMPLES_PER_OVERLAP * reach)
    sort_key = F.struct(*keys, *order)
    window = Window.partitionBy(*keys).orderBy(*order)
    split_rows = (
        df.sample(min(1.0, samples_per_chunk / chunk_rows), seed=0)
        .select(
            sort_key.alias("cut"),
            F.lag(sort_key, reach).over(window).alias("start"),
            F.lead(sort_key, reach).over(window).alias("end"),
            F.row_number().over(window).alias("sample_no"),
            F.xxhash64(*keys).alias("series"),
        )
        .filter((F.col("sample_no") % samples_per_chunk == 0) & F.isnotnull("end"))
        .orderBy("cut")
        .limit(MAX_SPLIT_POINTS)
        .select(
            "series",
            *[F.to_json(name, _JSON_OPTIONS) for name in ("cut", "start", "end")],
        )
        .collect()
    )
    if not split_rows:
        return None

    def to_array(json_rows: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(json_rows)}]"), ArrayType(df.schema), _JSON_OPTIONS
        )

    hashes, split_points, starts, ends = zip(*split_rows)
    strides = [2**height for height in reversed(range(len(split_points).bit_length()))]
    tree = [to_array(split_points[stride - 1 :: 2 * stride]) for stride in strides]
    return _SplitPoints(
        F.xxhash64(*keys).isin(set(hashes)), tree, to_array(starts), to_array(ends)
    )


def _target_chunk_rows(spark: SparkSession, total_rows: int) -> float:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = min(num_partitions * CHUNKS_PER_PARTITION, 0.9 * MAX_SPLIT_POINTS)
    return max(
        total_rows / num_chunks,
        int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(MIN_CHUNK_ROWS))),
    )
