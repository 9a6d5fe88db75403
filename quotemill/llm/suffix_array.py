"""Distributed suffix array construction using the difference-cover algorithm.

Implements DC3 (Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006)
over many strings at once:

1. Sort the symbol triples at positions 1 and 2 modulo 3 (the *sample*) and assign them
   lexicographic names.
2. If the names are not unique, rank the sample by recursing on the strings of names.
3. Merge in the remaining suffixes. Any comparison needs at most two symbols and a sample rank.

Rows keep their original position at every recursion level. At stride ``s``, positions that are
congruent modulo ``s`` form one string, so no renumbering is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.corpus import force_shuffle_join
from quotemill.llm.workspace import Materializer

ROWS_PER_BUCKET = 100_000
# Approximate upper limit on the rows sampled to choose splitters for the merge step.
MAX_SAMPLE_ROWS = 1_000_000

_SAMPLE_ROWS_PER_BUCKET = 32
_POSITION_KEY = ["string_id", "position"]
_TRIPLE_COLUMNS = ["first", "second", "third"]


def assign_lexicographic_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return distinct ``columns`` values with a ``count`` and a positive, order-preserving ``name``.

    Names are non-consecutive and non-deterministic, so materialize the result before using it.
    """
    value_counts = df.groupBy(*columns).count().orderBy(*columns)
    return value_counts.withColumn("name", F.monotonically_increasing_id() + 1)


def rank_suffixes(
    symbols: DataFrame,
    depth: int,
    materialize: Materializer,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Assign each suffix a lexicographic ``rank``; ordering by it yields the suffix array.

    ``symbols`` must have a ``string_id``, a zero-based ``position`` and a positive long ``symbol``.
    Suffixes that share their first ``depth`` symbols are adjacent but arbitrarily ordered. This
    ends the recursion early and lets even identical suffixes be distributed across many tasks.
    """

    def rank_at_stride(symbols: DataFrame, stride: int) -> DataFrame:
        string_window = Window.partitionBy(
            "string_id", F.col("position") % stride
        ).orderBy("position")
        triples = materialize(
            symbols.select(
                *_POSITION_KEY,
                F.expr(f"position div {stride} % 3").alias("residue"),
                F.col("symbol").alias("first"),
                F.lead("symbol", 1, 0).over(string_window).alias("second"),
                F.lead("symbol", 2, 0).over(string_window).alias("third"),
            )
        )
        sample = triples.filter("residue != 0")
        names = materialize(assign_lexicographic_names(sample, _TRIPLE_COLUMNS))
        named_sample = sample.join(force_shuffle_join(names), _TRIPLE_COLUMNS)
        ranks = named_sample.select(*_POSITION_KEY, F.col("name").alias("rank"))
        if (
            3 * stride < depth
            and not names.filter("count > 1 AND third != 0").isEmpty()
        ):
            ranks = rank_at_stride(
                ranks.withColumnRenamed("rank", "symbol"), 3 * stride
            )

        rank = F.coalesce("rank", F.lit(0))
        suffix_keys = triples.join(
            force_shuffle_join(ranks), _POSITION_KEY, "left"
        ).select(
            *_POSITION_KEY,
            "residue",
            "first",
            "second",
            rank.alias("own_rank"),
            F.lead(rank, 1, 0).over(string_window).alias("second_rank"),
            F.lead(rank, 2, 0).over(string_window).alias("third_rank"),
        )
        return _sample_sort_suffixes(materialize(suffix_keys), rows_per_bucket)

    return rank_at_stride(symbols, 1)


def _sample_sort_suffixes(suffixes: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Rank suffixes with a sample sort: range-partition by splitters, then rank each bucket."""
    suffixes = suffixes.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(*_POSITION_KEY), 1)
    )
    splitters = suffixes.sparkSession.sparkContext.broadcast(
        _sample_splitters(suffixes, rows_per_bucket)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = _SortedSuffixes(splitters.value)
        for batch in batches:
            yield batch.append_column("bucket", pa.array(bounds.count_before(batch)))

    def rank_bucket(bucket: pa.Table) -> pa.Table:
        local_ranks = _SortedSuffixes(bucket).count_before(bucket)
        ranks = (bucket["bucket"].to_numpy() << 32) + local_ranks + 1
        return bucket.select(_POSITION_KEY).append_column("rank", pa.array(ranks))

    bucketed = suffixes.mapInArrow(
        assign_buckets, suffixes.withColumn("bucket", F.lit(0).cast("long")).schema
    )
    return bucketed.groupBy("bucket").applyInArrow(
        rank_bucket, "string_id long, position int, rank long"
    )


def _sample_splitters(suffixes: DataFrame, rows_per_bucket: int) -> pa.Table:
    fraction = min(
        _SAMPLE_ROWS_PER_BUCKET / rows_per_bucket,
        MAX_SAMPLE_ROWS / (suffixes.count() + 1),
    )
    sample = suffixes.filter(F.col("lot") < fraction * 2.0**63).toArrow()
    sorted_indices = _SortedSuffixes(sample).count_before(sample).argsort()
    step = max(1, round(min(fraction, 1) * rows_per_bucket))
    return sample.take(sorted_indices[step::step])


class _SortedSuffixes:
    """A suffix index holding one sorted array of comparison keys per pair of residues."""

    def __init__(self, suffixes: pa.Table):
        self._keys = {
            (residue, other_residue): np.sort(
                _comparison_keys(suffixes, residue, other_residue)
            )
            for residue, other_residue in product(range(3), repeat=2)
        }

    def count_before(self, probes: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Count the indexed suffixes that sort before each row of ``probes``."""
        counts = np.zeros(len(probes), np.int64)
        probe_residues = probes["residue"].to_numpy()
        for (residue, other_residue), keys in self._keys.items():
            counts[probe_residues == other_residue] += keys.searchsorted(
                _comparison_keys(probes, other_residue, residue)
            )
        return counts


def _comparison_keys(
    suffixes: pa.Table | pa.RecordBatch, residue: int, other_residue: int
) -> np.ndarray:
    """Build binary sort keys for comparing suffixes of ``residue`` to those of ``other_residue``."""
    if residue and other_residue:
        columns = ["own_rank", "lot"]
    elif 2 in (residue, other_residue):
        columns = ["first", "second", "third_rank", "lot"]
    else:
        columns = ["first", "second_rank", "lot"]
    mask = suffixes["residue"].to_numpy() == residue
    values = np.column_stack([suffixes[column].to_numpy()[mask] for column in columns])
    return np.frombuffer(values.astype(">i8").tobytes(), f"S{8 * len(columns)}")
