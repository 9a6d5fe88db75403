"""A sharded count-min sketch that filters out items occurring only once in a corpus.

The sketch must grow with the corpus to stay accurate, so no single task holds all of it. An item's
hash selects a shard, and one counter in each of that shard's ``DEPTH`` rows. Each slice of the
corpus sends the shards a sparse local sketch with counts saturated at two. Each shard merges what
it receives and looks up the estimates. Counters never underestimate, so there are no false
negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import split_batches_by_size

ITEMS_PER_SHARD = 1 << 20
# Four counters per item in each of three rows give a false positive rate of about 1%.
COUNTERS_PER_ITEM = 4
DEPTH = 3

_SLICE_BYTES = 4 << 20
_MIN_ENTRIES_TO_COMPRESS = 64
_ENTRY_DTYPE = np.dtype([("key", "u4"), ("text_id", "i8"), ("position", "i4")])


def find_candidate_repeats(
    texts: DataFrame,
    hash_items: Callable[[bytes], np.ndarray],
    expected_items: int,
    items_per_shard: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """Return ``text_id`` and the sorted ``positions`` of its items that may occur more than once.

    ``hash_items`` maps the ``body`` of each row in ``texts`` to one unsigned 64-bit hash per item.
    ``expected_items`` sizes the sketch; a poor estimate adds false positives, never false negatives.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(expected_items // items_per_shard + 1, shuffle_partitions)
    width = COUNTERS_PER_ITEM * (expected_items // num_shards + 1)

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "body", _SLICE_BYTES):
            hashes = [hash_items(body) for body in batch["body"].to_pylist()]
            yield from filter(
                len,
                _build_sparse_sketch(batch["text_id"].to_numpy(), hashes, num_shards),
            )

    def merge_sketches(shard: pa.Table) -> pa.Table:
        raw, compressed = (
            shard[name].drop_null().to_pylist() for name in ("plain", "packed")
        )
        entries = np.frombuffer(
            b"".join([*raw, *map(_decompress_entries, compressed)]), _ENTRY_DTYPE
        )
        if not shard["saturated"][0].as_py():
            entries = entries[_estimate_counts(entries["key"], width) > 1]
        return pa.table(
            {"text_id": entries["text_id"], "position": entries["position"]}
        )

    return (
        texts.select("text_id", "body")
        .mapInArrow(
            build_sketches, "shard long, saturated boolean, plain binary, packed binary"
        )
        .groupBy("shard", "saturated")
        .applyInArrow(merge_sketches, "text_id long, position int")
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )


def _build_sparse_sketch(
    text_ids: np.ndarray, hashes_per_text: list[np.ndarray], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sketch entries for one corpus slice, grouped by shard.

    An item's third and later occurrences in the slice are known repeats. They are marked
    ``saturated`` and bypass the item's shard, which prevents skew from hot keys.
    """
    counts = np.array([len(text_hashes) for text_hashes in hashes_per_text])
    hashes = np.concatenate(hashes_per_text)
    entries = np.empty(len(hashes), _ENTRY_DTYPE)
    entries["key"] = hashes
    entries["text_id"] = text_ids.repeat(counts)
    entries["position"] = np.arange(len(hashes)) - (counts.cumsum() - counts).repeat(
        counts
    )

    order = hashes.argsort()
    sorted_hashes = hashes[order]
    saturated = np.zeros(len(hashes), bool)
    saturated[order[2:]] = sorted_hashes[2:] == sorted_hashes[:-2]
    bypass_shard_ids = np.full(saturated.sum(), text_ids[0])
    shard_ids = ((hashes[~saturated] >> 32) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    yield _build_shard_batch(
        entries.compress(saturated), bypass_shard_ids, saturated=True
    )
    yield _build_shard_batch(entries.compress(~saturated), shard_ids, saturated=False)


def _build_shard_batch(
    entries: np.ndarray, shard_ids: np.ndarray, saturated: bool
) -> pa.RecordBatch:
    """Serialize entries into one row per shard.

    With very many shards, rows are too small to benefit from compression, so it is skipped.
    """
    order = shard_ids.argsort(kind="stable")
    shards, starts = np.unique(shard_ids[order], return_index=True)
    entries, bounds = entries.take(order), np.append(starts, len(entries))
    raw = compressed = pa.nulls(len(shards), pa.binary())
    if len(entries) >= _MIN_ENTRIES_TO_COMPRESS * len(shards):
        compressed = pa.array(
            [_compress_entries(entries[start:end]) for start, end in pairwise(bounds)],
            pa.binary(),
        )
    else:
        offsets = (bounds * _ENTRY_DTYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
        raw = pa.Array.from_buffers(pa.binary(), len(shards), buffers)
    group_keys = {
        "shard": shards.astype(np.int64),
        "saturated": np.full(len(shards), saturated),
    }
    return pa.record_batch(group_keys | {"plain": raw, "packed": compressed})


def _estimate_counts(keys: np.ndarray, width: int) -> np.ndarray:
    """Build one shard's sketch from ``keys`` and return each key's count-min estimate."""
    min_counts = np.full(len(keys), len(keys))
    for multiplier in (
        np.random.default_rng(0).integers(2**64, size=DEPTH, dtype=np.uint64) | 1
    ):
        buckets = ((keys * multiplier >> 32) * width >> 32).view(np.int64)
        np.minimum(min_counts, np.bincount(buckets)[buckets], out=min_counts)
    return min_counts


def _compress_entries(entries: np.ndarray) -> bytes:
    """Transpose entries into byte planes and compress them, since their high bytes rarely vary."""
    return zstandard.compress(
        entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.tobytes(), 1
    )


def _decompress_entries(cell: bytes) -> bytes:
    planes = np.frombuffer(zstandard.decompress(cell), np.uint8).reshape(
        _ENTRY_DTYPE.itemsize, -1
    )
    return planes.T.tobytes()
