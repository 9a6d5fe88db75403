"""SimHash near-duplicate detection using a grid join on per-segment popcounts.

Each fingerprint is split into segments, and its grid *cell* is the vector of their popcounts.
Flipping a bit moves the fingerprint one step in the grid, so the Manhattan distance between two
cells is a lower bound on the Hamming distance. Expanding each side to all cells within half the
maximum distance therefore guarantees that near duplicates share a cell. An equi-join on the cell
produces candidate pairs, which are then filtered by exact Hamming distance.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotemill.llm.batches import struct_udf
from quotemill.llm.components import component_roots
from quotemill.llm.corpus import (
    id_nulls_last,
    prepare_for_skew_join,
    text_bytes,
    unique_column_name,
)
from quotemill.llm.workspace import materialize_result, workspace

HASH_SEED = 42

_SHINGLES_PER_BATCH = 65_535


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` as the strict bitwise majority of its shingle hashes.

    Shingles are hashed with XXH64 after lowercasing ASCII letters and splitting on ASCII
    whitespace. Repeated shingles count once per occurrence. A text shorter than a shingle is
    treated as one shingle. Null texts and texts with no words have a fingerprint of zero.
    """
    return struct_udf(partial(_simhash, shingle_words), "bits long")(text_bytes())[
        "bits"
    ]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Return each (``high``, ``low``) pair of distinct fingerprints within ``max_distance`` once.

    Narrower segments expand to more cells but produce far fewer false candidates: two random
    fingerprints share a cell with probability 2e-14 for 2-bit segments and 1e-9 for 4-bit segments.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("segment_bits must be 2, 4, 8 or 16")
    high, low = F.col("high"), F.col("low")
    half_distance = max_distance // 2
    # The input is small but each row explodes into dozens of cells, so repartition for parallelism.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fingerprints = fingerprints.repartition(num_partitions, "fingerprint")
    high_cells = _expand_to_nearby_cells(
        fingerprints, half_distance, segment_bits
    ).toDF("high", "cell")
    low_cells = _expand_to_nearby_cells(
        fingerprints, max_distance - half_distance, segment_bits
    ).toDF("low", "cell")

    # A pair can match in several cells. To deduplicate, keep only the cell reached by flipping
    # the lowest half_distance differing bits of high.
    remaining_diff = high.bitwiseXOR(low)
    for _ in range(half_distance):
        remaining_diff = remaining_diff.bitwiseAND(
            F.coalesce(F.try_subtract(remaining_diff, F.lit(1)), F.lit(0))
        )
    canonical_cell = _segment_popcounts(low.bitwiseXOR(remaining_diff), segment_bits)
    # Force a sort-merge join: Spark estimates size from the unexploded input and would broadcast.
    return (
        high_cells.join(low_cells.hint("merge"), "cell")
        .filter((high > low) & (F.bit_count(high.bitwiseXOR(low)) <= max_distance))
        .filter(F.col("cell") == canonical_cell)
        .select("high", "low")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Fingerprints that differ in at most ``max_distance`` bits are connected. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Null and empty texts
    have fingerprint zero and so form one group. Duplicate input rows are preserved.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return members.join(prepare_for_skew_join(component_ids), "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    row's content.
    """
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "place")
    members = _assign_components(docs, shingle_words, max_distance)
    canonical_keys = members.groupBy("root").agg(F.min("identity").alias(key_col))
    metadata_hash = F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    return (
        docs.withColumns({key_col: _document_key(), rank_col: metadata_hash})
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _document_key() -> Column:
    return F.struct(
        id_nulls_last().alias("id"), F.xxhash64(text_bytes()).alias("text_hash")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's fingerprint and the ``root`` fingerprint of its connected component."""
    fingerprints = docs.select(
        "doc_id",
        _document_key().alias("identity"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize_result(fingerprints, "fingerprints")
    with workspace(docs.sparkSession, "simhash") as materialize:
        edges = find_near_duplicate_pairs(
            materialize(fingerprints.select("fingerprint").distinct()), max_distance
        )
        roots = materialize_result(component_roots(edges, materialize), "simhash-roots")
    members = fingerprints.join(roots, F.col("fingerprint") == F.col("node"), "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _segment_popcounts(bits: Column, segment_bits: int) -> Column:
    """Replace each segment of ``bits`` with its popcount by summing adjacent bit fields (SWAR)."""
    width = 1
    while width < segment_bits:
        lower_mask = (2**64 - 1) // (2**width + 1)
        upper = F.shiftrightunsigned(bits, width).bitwiseAND(lower_mask)
        lower = bits.bitwiseAND(lower_mask)
        if width == 1:
            # A plain sum would overflow into the sign bit.
            bits = F.shiftleft(upper.bitwiseAND(lower), 1).bitwiseOR(
                upper.bitwiseXOR(lower)
            )
        else:
            bits = upper + lower
        width *= 2
    return bits


def _expand_to_nearby_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per cell within Manhattan distance ``radius``."""
    origin_cell = _segment_popcounts(F.col("fingerprint"), segment_bits)
    cells = fingerprints.select("fingerprint", origin_cell.alias("cell"))
    cell, reachable = F.col("cell"), [F.col("cell")]
    for shift in range(0, 64, segment_bits):
        count = F.shiftrightunsigned(cell, shift).bitwiseAND(2**segment_bits - 1)
        for new_count in (count - 1, count + 1):
            neighbour = cell.bitwiseXOR(F.shiftleft(count.bitwiseXOR(new_count), shift))
            reachable.append(F.when(new_count.between(0, segment_bits), neighbour))
    for step in range(radius):
        cells = cells.select(
            "fingerprint", F.explode(F.array(*reachable)).alias("cell")
        ).dropna()
        cells = cells.distinct() if step else cells
    return cells


def _simhash(shingle_words: int, body: bytes) -> tuple[int]:
    words = body.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (np.packbits(2 * bit_counts > len(hashes)).view("<i8").item(),)
