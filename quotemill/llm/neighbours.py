"""Maximum inner product search (MIPS) using randomly rotated one-bit codes.

Following RaBitQ (Gao and Long, 2024), each vector's residual from the centroid is normalised,
randomly rotated and quantized to its sign bits. Two scalars, the residual's norm (``length``) and
its cosine similarity to the sign vector (``alignment``), turn the inner product of a query with
those signs into an unbiased estimate with a known error bound. Only vectors whose upper bound
reaches the k-th best score are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.workspace import materialize_result

# Maximum number of vectors sampled to estimate the centroid.
CENTRE_SAMPLE_SIZE = 4096
# Short vectors are padded before the rotation, since more bits tighten the error bound.
MIN_CODE_BITS = 256
CODE_BITS_PER_SHARD = 1 << 23

_QUERIES_PER_BATCH = 64
_ROUNDING_TOLERANCE = 1e-5
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class QuantizedIndex:
    """Quantized vectors, with the centroid and rotation used to encode them.

    ``rows`` has the columns ``vec_id``, ``embedding``, ``code``, ``length`` and ``alignment``.
    """

    rows: DataFrame
    centre: np.ndarray
    rotation: np.ndarray


def build_index(vectors: DataFrame, seed: int = 0) -> QuantizedIndex:
    """Build a quantized index from rows with an integer ``vec_id`` and an ``embedding``.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, or contain
    null or non-finite values. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically smallest vector.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = (
        valid_vectors.orderBy(F.xxhash64("vec_id")).limit(CENTRE_SAMPLE_SIZE).toArrow()
    )
    centroid = _to_matrix(sample["embedding"], dimension).sum(axis=0) / max(
        len(sample), 1
    )
    n_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_bits, dimension))
    )[0].T

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, norms = _normalise_vectors(
                _to_matrix(batch["embedding"], dimension) - centroid
            )
            rotated = unit_vectors @ rotation
            codes = [code.tobytes() for code in np.packbits(rotated > 0, axis=1)]
            alignments = np.where(
                norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(n_bits), 1
            )
            new_cols = {"code": codes, "length": norms, "alignment": alignments}
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names} | new_cols
            )

    schema = (
        f"{valid_vectors.schema.toDDL()}, code binary, length double, alignment double"
    )
    return QuantizedIndex(
        materialize_result(valid_vectors.mapInArrow(encode, schema), "codes"),
        centroid,
        rotation,
    )


def find_nearest_neighbours(
    index: QuantizedIndex,
    queries: DataFrame,
    k: int,
    z_score: float = 3.0,
    queries_per_block: int = 1024,
    bits_per_shard: int = CODE_BITS_PER_SHARD,
) -> DataFrame:
    """Return the top ``k`` neighbours per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` follows the same input rules as ``build_index``, and self-matches are excluded by
    id. The score is the exact inner product in double precision; ties go to the smaller id. The
    error bound is ``z_score`` standard deviations wide: at 3, the probability of missing a true
    neighbour is below 1 in 700. Each task searches one index shard for one block of queries; see
    ``compute_tile_counts``.
    """
    centroid, rotation = index.centre, index.rotation
    queries = _filter_valid_vectors(queries)
    n_blocks, n_shards = compute_tile_counts(
        queries.count(),
        index.rows.count(),
        queries_per_block,
        rows_per_shard=max(bits_per_shard // rotation.shape[1], 1),
        tasks=int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def search_tile(query_block: pa.Table, shard_rows: pa.Table) -> pa.Table:
        if not len(shard_rows):
            return _RESULT_SCHEMA.empty_table()
        shard = _IndexShard(shard_rows, centroid, rotation, z_score)
        batches = query_block.to_batches(max_chunksize=_QUERIES_PER_BATCH)
        results = (hits for batch in batches for hits in shard.search(batch, k))
        return pa.Table.from_batches(results, _RESULT_SCHEMA).combine_chunks()

    def hash_to_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    tiled_queries = queries.withColumn("block", hash_to_bucket(n_blocks)).withColumn(
        "shard", explode_buckets(n_shards)
    )
    tiled_index = index.rows.withColumn("block", explode_buckets(n_blocks)).withColumn(
        "shard", hash_to_bucket(n_shards)
    )
    tiles = tiled_queries.groupBy("block", "shard").cogroup(
        tiled_index.groupBy("block", "shard")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def compute_tile_counts(
    n_queries: int, n_rows: int, queries_per_block: int, rows_per_shard: int, tasks: int
) -> tuple[int, int]:
    """Return the number of query blocks and the number of index shards.

    The index is shuffled once per block and the queries once per shard, so shuffle cost is lowest
    when blocks are as large as shards. Blocks shrink towards ``queries_per_block`` only as needed
    to reach a parallelism of ``tasks``.
    """
    n_shards = n_rows // rows_per_shard + 1
    blocks_for_parallelism = min(
        math.ceil(tasks / n_shards), n_queries // queries_per_block + 1
    )
    return max(n_queries // rows_per_shard + 1, blocks_for_parallelism), n_shards


class _IndexShard:
    """An in-memory index shard searched by a single task."""

    def __init__(
        self, rows: pa.Table, centroid: np.ndarray, rotation: np.ndarray, z_score: float
    ):
        dimension, n_bits = rotation.shape
        self._centre, self._rotation = centroid, rotation
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"], dimension)
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8)
        self._signs = np.where(
            np.unpackbits(codes).reshape(-1, n_bits), *np.float32([1, -1])
        )
        norms = rows["length"].to_numpy()
        alignments = rows["alignment"].to_numpy()
        self._scale = norms / (alignments * math.sqrt(n_bits))
        std_dev = np.sqrt(np.maximum(1 / alignments**2 - 1, 0) / (n_bits - 1))
        self._error = norms * (z_score * std_dev + _ROUNDING_TOLERANCE)
        self._error += _ROUNDING_TOLERANCE * np.linalg.norm(centroid)

    def search(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` neighbours in this shard for each query."""
        vectors = _to_matrix(queries["embedding"], len(self._centre))
        unit_vectors, norms = _normalise_vectors(vectors)
        sign_products = (unit_vectors @ self._rotation).astype(
            np.float32
        ) @ self._signs.T
        for query_id, vector, norm, sign_product in zip(
            queries["vec_id"].to_pylist(), vectors, norms, sign_products
        ):
            upper_bounds = vector @ self._centre + norm * (
                sign_product * self._scale + self._error
            )
            candidates = np.flatnonzero(self._ids != query_id)
            if len(candidates) > 2 * k:
                top_candidates = candidates[
                    np.argpartition(upper_bounds[candidates], -2 * k)[-2 * k :]
                ]
                candidates = candidates[
                    upper_bounds[candidates]
                    >= np.sort(self._exact(top_candidates, vector))[-k]
                ]
                candidates = np.union1d(candidates, top_candidates)
            scores = self._exact(candidates, vector)
            top_k = np.lexsort((self._ids[candidates], -scores))[:k]
            columns = [
                np.full(len(top_k), query_id),
                self._ids[candidates[top_k]],
                scores[top_k],
            ]
            yield pa.record_batch(columns, _RESULT_SCHEMA)

    def _exact(self, row_indices: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of ``vector`` with each of the given rows.

        Row-wise sums, unlike a matrix product, give equal vectors exactly equal scores.
        """
        return (self._vectors[row_indices] * vector).sum(axis=1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to float64 rows, zero-padded or truncated to the index's ``dimension``.

    Truncation is safe because the extra values would only be multiplied by zeros.
    """
    sizes = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dimension]


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
