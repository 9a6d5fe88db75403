import math

import numpy as np
import pytest

from quotemill.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    compute_tile_counts,
)
from tests.llm.support import make_corpus_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def search(spark, rows, k, **options):
    vectors_df = make_corpus_df(spark, rows, VECTOR_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k, **options
    )
    return sorted(map(tuple, neighbours_df.collect()))


@pytest.mark.parametrize("dimension", [8, 64, 300])
def test_recall_against_brute_force_over_several_shards_and_blocks(spark, dimension):
    rng = np.random.default_rng(dimension)
    vectors = (rng.normal(size=(2000, dimension)) + 0.5) * rng.uniform(
        0.5, 2, (2000, 1)
    )
    vectors = vectors.astype(np.float32).astype(float)
    rows = list(enumerate(vectors.tolist()))
    actual = search(spark, rows, 10, queries_per_block=40, bits_per_shard=256 * 700)

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 2000, 20)
        for vec_id in dot_products[query_id].argsort()[-10:]
    }
    assert [rank for _, rank, _, _ in actual] == list(range(1, 11)) * 100
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.99 * len(expected)
    assert all(
        score == pytest.approx(dot_products[query_id, vec_id], rel=1e-12)
        for query_id, _, vec_id, score in actual
    )


@pytest.mark.parametrize(
    "queries, rows, expected",
    [
        (0, 0, (1, 1)),
        (5000, 100_000, (5, 4)),
        (50_000, 1_000_000, (7, 31)),
        (5_000_000, 100_000_000, (153, 3052)),
    ],
)
def test_query_blocks_grow_to_shard_size_at_full_parallelism(queries, rows, expected):
    assert (
        compute_tile_counts(queries, rows, 1024, rows_per_shard=32_768, tasks=200)
        == expected
    )


def test_breaks_ties_by_smallest_id(spark):
    neighbours = search(spark, [(n, [0.1, 0.7, 0.3]) for n in range(19, -1, -1)], 3)
    assert [row[:3] for row in neighbours] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [3.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    assert search(spark, rows, 20) == [(0, 1, 2, 3.0), (0, 2, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 5) == []
