import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

import corpus_pipeline
from quotemill.llm.components import component_roots
from quotemill.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from quotemill.llm.workspace import workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_extra_columns,
    generate_text,
)


def compute_expected_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, 1 if words else 0))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_groups(fingerprints):
    """Given (id, fingerprint) pairs, map each fingerprint to its connected component's minimum id."""
    groups = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= 2:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return {
        fingerprint: min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in group and doc_id is not None
            ),
            default=None,
        )
        for fingerprint, group in groups.items()
    }


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    "distance, segment_bits", [(1, 8), (2, 2), (2, 4), (3, 4), (4, 16)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng = random.Random(distance)
    base_fingerprints = [
        0,
        2**63,
        2**64 - 1,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(6)),
    ]
    flip_positions = [0, 1, 2, 3, 31, 32, 61, 62, 63]
    fingerprints = {
        to_signed_int64(
            base ^ sum(1 << bit for bit in rng.sample(flip_positions, rng.randrange(4)))
        )
        for base in base_fingerprints * 20
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    pairs = combinations(sorted(fingerprints, reverse=True), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert sorted(
        find_near_duplicate_pairs(fingerprints_df, distance, segment_bits).collect()
    ) == sorted(expected)


def test_grid_cells_are_not_broadcast_for_small_fingerprint_table(spark, capsys):
    with workspace(spark, "test") as materialize:
        pairs_df = find_near_duplicate_pairs(
            materialize(spark.range(4).toDF("fingerprint")), max_distance=2
        )
        assert len(pairs_df.collect()) == 6
        pairs_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, node) for node in range(1000, 1300)]
    with workspace(spark, "test") as materialize:
        edges_df = spark.createDataFrame(edges, "high long, low long")
        roots = sorted(component_roots(edges_df, materialize).collect())
    star_roots = [(node, 1000) for node in [*range(1001, 1300), 2000]]
    assert roots == [(node, -100) for node in range(-99, 100)] + star_roots


@pytest.fixture(scope="module")
def rows():
    variants = [
        f"{generate_text(n % 3, 3000)} {generate_text(50 + n, n)}" for n in range(18)
    ]
    texts = [
        *variants,
        variants[0].upper(),
        generate_text(9, 70_000),
        generate_text(8, 30),
        *EDGE_CASE_TEXTS,
    ]
    return [
        *enumerate(texts),
        (None, texts[1]),
        (None, "no id"),
        (20, texts[20]),
        (20, "same id"),
    ]


def test_groups_match_brute_force(spark, rows):
    fingerprints = [(doc_id, compute_expected_simhash(text)) for doc_id, text in rows]
    group_ids = compute_expected_groups(fingerprints)
    assert len(set(group_ids.values())) < len(group_ids)
    expected = Counter(
        (doc_id, to_signed_int64(fingerprint), group_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    )
    assert (
        Counter(near_duplicate_groups(make_corpus_df(spark, rows)).collect())
        == expected
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 60)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (None, text),
        (7, None),
        (8, ""),
    ]
    docs_df = make_corpus_df(spark, [*rows, (None, "alone"), (3, "other")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and preserves_extra_columns(
        deduped_df.collect()
    )
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(
        [(3, text.upper()), (7, None), (None, "alone"), (3, "other")]
    )


def test_pipeline_stage_does_not_broadcast_grid_cells(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_find_roots(edges_df, materialize):
        edges_df.explain()
        return component_roots(edges_df, materialize)

    monkeypatch.setattr("quotemill.llm.simhash.component_roots", explain_and_find_roots)
    docs_df = make_corpus_df(
        spark,
        [
            (1, generate_text(1, 60)),
            (2, generate_text(1, 60)),
            (3, generate_text(2, 60)),
        ],
    )
    deduped_df = corpus_pipeline.near_duplicates(spark, docs_df, str(tmp_path))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_corpus_df(spark, [])).collect() == []
