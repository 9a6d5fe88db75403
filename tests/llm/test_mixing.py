import random
from collections import Counter
from itertools import accumulate

import pytest

from quotemill.llm.mixing import (
    compute_hash_thresholds,
    mix_sources,
    explode_copies,
    word_count,
)
from quotemill.llm.workspace import workspace
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, preserves_extra_columns

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"


def make_sized_rows(doc_counts):
    sources = [
        source for source, doc_count in doc_counts.items() for _ in range(doc_count)
    ]
    return [(doc_id, source, 10) for doc_id, source in enumerate(sources)]


def test_word_count_splits_on_ascii_whitespace(spark):
    counts_df = make_corpus_df(
        spark, list(enumerate([*EDGE_CASE_TEXTS, "a b"]))
    ).select(word_count())
    assert [row[0] for row in counts_df.collect()] == [0, 0, 0, 1, 2, 1, 4, 1]


def test_redistributes_excess_budget_from_capped_sources(spark):
    # 15,000 words are split 5:2:1:5:2 across Z, a, b, é and null, but Z hits its cap and é is empty.
    rows = make_sized_rows({"a": 400, "b": 200, "Z": 50, None: 350})
    rows += [(None, "é", 0), (2000, "é", None), (2000, "é", None)]
    mixed_rows = mix_sources(
        make_corpus_df(spark, rows, SIZED_DOCUMENT_SCHEMA),
        (5, 2, 1),
        total=1.5,
        max_epochs=2,
    ).collect()
    targets = {"Z": 1000, "a": 5600, "b": 2800, "é": 0, None: 5600}
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert len(mixed_rows) == len(rows) and preserves_extra_columns(mixed_rows)
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            abs(sum(row.copies * (row.size or 0) for row in source_rows) - target) <= 5
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_redistribution_can_cap_additional_sources(spark):
    docs_df = make_corpus_df(
        spark,
        make_sized_rows({"a": 400, "b": 200, "Z": 50, None: 350}),
        SIZED_DOCUMENT_SCHEMA,
    )
    mixed_df = mix_sources(docs_df, (5, 2, 1), total=1.5, max_epochs=2)
    targets = {"Z": 1000, None: 7000, "a": 14000 / 3, "b": 7000 / 3}
    assert dict(mixed_df.select("source", "target").collect()) == pytest.approx(targets)
    sampled_counts = Counter(row.source for row in explode_copies(mixed_df).collect())
    assert sampled_counts == {"Z": 100, None: 700, "a": 467, "b": 233}


def test_smaller_mix_is_subset_of_larger_mix_regardless_of_partitioning(spark):
    docs_df = make_corpus_df(
        spark,
        make_sized_rows({"a": 300, "b": 300, "unwanted": 400}),
        SIZED_DOCUMENT_SCHEMA,
    )

    def sample_doc_ids(df, total):
        mixed_df = mix_sources(df, {"a": 3, "b": 1}, total, max_epochs=1)
        return {row.doc_id for row in explode_copies(mixed_df).collect()}

    small_ids = sample_doc_ids(docs_df, 0.1)
    large_ids = sample_doc_ids(docs_df.repartition(7), 0.2)
    assert (
        (len(small_ids), len(large_ids)) == (100, 200)
        and small_ids < large_ids
        and max(large_ids) < 600
    )


def test_thresholds_match_full_sort_when_hashes_skew_to_one_bucket(spark):
    rng = random.Random(1)
    hashes = sorted(rng.sample(range(10_000), 300))
    sizes = [2 * rng.randint(1, 9) for _ in hashes]
    hashed_df = spark.createDataFrame(
        zip("p" * 300, hashes, sizes), "pool string, lot long, size long"
    )
    budgets_df = spark.createDataFrame(
        zip("ppp", [0.0, 500.4, 1777.7]), "pool string, budget double"
    )
    with workspace(spark, "test") as materialize:
        threshold_rows = compute_hash_thresholds(
            hashed_df, budgets_df, materialize
        ).collect()
    assert len(threshold_rows) == 3
    for _, budget, threshold in threshold_rows:
        closest_total = min(
            [0, *accumulate(sizes)], key=lambda total: abs(total - budget)
        )
        assert (
            sum(
                size
                for hash_value, size in zip(hashes, sizes)
                if hash_value < threshold
            )
            == closest_total
        )


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            make_corpus_df(spark, [], SIZED_DOCUMENT_SCHEMA), (1,), 1, 1
        ).collect()
        == []
    )
