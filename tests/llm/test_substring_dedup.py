import math
import random
from collections import Counter

import pytest

from quotemill.llm.count_min import find_candidate_repeats
from quotemill.llm.sequences import hash_items
from quotemill.llm.substring_dedup import remove_repeated_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_extra_columns,
    generate_text,
    find_true_runs,
)


def split_words(text):
    return (text or "").encode().split()


def extract_ngrams(text, window_size):
    words = split_words(text)
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


@pytest.mark.parametrize("items_per_shard", [8, 1 << 20])
def test_matches_brute_force_regardless_of_sketch_size(spark, items_per_shard):
    rng, window_size = random.Random(1), 5
    rows = [
        (rng.randrange(-20, 60), generate_text(n, rng.randrange(40), 4))
        for n in range(50)
    ]
    rows += [
        (70, rows[3][1]),
        (None, rows[4][1]),
        rows[5],
        (71, rows[6][1].replace(" ", "\n\t")),
    ]
    rows += [
        (72, "la " * 30),
        (73, "p q r s"),
        (74, "p q r s"),
        *enumerate(EDGE_CASE_TEXTS, 80),
    ]
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in extract_ngrams(text, window_size):
            if doc_id is not None:
                min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))

    result = remove_repeated_windows(
        make_corpus_df(spark, rows), window_size, items_per_shard
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert preserves_extra_columns(result)
    for row in result:
        words, current_id = split_words(row.text), (
            math.inf if row.doc_id is None else row.doc_id
        )
        removal_mask = [False] * len(words)
        for start, window in enumerate(extract_ngrams(row.text, window_size)):
            if min_doc_ids[window] < current_id:
                removal_mask[start : start + window_size] = [True] * window_size
        assert list(map(tuple, row.removed_spans)) == find_true_runs(removal_mask)
        assert (row.n_words, row.n_removed) == (len(words), sum(removal_mask))
        assert row.kept_text.encode() == b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, f"{generate_text(2, 200_000)} {generate_text(1, 50)}"),
        (3, generate_text(1, 49)),
    ]
    result_df = remove_repeated_windows(make_corpus_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {1: 0, 2: 50, 3: 0}


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    encoded_texts = [
        f"{generate_text(n, 400, 10**9)} hot hot twice{n // 2}".encode()
        for n in range(50)
    ]
    texts_df = spark.createDataFrame(
        list(enumerate(encoded_texts)), "text_id long, body binary"
    )
    candidates = find_candidate_repeats(
        texts_df, lambda body: hash_items(body.split()), 20_000, 1000
    ).collect()
    assert len(candidates) == 50 and all(
        row.positions[-3:] == [400, 401, 402] for row in candidates
    )
    assert sum(len(row.positions) - 3 for row in candidates) < 0.02 * 20_000


def test_handles_empty_input(spark):
    assert remove_repeated_windows(make_corpus_df(spark, [])).collect() == []
