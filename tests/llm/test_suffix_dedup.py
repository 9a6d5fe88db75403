import random
from collections import Counter

import pytest

from quotemill.llm.phrases import PhraseChunker
from quotemill.llm.suffix_array import rank_suffixes
from quotemill.llm.suffix_dedup import remove_repeated_bytes
from quotemill.llm.workspace import workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_extra_columns,
    generate_text,
    find_true_runs,
)


def flag_repeated_bytes(texts, window_size):
    """Map each text to a mask of the bytes covered by a repeated ``window_size``-byte substring."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        body[start : start + window_size]
        for body in encoded_texts
        for start in range(len(body) - window_size + 1)
    )
    masks = {}
    for text, body in zip(texts, encoded_texts):
        masks[text] = mask = [False] * len(body)
        for start in range(len(body) - window_size + 1):
            if counts[body[start : start + window_size]] > 1:
                mask[start : start + window_size] = [True] * window_size
    return masks


def assert_matches_brute_force(spark, rows, window_size, **options):
    result = remove_repeated_bytes(
        make_corpus_df(spark, rows), window_size, **options
    ).collect()
    masks = flag_repeated_bytes([text for _, text in rows], window_size)
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert preserves_extra_columns(result)
    for row in result:
        body, mask = (row.text or "").encode(), masks[row.text]
        assert list(map(tuple, row.removed_spans)) == find_true_runs(mask)
        assert (row.n_bytes, row.n_removed) == (len(body), sum(mask))
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(body, mask) if not is_removed
        )
    return result


@pytest.mark.parametrize("depth", [4, 100])
def test_suffix_ranks_match_naive_sort(spark, depth):
    rng = random.Random(1)
    strings = [[rng.randint(1, 2) for _ in range(length)] for length in range(1, 25)]
    strings += [[1] * 40, [1] * 40, [1, 2] * 15]
    rows = [
        (string_id, *indexed_symbol)
        for string_id, string in enumerate(strings)
        for indexed_symbol in enumerate(string)
    ]
    symbols_df = spark.createDataFrame(
        rows, "string_id long, position int, symbol long"
    )
    with workspace(spark, "test") as materialize:
        ranked_rows = (
            rank_suffixes(symbols_df, depth, materialize, rows_per_bucket=40)
            .orderBy("rank")
            .collect()
        )
    actual = [strings[row.string_id][row.position :][:depth] for row in ranked_rows]
    assert actual == sorted(
        string[start:][:depth] for string in strings for start in range(len(string))
    )
    assert max(Counter(row.rank >> 32 for row in ranked_rows).values()) < 100


def test_suffix_order_by_phrases_matches_byte_order():
    rng, chunker = random.Random(2), PhraseChunker(12)
    phrase_suffixes, byte_suffixes = [], []
    for _ in range(60):
        body = bytes(rng.choices(b"ab", [6, 1], k=rng.randint(12, 80)))
        anchors = chunker.anchors(body)[0].tolist()
        phrases = list(chunker.phrases(body, anchors))
        phrase_suffixes += [
            (phrases[i:], body[anchor:]) for i, anchor in enumerate(anchors)
        ]
        byte_suffixes += [body[anchor:] for anchor in anchors]
    assert [
        suffix for _, suffix in sorted(phrase_suffixes, key=lambda x: x[0])
    ] == sorted(byte_suffixes)


def test_removes_400_byte_repeats_at_exact_boundaries(spark):
    passage = generate_text(1, 200)
    at_threshold = generate_text(2, 100)[:400]
    below_threshold = generate_text(3, 100)[:399]
    excerpts = [passage[n % 7 : 420 + 9 * n] for n in range(60)]
    texts = [
        *(
            f"{generate_text(10 + n, n)} {excerpt}{generate_text(90 + n, 20)}"
            for n, excerpt in enumerate(excerpts)
        ),
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{generate_text(4, 90)}|{generate_text(4, 90)}",
        "a" * 400,
        "b" * 401,
        "xyz" * 300,
        generate_text(5, 40_000) + passage,
        *EDGE_CASE_TEXTS,
    ]
    duplicate_rows = [
        (None, generate_text(6, 80)),
        (500, generate_text(6, 80)),
        (501, generate_text(7, 80)),
        (501, generate_text(7, 80)),
    ]
    split_rows = [
        (600, at_threshold[:200]),
        (601, at_threshold[200:]),
        (602, at_threshold[200:]),
    ]
    rows = [*enumerate(texts), *duplicate_rows, *split_rows]
    result = assert_matches_brute_force(spark, rows, 400, rows_per_block=16)
    removed_counts = {row.doc_id: row.n_removed for row in result}
    expected_counts = {
        60: 400,
        62: 0,
        65: 0,
        66: 401,
        501: len(generate_text(7, 80)),
        601: 0,
    }
    assert expected_counts.items() <= removed_counts.items()


@pytest.mark.parametrize(
    "options", [{}, {"rows_per_block": 3}, {"windows_per_piece": 10}]
)
def test_removes_short_repeats_over_binary_alphabet(spark, options):
    rng = random.Random(str(options))
    texts = ["".join(rng.choices("a\x00", k=rng.randint(0, 90))) for _ in range(60)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 14, **options)


def test_removes_multi_megabyte_periodic_runs(spark):
    docs_df = make_corpus_df(
        spark, [(1, f"<{'spam ' * 2_000_000}>"), (2, f"[{'x' * 10_000_000}]")]
    )
    assert sorted(remove_repeated_bytes(docs_df).select("kept_text").collect()) == [
        ("<>",),
        ("[]",),
    ]


def test_drops_partial_utf8_character_from_kept_text(spark):
    first, second = assert_matches_brute_force(
        spark, [(1, "1 shared é"), (2, "2 shared è")], 6
    )
    assert (first.kept_bytes, first.kept_text, second.kept_text) == (b"1\xa9", "1", "2")


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(make_corpus_df(spark, [])).collect() == []
