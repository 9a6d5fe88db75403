import random
import re
from collections import Counter

from quotemill.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_text

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def compute_expected_overlap(text, items, ngram_size):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_item_ids - {None})),
    )


def test_matches_brute_force(spark):
    rng = random.Random(1)
    items = [(n % 12, generate_text(n, rng.randrange(4, 14), 3)) for n in range(15)]
    items += [
        (20, "Single"),
        (21, "ÄÖ_字字"),
        (None, "nameless item"),
        (22, None),
        (23, "?!"),
    ]
    texts = [generate_text(100 + n, rng.randrange(50), 3) for n in range(40)]
    texts += [
        "a SINGLE, nameless-ITEM",
        "äö 字字",
        f"{generate_text(1, 50_000)} {items[0][1]}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[40]), (40, texts[40]), (40, "same id")]

    overlap_df = benchmark_overlap(
        make_corpus_df(spark, rows),
        make_corpus_df(spark, items + items[:2], BENCHMARK_ITEM_SCHEMA),
        6,
    )
    actual = Counter(
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in overlap_df.collect()
    )
    assert actual == Counter(
        (doc_id, *compute_expected_overlap(text, items, 6)) for doc_id, text in rows
    )
    assert actual[40, 4, (1, 2, 3), (20,)] == 2


def test_default_contamination_threshold_is_ten_words(spark):
    words = generate_text(1, 30).split()
    docs_df = make_corpus_df(
        spark, [(1, " ".join(words[5:15])), (2, " ".join(words[5:14])), (3, None)]
    )
    clean_df = drop_contaminated(
        docs_df, make_corpus_df(spark, [(1, " ".join(words))], BENCHMARK_ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_handles_empty_benchmark_or_corpus(spark):
    (row,) = benchmark_overlap(
        make_corpus_df(spark, [(1, "a b")]),
        make_corpus_df(spark, [], BENCHMARK_ITEM_SCHEMA),
    ).collect()
    assert (row.n_words, row.hit_words, row.item_ids) == (2, [], [])
    assert (
        benchmark_overlap(
            make_corpus_df(spark, []),
            make_corpus_df(spark, [(1, "a")], BENCHMARK_ITEM_SCHEMA),
        ).collect()
        == []
    )
