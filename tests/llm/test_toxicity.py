import random

import numpy as np
import pytest

from quotemill.llm.block_max import BlockMaxIndex
from quotemill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_extra_columns,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used as test data.
TOXIC_WORDS = ["grumblewort", "snark", "muckle", "blatherskite", "ödling"]


def generate_post(seed, toxic):
    return " ".join(
        [
            generate_text(seed, 80, 400),
            *random.Random(seed).sample(TOXIC_WORDS, 2 if toxic else 0),
        ]
    )


@pytest.fixture(scope="module")
def posts():
    return {n: generate_post(n, n % 5 == 0) for n in range(200)}


@pytest.fixture(scope="module")
def model(spark, posts):
    docs = [
        *posts.items(),
        (0, posts[0]),
        (None, "no id"),
        (300, None),
        (301, "unknown"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in posts] + [
        (0, 0),
        (None, 1),
        (300, 0),
        (301, None),
    ]
    return fit_toxicity(
        make_corpus_df(spark, docs), make_corpus_df(spark, labels, LABEL_SCHEMA)
    )


def test_block_max_index_is_exact_and_breaks_ties_by_row():
    rng = np.random.default_rng(1)
    dense_vectors = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    sparse_vectors = [(row.nonzero()[0], row[row > 0]) for row in dense_vectors]
    index = BlockMaxIndex(sparse_vectors, 30, block_rows=16)
    for dense_query, sparse_query in zip(dense_vectors, sparse_vectors[:100]):
        dot_products = dense_vectors @ dense_query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row]
        ]
        rows, scores = index.top(sparse_query, 7)
        assert (rows.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_classifies_unseen_posts(spark, model):
    docs_df = make_corpus_df(
        spark, [(n, generate_post(n, n % 2).upper()) for n in range(1000, 1060)]
    )
    rows = score_toxicity(docs_df, model).collect()
    assert all(row.score > 0.9 if row.doc_id % 2 else row.score < 0.1 for row in rows)
    assert preserves_extra_columns(rows)
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 30


def test_evidence_lists_nearest_training_examples(spark, model, posts):
    def to_dense_vector(text):
        ((terms, weights),) = model.vectors(text.encode())
        return np.bincount(terms, weights)

    text = generate_post(999, toxic=True)
    (row,) = score_toxicity(make_corpus_df(spark, [(1, text)]), model).collect()
    similarities = {
        doc_id: to_dense_vector(post) @ to_dense_vector(text)
        for doc_id, post in posts.items()
    }
    top_similarities = sorted(similarities.values(), reverse=True)[: model.neighbours]
    assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
        top_similarities
    )
    assert [
        similarities[neighbour.doc_id] for neighbour in row.evidence
    ] == pytest.approx(top_similarities)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = f"{generate_text(1, 50_000, 400)} {' '.join(TOXIC_WORDS * 300)}"
    assert score_toxicity(make_corpus_df(spark, [(1, text)]), model).first().score > 0.7


def test_detects_toxic_passage_at_any_position_but_ignores_scattered_words(
    spark, model
):
    sections = [generate_text(n, 5000, 400) for n in range(10)]
    toxic_words = TOXIC_WORDS * 2
    texts = [
        " ".join([*sections[:position], *toxic_words, *sections[position:]])
        for position in (0, 5, 10)
    ]
    texts.append(" ".join(map(" ".join, zip(sections, toxic_words))))
    filtered_df = drop_toxic(make_corpus_df(spark, list(enumerate(texts))), model, 0.7)
    assert [row.doc_id for row in filtered_df.collect()] == [3]


def test_edge_case_texts_get_same_low_score(spark, model):
    rows = score_toxicity(
        make_corpus_df(spark, [(None, text) for text in EDGE_CASE_TEXTS]), model
    ).collect()
    (score,) = {row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) and 0 < score < 0.1
    assert score_toxicity(make_corpus_df(spark, []), model).collect() == []


def test_scores_near_zero_without_training_labels(spark):
    docs_df = make_corpus_df(spark, [(1, generate_post(1, toxic=True))])
    model = fit_toxicity(docs_df, make_corpus_df(spark, [], LABEL_SCHEMA))
    assert score_toxicity(docs_df, model).first().score < 0.01
