"""Test the named corpus queries on full tables against plain SQL, brute force or held-out labels."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from tests.llm.support import find_true_runs
from tests.llm.test_simhash import compute_expected_groups, compute_expected_simhash
from tests.llm.test_suffix_dedup import flag_repeated_bytes
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return str(data_root / "sf0.01")


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "query", [queries.repeated_windows, queries.benchmark_contamination]
)
def test_matches_plain_sql(spark, medium, query):
    assert_matches_sql(query(spark, medium), query, medium)


def test_nearest_embeddings(spark, medium):
    rows = table(medium, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, ids[neighbour_index])
        for query_id, scores in zip(ids, dot_products)
        for neighbour_index in scores.argsort()[-20:]
        if query_id % 20 == 0
    }
    actual = (
        queries.nearest_embeddings(spark, medium).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.99 * len(expected)


def test_repeated_bytes(spark, small):
    texts = {row["doc_id"]: row["text"] for row in table(small, "documents")}
    masks = flag_repeated_bytes(list(texts.values()), 400)
    expected = []
    for doc_id, text in texts.items():
        mask = masks[text]
        deduped_hash = hashlib.sha256(
            bytes(
                byte for byte, is_removed in zip(text.encode(), mask) if not is_removed
            )
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(find_true_runs(mask)),
                deduped_hash.hexdigest(),
            )
        )
    assert sorted(queries.repeated_bytes(spark, small).collect()) == sorted(expected)


def test_simhash_groups(spark, small):
    fingerprints = [
        (row["doc_id"], compute_expected_simhash(row["text"]))
        for row in table(small, "documents")
    ]
    group_ids = compute_expected_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", group_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]
    assert sorted(queries.simhash_groups(spark, small).collect()) == sorted(expected)


def test_toxicity_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read(spark, data_dir, "labels")
    scores_df = queries.toxicity_scores(spark, data_dir)
    rows = scores_df.where("held_out").join(labels_df, "doc_id").collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )
    assert np.mean([(row.score - row.toxic) ** 2 for row in rows]) < 0.015


def test_licence_matches(spark, medium):
    notices = {
        "MIT": "Released under the MIT License.",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0.",
    }
    matches_by_doc = {
        row.doc_id: row.matches
        for row in queries.licence_matches(spark, medium).collect()
    }
    for doc in table(medium, "documents"):
        licences = {match.licence for match in matches_by_doc[doc["doc_id"]]}
        assert {
            name for name, notice in notices.items() if notice in doc["text"]
        } <= licences
        assert not licences or any(
            word in doc["text"].lower() for word in ("under", "reserved")
        )


def test_source_mix(spark, medium):
    sources_df = queries.read(spark, medium, "documents").select("doc_id", "source")
    mixed_pdf = queries.source_mix(spark, medium).join(sources_df, "doc_id").toPandas()
    per_source = mixed_pdf.groupby("source")
    targets = per_source["target"].first()
    assert targets.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert (
        (per_source["taken"].sum() - targets).abs() <= per_source["size"].max() / 2
    ).all()
    assert (mixed_pdf["taken"] <= 2 * mixed_pdf["size"]).all()


def test_maximal_chats(spark, medium):
    chats = {}
    for row in sorted(table(medium, "conversations"), key=lambda row: row["turn"]):
        turn = f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        chats[row["conv_id"]] = chats.get(row["conv_id"], "") + turn
    texts = set(chats.values())
    expected = [
        text
        for text in texts
        if not any(other.startswith(text) for other in texts - {text})
    ]
    actual = queries.maximal_chats(spark, medium).collect()
    assert sorted(row.text for row in actual) == sorted(expected)


def test_language_detection_accuracy_on_held_out_documents(spark, medium):
    predictions_df = queries.document_languages(spark, medium).where("held_out")
    joined_df = predictions_df.join(queries.read(spark, medium, "documents"), "doc_id")
    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.95
    )
