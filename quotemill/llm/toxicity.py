"""Score toxicity with a k-nearest-neighbour (k-NN) classifier using TF-IDF cosine similarity.

A few words can make a long text toxic, so neighbours over the full vocabulary would only share its
topic. As is usual in k-NN text classification (Yang and Pedersen, 1997), supervised feature
selection restricts the vocabulary to discriminative terms. An extra catch-all term counts every
word, so an isolated toxic term barely affects a long text's vector. Because this would also mask a
single abusive paragraph in a book, the passage with the highest toxic-term density is scored too.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import split_batches_by_size, flat_map, struct_udf
from quotemill.llm.block_max import BlockMaxIndex, SparseVector
from quotemill.llm.corpus import text_bytes, with_struct_fields
from quotemill.llm.sequences import hash_items, rolling_hashes
from quotemill.llm.workspace import workspace

# Maximum number of examples used for leave-one-out calibration.
CALIBRATION_EXAMPLES = 5000
# Each word's prefix of this length is also a term, so that inflected forms match.
STEM_LENGTH = 5
# The catch-all term occurs in every text, so the standard IDF formula would give it zero weight.
ANY_WORD_IDF = 0.05
# Vocabulary matches required in a passage. At half this value, isolated ones cause false positives.
PASSAGE_EVIDENCE = 8

# Keeps the inverse-distance weight finite at distance zero.
_MIN_DISTANCE = 0.05
_WORD_PATTERN = re.compile(r"\w+")
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with Platt scaling coefficients to calibrate its votes."""

    terms: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def vectors(self, body: bytes) -> Iterator[SparseVector]:
        """Yield the L2-normalized TF-IDF vectors of the text and its densest passage, if any."""
        words = _tokenize(body)
        term_ids, counts = _term_counts(words, self.terms)
        yield _unit_vector(term_ids, counts, self.idf)
        if len(term_ids) > 1 and (passage := _densest_passage(words, self.terms)):
            yield _unit_vector(*_term_counts(passage, self.terms), self.idf)

    def vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the inverse-distance-weighted vote as log-odds, with a non-toxic prior."""
        weights = 1 / (1 - similarities + _MIN_DISTANCE)
        toxic_weight = weights @ self.labels[indices]
        return math.log((toxic_weight + 0.1) / (weights.sum() - toxic_weight + 1))

    def judge(self, body: bytes) -> tuple[float, list[tuple]]:
        """Return the score of the text's most toxic vote and each neighbour's (id, label, cosine)."""
        results = (
            self.index.top(vector, self.neighbours) for vector in self.vectors(body)
        )
        indices, similarities = max(results, key=lambda result: self.vote(*result))
        score = _sigmoid(self.slope * self.vote(indices, similarities) + self.intercept)
        evidence = zip(
            self.example_ids[indices].tolist(),
            self.labels[indices].tolist(),
            similarities.tolist(),
        )
        return float(score), list(evidence)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 2000,
    neighbours: int = 10,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents listed in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_terms`` terms are selected from the sample after removing exact duplicates and most
    near duplicates. Document frequencies are computed over all ``docs``. Null labels and ids are
    ignored, and an id with conflicting labels is treated as toxic. If there are no toxic examples,
    every score is near zero.
    """
    with workspace(docs.sparkSession, "toxicity") as materialize:
        examples = materialize(_sample_examples(docs, labels, max_examples))
        vocabulary = {
            term: term_id
            for term_id, term in enumerate(_select_toxic_terms(examples, max_terms))
        }
        term_counts_udf = struct_udf(
            lambda body: _term_counts(_tokenize(body), vocabulary),
            "terms array<int>, counts array<int>",
        )
        sample = (
            with_struct_fields(examples, term_counts_udf("body"))
            .drop("body")
            .toArrow()
            .sort_by("lot")
        )

    bodies = docs.select(text_bytes())
    doc_terms = flat_map(
        bodies,
        lambda body: zip(_term_counts(_tokenize(body), vocabulary)[0]),
        "term int",
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, count in doc_terms.groupBy("term").count().collect():
        doc_freqs[term] = count
    idf = np.append(
        1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])), ANY_WORD_IDF
    )

    term_counts = zip(sample["terms"].to_pylist(), sample["counts"].to_pylist())
    vectors = [_unit_vector(*example, idf) for example in term_counts]
    ids = sample["doc_id"].to_numpy()
    is_toxic = sample["toxic"].to_numpy()
    indices = _select_index_examples(vectors, neighbours + 1)
    index = BlockMaxIndex([vectors[i] for i in indices], len(idf))
    model = ToxicityModel(
        vocabulary, idf, index, ids[indices], is_toxic[indices], neighbours
    )
    return _calibrate(
        model, *(values[:CALIBRATION_EXAMPLES] for values in (vectors, ids, is_toxic))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability of toxicity) and ``evidence`` (the nearest labelled examples).

    The score comes from the full text or its densest passage, whichever is more toxic, regardless
    of the passage's position. It depends only on the text, so duplicates get the same score. Null
    and empty texts score the same as any other text with no vocabulary terms.
    """
    schema = (
        "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
    )
    return with_struct_fields(docs, struct_udf(model.judge, schema)(text_bytes()))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("document"), "text")
    return (
        score_toxicity(wrapped, model)
        .filter(F.col("score") < threshold)
        .select("document.*")
    )


def _tokenize(body: bytes) -> list[str]:
    return _WORD_PATTERN.findall(body.decode(errors="replace").lower())


def _words_and_stems(words: list[str]) -> list[str]:
    return words + [word[:STEM_LENGTH] for word in words if len(word) > STEM_LENGTH]


def _term_counts(
    words: list[str], vocabulary: dict[str, int]
) -> tuple[list[int], list[int]]:
    """Return the ids and counts of a text's vocabulary terms, with the catch-all term last."""
    counts = Counter(filter(vocabulary.__contains__, _words_and_stems(words)))
    return [*map(vocabulary.get, counts), len(vocabulary)], [
        *counts.values(),
        max(len(words), 1),
    ]


def _densest_passage(words: list[str], vocabulary: dict[str, int]) -> list[str]:
    """Return the first shortest span with ``PASSAGE_EVIDENCE`` vocabulary matches, or ``[]``."""
    match_positions = [
        i
        for i, word in enumerate(words)
        if word in vocabulary or word[:STEM_LENGTH] in vocabulary
    ]
    spans = zip(match_positions, match_positions[PASSAGE_EVIDENCE - 1 :])
    first, last = min(spans, key=lambda span: span[1] - span[0], default=(0, -1))
    return words[first : last + 1]


def _unit_vector(
    term_ids: list[int], counts: list[int], idf: np.ndarray
) -> SparseVector:
    indices = np.array(term_ids, int)
    weights = counts * idf[indices]
    return indices, weights / math.hypot(*weights)


def _select_index_examples(vectors: list[SparseVector], max_results: int) -> list[int]:
    """Select the examples to index, ordering similar ones together to keep block maxima tight.

    A search returns at most ``max_results`` identical vectors, so further duplicates are dropped.
    """
    indices_by_vector = defaultdict(list)
    for i, (term_ids, weights) in enumerate(vectors):
        indices_by_vector[
            term_ids[weights.argmax()],
            weights[-1],
            term_ids.tobytes(),
            weights.tobytes(),
        ].append(i)
    return [
        i
        for key in sorted(indices_by_vector)
        for i in indices_by_vector[key][:max_results]
    ]


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled texts, deduplicating by id and then by label and MinHash.

    Near duplicates usually share a MinHash. Counting them separately would make all their words
    appear discriminative.
    """
    sampled_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )

    def compute_minhash(body: bytes) -> tuple[int]:
        word_hashes = hash_items(body.split() or [body])
        return (
            rolling_hashes(word_hashes, min(5, len(word_hashes)))
            .view(np.int64)
            .min()
            .item(),
        )

    texts = docs.select("doc_id", text_bytes().alias("body")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = _deduplicate_by(
        texts.withColumn("lot", F.xxhash64("body", "toxic")), "doc_id"
    )
    hashed_texts = with_struct_fields(
        texts, struct_udf(compute_minhash, "shingle long")("body")
    )
    return _deduplicate_by(hashed_texts, "toxic", "shingle").drop("shingle")


def _deduplicate_by(examples: DataFrame, *columns: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*columns).orderBy("lot", "doc_id")
    )
    return examples.withColumn("place", row_number).filter("place = 1").drop("place")


def _select_toxic_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return terms significantly more common in toxic examples, ranked by log-likelihood ratio."""
    num_examples, num_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not num_toxic or num_toxic == num_examples:
        return []

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "body", _SLICE_BYTES):
            freqs_by_label = Counter(), Counter()
            for body, label in zip(
                batch["body"].to_pylist(), batch["toxic"].to_pylist()
            ):
                freqs_by_label[label].update(set(_words_and_stems(_tokenize(body))))
            for label, doc_freqs in enumerate(freqs_by_label):
                if doc_freqs:
                    counts = np.fromiter(doc_freqs.values(), np.int64)
                    yield pa.record_batch(
                        {
                            "term": list(doc_freqs),
                            "texts": counts,
                            "toxic": counts * label,
                        }
                    )

    def class_log_ratio(observed: Column, prior: float) -> Column:
        return F.coalesce(
            observed * F.log(observed / (prior * F.col("texts"))), F.lit(0.0)
        )

    toxic_rate = num_toxic / num_examples
    non_toxic_count = F.col("texts") - F.col("toxic")
    significant_terms = (
        examples.select("body", "toxic")
        .mapInArrow(count_doc_freqs, "term string, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") / F.col("texts") > toxic_rate + (1 - toxic_rate) / 4)
        .withColumn(
            "log_ratio",
            class_log_ratio(F.col("toxic"), toxic_rate)
            + class_log_ratio(non_toxic_count, 1 - toxic_rate),
        )
        # More examples yield more spuriously significant terms, so the threshold grows with them.
        .filter(F.col("log_ratio") > math.log(2 * num_examples))
    )
    return [
        row.term
        for row in significant_terms.orderBy(F.desc("log_ratio"), "term").take(limit)
    ]


def _calibrate(
    model: ToxicityModel,
    vectors: list[SparseVector],
    ids: np.ndarray,
    labels: np.ndarray,
) -> ToxicityModel:
    """Fit the model's slope and intercept by Platt scaling on leave-one-out k-NN votes."""
    if not labels.any():
        return replace(model, slope=0.0, intercept=-20.0)
    votes = []
    for vector, held_out_id in zip(vectors, ids):
        indices, similarities = model.index.top(vector, model.neighbours + 1)
        neighbour_positions = np.flatnonzero(model.example_ids[indices] != held_out_id)[
            : model.neighbours
        ]
        votes.append(
            model.vote(indices[neighbour_positions], similarities[neighbour_positions])
        )

    num_toxic = labels.sum()
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (len(labels) - num_toxic + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(design @ coefs)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - fitted) - 1e-3 * coefs)
    return replace(model, slope=float(coefs[0]), intercept=float(coefs[1]))


def _sigmoid(log_odds: float | np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
