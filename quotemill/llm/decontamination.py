"""Find benchmark passages in a corpus with a prefix-filtered containment join.

A benchmark window is a set of word shingles, and a document can contain the window only if it
contains every shingle. Full containment therefore needs a prefix of just one shingle, and the
rarest in the corpus is the most selective. Documents are joined on those prefix shingles, candidate
pairs whose window would fall out of bounds are dropped, and the rest are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import flat_map, struct_udf
from quotemill.llm.bloom import BloomFilter
from quotemill.llm.corpus import (
    prepare_for_skew_join,
    text_bytes,
    text_key,
    unique_column_name,
)
from quotemill.llm.sequences import hash_items, rolling_hashes
from quotemill.llm.workspace import Materializer, materialize_result, workspace

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return one row per document with its overlapping word positions and benchmark items.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ASCII letters are lower-cased, and
    words are runs of digits, letters and non-ASCII characters. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. Returns ``doc_id``,
    ``text_key``, ``n_words``, and the sorted arrays ``hit_words`` (positions covered by any
    matched window) and ``item_ids``.

    Null texts have no words and match nothing. Item ids are deduplicated; an item with a null id
    contributes to ``hit_words`` but not to ``item_ids``. Duplicate documents each get a row.
    """
    with workspace(docs.sparkSession, "decontamination") as materialize:
        windows = materialize(_extract_benchmark_windows(benchmark, window_words))
        prefixes = _select_rarest_shingles(
            windows.select("words").distinct(), docs, shingle_words, materialize
        )
        probe_udf = struct_udf(
            partial(
                _find_candidate_shingles, _ShingleFilter.of(prefixes), window_words
            ),
            "n_words long, "
            "probes array<struct<token: long, position: int, origin: int, context: array<binary>>>",
        )
        candidates = docs.select(
            "doc_id", text_key().alias("text_key"), probe_udf(text_bytes()).alias("p")
        )
        candidates = materialize(candidates.select("doc_id", "text_key", "p.*"))
        occurrences = materialize(_find_window_occurrences(candidates, prefixes))

        positions = F.sequence("start", F.col("start") + F.size("words") - 1)
        hit_words = occurrences.groupBy("text_key").agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list(positions)))).alias(
                "hit_words"
            )
        )
        item_ids = (
            occurrences.select("text_key", "words")
            .distinct()
            .join(windows, "words")
            .groupBy("text_key")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        hits = prepare_for_skew_join(hit_words.join(item_ids, "text_key"))
        overlap = candidates.drop("probes").join(hits, "text_key", "left")
        coalesced_cols = {
            name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")
        }
        return materialize_result(
            overlap.withColumns(coalesced_cols), "benchmark-overlap"
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``benchmark_overlap`` finds no match."""
    key_name = unique_column_name(docs, "contaminated_key")
    overlap = benchmark_overlap(docs, benchmark, window_words).filter(
        F.size("hit_words") > 0
    )
    contaminated = overlap.select(F.col("text_key").alias(key_name)).distinct()
    return docs.join(
        prepare_for_skew_join(contaminated), text_key() == F.col(key_name), "left_anti"
    )


def _tokenize(body: bytes) -> list[bytes]:
    return body.translate(_NORMALISATION_TABLE).split()


def _extract_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    def extract_windows(body: bytes) -> tuple:
        words = _tokenize(body)
        starts = range(max(len(words) - width + 1, 1 if words else 0))
        return ([words[start : start + width] for start in starts],)

    windows_col = struct_udf(extract_windows, "windows array<array<binary>>")(
        text_bytes()
    )["windows"]
    items = benchmark.select("item_id", windows_col.alias("windows"))
    return items.select("item_id", F.explode("windows").alias("words")).distinct()


def _select_rarest_shingles(
    windows: DataFrame, docs: DataFrame, width: int, materialize: Materializer
) -> DataFrame:
    """Return each window with the ``token``, ``width`` and ``offset`` of its rarest shingle."""

    def extract_shingles(words: list[bytes]) -> Iterator[tuple]:
        effective_width = min(width, len(words))
        tokens = (
            rolling_hashes(hash_items(words), effective_width).view(np.int64).tolist()
        )
        return (
            (words, token, effective_width, offset)
            for offset, token in enumerate(tokens)
        )

    schema = "words array<binary>, token long, width int, offset int"
    shingles = materialize(flat_map(windows, extract_shingles, schema))
    shingle_filter = _ShingleFilter.of(shingles)

    def extract_tokens(body: bytes) -> set[tuple]:
        return {(token,) for token, _ in shingle_filter.passing(_tokenize(body))}

    doc_freqs = (
        flat_map(docs.select(text_bytes()), extract_tokens, "token long")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "token", "width", "offset")
    shingle_freqs = shingles.join(prepare_for_skew_join(doc_freqs), "token", "left")
    rarest = shingle_freqs.groupBy("words").agg(F.min(sort_key).alias("best"))
    return materialize(
        rarest.select("words", "best.token", "best.width", "best.offset")
    )


def _find_candidate_shingles(screen: _ShingleFilter, reach: int, body: bytes) -> tuple:
    """Return a text's word count and its candidate prefix shingles with their context words."""
    words, candidates = _tokenize(body), []
    for token, position in screen.passing(words):
        context_start = max(0, position - reach + 1)
        candidates.append(
            (token, position, context_start, words[context_start : position + reach])
        )
    return len(words), candidates


def _find_window_occurrences(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the verified start positions of each window (``words``) in each distinct text."""
    start = F.col("position") - F.col("offset")
    size = F.size("words")
    in_bounds = (size <= F.col("n_words")) & start.between(0, F.col("n_words") - size)
    candidate_words = F.when(
        in_bounds, F.slice("context", start - F.col("origin") + 1, size)
    )
    return (
        candidates.select("text_key", "n_words", F.inline("probes"))
        .join(prefixes, "token")
        .filter(candidate_words == F.col("words"))
        .select("text_key", "words", start.alias("start"))
        .distinct()
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """Bloom filter that drops non-matching shingles before the shuffle.

    Its size grows with the benchmark.
    """

    widths: list[int]
    tokens: BloomFilter

    @classmethod
    def of(cls, shingles: DataFrame) -> _ShingleFilter:
        """Build a filter from the ``token`` and ``width`` columns of ``shingles``."""
        stats = shingles.agg(F.collect_set("width"), F.approx_count_distinct("token"))
        widths, token_count = stats.first()
        return cls(
            sorted(widths), BloomFilter.of(shingles.select("token"), token_count)
        )

    def passing(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the token and position of each shingle of ``words`` that passes the filter."""
        hashes = hash_items(words)
        for width in self.widths:
            tokens = rolling_hashes(hashes, width).view(np.int64)
            positions = self.tokens.passing(tokens)
            yield from zip(tokens[positions].tolist(), positions.tolist())
