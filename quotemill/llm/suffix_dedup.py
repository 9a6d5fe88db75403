"""Remove every long byte string that occurs more than once in a corpus, using a suffix array.

Sorting one suffix per byte would shuffle dozens of times the corpus size. Three optimizations
reduce the input to the difference-cover algorithm without missing any repeats:

- Long texts are split into overlapping chunks, and duplicate texts or chunks are sorted only once.
- The symbols are content-defined phrases, about one per 64 bytes (see ``phrases``).
- Unique phrases are discarded, unless they terminate a run of repeated phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.adjacent_suffixes import (
    CONTEXT_FIELDS,
    ROWS_PER_BLOCK,
    find_repeated_spans,
)
from quotemill.llm.batches import flat_map, struct_udf
from quotemill.llm.corpus import (
    distinct_texts,
    force_shuffle_join,
    text_bytes,
    text_key,
    join_results,
)
from quotemill.llm.count_min import find_candidate_repeats
from quotemill.llm.phrases import SEGMENT_FIELDS, PhraseChunker
from quotemill.llm.sequences import SPANS_TYPE, merge_spans, slices_outside_spans
from quotemill.llm.suffix_array import assign_lexicographic_names, rank_suffixes
from quotemill.llm.workspace import Materializer, materialize_result, workspace

# Maximum number of windows per chunk, which bounds the work a task does for a single text.
WINDOWS_PER_CHUNK = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    rows_per_block: int = ROWS_PER_BLOCK,
    windows_per_piece: int = WINDOWS_PER_CHUNK,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere.

    Texts are UTF-8. All occurrences are removed, including overlapping ones within a document, but
    matches never cross document boundaries. Substrings are matched against the original input.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged half-open ranges), ``kept_bytes`` and
    ``kept_text`` (the decoded remainder, without partially removed characters) to every row. A null
    text is treated as empty. Ids are ignored: duplicate rows count as repeats, so their entire text
    is removed if it is at least ``min_bytes`` long.
    """
    chunker = PhraseChunker(min_bytes)
    chunks = _split_into_chunks(docs, min_bytes, windows_per_piece)
    with workspace(docs.sparkSession, "suffix-dedup") as materialize:
        texts = materialize(distinct_texts(chunks))
        segments = materialize(_extract_candidate_segments(texts, chunker))
        contexts = _rank_anchor_contexts(segments, chunker, materialize)
        spans = find_repeated_spans(contexts, chunker, materialize, rows_per_block)
        matches = materialize_result(
            _map_spans_to_texts(spans, texts, chunks), "repeated-bytes"
        )

    remove_spans_udf = struct_udf(
        _cut,
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, "
        "kept_bytes binary, kept_text string",
    )
    return join_results(
        docs,
        text_key(),
        matches,
        lambda match: remove_spans_udf(text_bytes(), match["spans"]),
    )


def _split_into_chunks(
    docs: DataFrame, window: int, windows_per_piece: int
) -> DataFrame:
    """Split texts into chunks with ``whole_key`` and ``offset``; each window is in exactly one."""
    offsets = F.sequence(F.lit(0), F.length("body") - window, F.lit(windows_per_piece))
    chunk = F.substring("body", F.col("offset") + 1, windows_per_piece + window - 1)
    return (
        docs.filter(F.octet_length("text") >= window)
        .select("doc_id", text_key().alias("whole_key"), text_bytes().alias("body"))
        .withColumn("offset", F.explode(offsets))
        .select("doc_id", "whole_key", "offset", chunk.alias("text"))
    )


def _map_spans_to_texts(
    spans: DataFrame, texts: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return each affected text's ``key`` and ``spans``. Duplicate chunks are covered in full."""
    grouped_spans = spans.groupBy("text_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    affected = texts.join(force_shuffle_join(grouped_spans), "text_id", "left")
    affected = affected.filter("copies > 1 OR spans IS NOT NULL")
    full_span = F.array(F.array(F.lit(0), "length"))
    chunk_spans = F.when(F.col("copies") > 1, full_span).otherwise(F.col("spans"))
    absolute_spans = F.transform(
        chunk_spans, lambda span: F.transform(span, lambda pos: pos + F.col("offset"))
    )
    return (
        chunks.withColumns({"key": text_key(), "length": F.length("text")})
        .select("whole_key", "offset", "key", "length")
        .distinct()
        .join(force_shuffle_join(affected), "key")
        .groupBy(F.col("whole_key").alias("key"))
        .agg(F.flatten(F.collect_list(absolute_spans)).alias("spans"))
    )


def _extract_candidate_segments(texts: DataFrame, chunker: PhraseChunker) -> DataFrame:
    """Discard unique phrases and return the remaining segments, each with a ``string_id``."""
    total_bytes = texts.agg(F.sum(F.length("body"))).first()[0] or 0
    candidates = find_candidate_repeats(
        texts, chunker.phrase_hashes, 2 * total_bytes // chunker.spacing
    )
    candidate_texts = texts.select("text_id", "body").join(
        force_shuffle_join(candidates), "text_id"
    )
    segments = flat_map(candidate_texts, chunker.stretches, SEGMENT_FIELDS)
    return segments.withColumn("string_id", F.monotonically_increasing_id())


def _rank_anchor_contexts(
    segments: DataFrame, chunker: PhraseChunker, materialize: Materializer
) -> DataFrame:
    """Return the bytes surrounding each anchor, with the ``rank`` of its suffix."""

    def enumerate_phrases(
        string_id: int, body: bytes, anchors: list[int]
    ) -> Iterator[tuple]:
        return (
            (string_id, *phrase) for phrase in enumerate(chunker.phrases(body, anchors))
        )

    phrases = flat_map(
        segments.select("string_id", "body", "anchors"),
        enumerate_phrases,
        "string_id long, position int, phrase binary",
    )
    alphabet = materialize(
        assign_lexicographic_names(phrases, ["phrase"])
    ).withColumnRenamed("name", "symbol")
    depth = segments.agg(F.max("depth")).first()[0] or 0
    ranks = (
        rank_suffixes(
            phrases.join(force_shuffle_join(alphabet), "phrase"), depth, materialize
        )
        .groupBy("string_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "rank")))["rank"].alias(
                "ranks"
            )
        )
    )
    ranked_segments = segments.join(force_shuffle_join(ranks), "string_id")
    return flat_map(
        ranked_segments.select(
            "text_id", "offset", "body", "anchors", "first_windows", "ranks"
        ),
        partial(_iter_anchor_contexts, chunker.window),
        f"{CONTEXT_FIELDS}, rank long",
    )


def _iter_anchor_contexts(
    window: int,
    text_id: int,
    offset: int,
    body: bytes,
    anchors: list[int],
    first_windows: list[int],
    ranks: list[int],
) -> Iterator[tuple]:
    ends = [*first_windows[1:], anchors[-1] + 1]
    for anchor, first_window, end, rank in zip(anchors, first_windows, ends, ranks):
        last_window = min(end - 1, len(body) - window)
        if first_window <= last_window:
            before = body[first_window:anchor][::-1]
            after = body[anchor : anchor + window]
            yield text_id, offset + anchor, anchor - last_window, anchor - first_window, before, after, rank


def _cut(body: bytes, spans: list[list[int]] | None) -> tuple:
    removed_spans = merge_spans(spans or ())
    parts = slices_outside_spans(body, removed_spans)
    kept_bytes = b"".join(parts)
    kept_text = "".join(part.decode(errors="ignore") for part in parts)
    return len(body), len(body) - len(kept_bytes), removed_spans, kept_bytes, kept_text
