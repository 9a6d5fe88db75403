"""Remove passages that already occur in an earlier document, using a count-min sketch prefilter."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quotemill.llm.batches import flat_map, struct_udf
from quotemill.llm.corpus import (
    distinct_texts,
    force_shuffle_join,
    id_nulls_last,
    prepare_for_skew_join,
    text_bytes,
    text_key,
    join_results,
)
from quotemill.llm.count_min import ITEMS_PER_SHARD, find_candidate_repeats
from quotemill.llm.sequences import (
    SPANS_TYPE,
    hash_items,
    merge_spans,
    slices_outside_spans,
    rolling_hashes,
)
from quotemill.llm.workspace import materialize_result, workspace

_TYPICAL_WORD_BYTES = 6
_WORD_PATTERN = re.compile(rb"\S+")


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 50,
    items_per_shard: int = ITEMS_PER_SHARD,
    keep_layout: bool = False,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are matched against the original input. The
    first pass estimates window counts with a count-min sketch. The second groups the candidate
    duplicates by a 128-bit digest of their words to eliminate false positives.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open word ranges) and ``kept_text``
    (the remaining words, joined by single spaces) to every row. A null text has no words. Texts
    shorter than a window and repeats confined to one text are not removed. Rows with the same id
    are not deduplicated against each other, and null ids are ordered last.

    With ``keep_layout``, ``kept_text`` preserves the original formatting, dropping only the removed
    words and their trailing whitespace.
    """
    with workspace(docs.sparkSession, "substring-dedup") as materialize:
        texts = materialize(distinct_texts(docs))
        total_bytes = texts.agg(F.sum(F.length("body"))).first()[0] or 0
        candidates = find_candidate_repeats(
            texts,
            lambda body: rolling_hashes(hash_items(body.split()), window_words),
            total_bytes // _TYPICAL_WORD_BYTES,
            items_per_shard,
        )
        candidate_texts = texts.join(
            force_shuffle_join(materialize(candidates)), "text_id"
        )
        windows = flat_map(
            candidate_texts.select("text_id", "first_id", "body", "positions"),
            partial(_iter_window_digests, window_words),
            "text_id long, first_id long, position int, digest binary",
        )
        duplicate_windows = _find_duplicate_windows(materialize(windows))
        matches = texts.join(force_shuffle_join(duplicate_windows), "text_id", "left")
        matches = matches.filter((F.col("copies") > 1) | F.col("starts").isNotNull())
        matches = materialize_result(
            matches.select("key", "first_id", "starts"), "repeated-windows"
        )

    remove_spans_udf = struct_udf(
        partial(_cut, window_words, keep_layout),
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string",
    )

    def build_result(match: Column) -> Column:
        return remove_spans_udf(
            text_bytes(), id_nulls_last() > match["first_id"], match["starts"]
        )

    result = join_results(docs, text_key(), force_shuffle_join(matches), build_result)
    return result.withColumn(
        "kept_text", F.coalesce("kept_text", F.col("text").cast("string"))
    )


def _remove_word_spans(body: bytes, spans: list[tuple[int, int]]) -> str | None:
    """Remove word spans from the text. Return None if there are none, to avoid serializing it."""
    if not spans:
        return None
    starts = [*(word.start() for word in _WORD_PATTERN.finditer(body)), len(body)]
    byte_spans = [(starts[start], starts[end]) for start, end in spans]
    return b"".join(slices_outside_spans(body, byte_spans)).decode(errors="replace")


def _iter_window_digests(
    width: int, text_id: int, first_id: int, body: bytes, positions: list[int]
) -> Iterator[tuple]:
    words = body.split()
    joined = b" ".join(words)
    offsets = [0, *accumulate(len(word) + 1 for word in words)]
    for pos in positions:
        yield text_id, first_id, pos, xxh3_128_digest(
            joined[offsets[pos] : offsets[pos + width] - 1]
        )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return, per text, the ``starts`` of windows shared with a text of smaller ``first_id``."""
    shared_digests = (
        windows.groupBy("digest")
        .agg(F.min("first_id").alias("earliest"), F.max("first_id").alias("latest"))
        .filter("earliest < latest")
    )
    return (
        windows.join(
            force_shuffle_join(prepare_for_skew_join(shared_digests)), "digest"
        )
        .filter("first_id > earliest")
        .groupBy("text_id")
        .agg(F.collect_list("position").alias("starts"))
    )


def _cut(
    width: int,
    keep_layout: bool,
    body: bytes,
    is_later_copy: bool | None,
    starts: list[int] | None,
) -> tuple:
    words = body.split()
    if is_later_copy and len(words) >= width:
        removed_spans = [(0, len(words))]
    else:
        removed_spans = merge_spans((start, start + width) for start in starts or ())
    kept_words = list(chain.from_iterable(slices_outside_spans(words, removed_spans)))
    kept_text = (
        _remove_word_spans(body, removed_spans)
        if keep_layout
        else b" ".join(kept_words).decode(errors="replace")
    )
    return len(words), len(words) - len(kept_words), removed_spans, kept_text
