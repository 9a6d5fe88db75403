"""Find the exact byte spans covered by repeated windows, using a suffix array of anchors.

Each row represents the windows that start ``near`` to ``far`` bytes before one anchor. It stores
the bytes ``after`` the anchor and, reversed, the bytes ``before`` it. Two windows that start ``d``
bytes before their anchors are equal if their rows share ``d`` bytes of ``before`` and the rest of
the window in ``after``. Sorting makes rows with a common prefix adjacent, so comparing adjacent
rows finds every repeat.

Rows are compared in blocks of bounded size, regardless of how often a passage occurs. A window is
unresolved only if the run of rows sharing its prefix reaches a block boundary. One representative
of each such window is compared in a second pass, in blocks sorted by ``before``. The few that
remain are resolved with a group-by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import force_shuffle_join, prepare_for_skew_join
from quotemill.llm.phrases import PhraseChunker
from quotemill.llm.workspace import Materializer

CONTEXT_FIELDS = (
    "text_id long, anchor int, near int, far int, before binary, after binary"
)
ROWS_PER_BLOCK = 4096

_OUTCOME_FIELDS = f"{CONTEXT_FIELDS}, start int, end int"


def find_repeated_spans(
    contexts: DataFrame,
    chunker: PhraseChunker,
    materialize: Materializer,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return spans (``text_id``, ``start``, ``end``) that cover exactly the repeated windows.

    Spans may overlap. ``contexts`` must have the ``CONTEXT_FIELDS`` and each anchor's ``rank`` in
    the suffix array.
    """
    window_size = chunker.window

    def compare_by_suffix(block: pa.Table) -> pa.Table:
        return _find_repeats_in_block(
            block.sort_by("rank"), window_size, ordered_by="after"
        )

    def compare_by_prefix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                block = pa.table(batch.slice(start, rows_per_block))
                yield from _find_repeats_in_block(
                    block, window_size, ordered_by="before"
                ).to_batches()

    blocks = contexts.withColumn("block", F.expr(f"rank div {rows_per_block}")).groupBy(
        "block"
    )
    first_pass = materialize(blocks.applyInArrow(compare_by_suffix, _OUTCOME_FIELDS))
    window_overlap = F.substring("after", 1, window_size - chunker.spacing + 1)
    unresolved = first_pass.filter("near IS NOT NULL").orderBy(
        window_overlap, "before", "text_id"
    )
    second_pass = materialize(unresolved.mapInArrow(compare_by_prefix, _OUTCOME_FIELDS))
    spans = (
        first_pass.union(second_pass)
        .filter("start IS NOT NULL")
        .select("text_id", "start", "end")
    )
    return spans.union(
        _find_repeats_by_grouping(second_pass.filter("near IS NOT NULL"), window_size)
    )


def _find_repeats_by_grouping(contexts: DataFrame, window_size: int) -> DataFrame:
    """Find repeats among the remaining unresolved windows by grouping on their bytes."""
    windows = contexts.withColumn("ahead", F.explode(F.sequence("near", "far"))).select(
        "text_id",
        "ahead",
        (F.col("anchor") - F.col("ahead")).alias("start"),
        F.expr(
            f"substr(before, 1, ahead) || substr(after, 1, {window_size} - ahead)"
        ).alias("bytes"),
    )
    repeated = windows.groupBy("ahead", "bytes").count().filter("count > 1")
    matches = windows.join(
        force_shuffle_join(prepare_for_skew_join(repeated)),
        ["ahead", "bytes"],
        "left_semi",
    )
    return matches.select(
        "text_id", "start", (F.col("start") + window_size).alias("end")
    )


def _find_repeats_in_block(
    block: pa.Table, window_size: int, ordered_by: str
) -> pa.Table:
    """Return each row's span of windows repeated in ``block`` and its unresolved offset range."""
    near, far, anchor = (block[name].to_numpy() for name in ("near", "far", "anchor"))
    before_lcp = _LcpArray(block["before"].to_pylist(), in_order=ordered_by == "before")
    after_lcp = _LcpArray(block["after"].to_pylist(), in_order=ordered_by == "after")
    repeated = np.zeros((len(block), far.max() + 1), bool)
    unresolved = np.zeros_like(repeated)
    for offset in range(near.min(), far.max() + 1):
        rows = np.flatnonzero((near <= offset) & (offset <= far))
        before_runs = before_lcp.runs(offset)
        after_runs = after_lcp.runs(window_size - offset)
        _, first_indices, group_ids, counts = np.unique(
            before_runs[rows] * len(block) + after_runs[rows],
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        repeated[rows, offset] = counts[group_ids] > 1
        runs = before_runs if ordered_by == "before" else after_runs
        first_rows = rows[first_indices]
        unresolved[first_rows, offset] = (runs[first_rows] == runs[0]) | (
            runs[first_rows] == runs[-1]
        )

    is_repeated = repeated.any(axis=1)
    is_unresolved = unresolved.any(axis=1)
    min_offset, max_offset = _first_and_last_true(repeated)
    near, far = _first_and_last_true(unresolved)
    unresolved_indices = pa.array(np.arange(len(block)), mask=~is_unresolved)
    result_columns = {
        "text_id": block["text_id"],
        "anchor": block["anchor"],
        "near": pa.array(near, pa.int32(), mask=~is_unresolved),
        "far": pa.array(far, pa.int32(), mask=~is_unresolved),
        "before": block["before"].take(unresolved_indices),
        "after": block["after"].take(unresolved_indices),
        "start": pa.array(anchor - max_offset, pa.int32(), mask=~is_repeated),
        "end": pa.array(
            anchor - min_offset + window_size, pa.int32(), mask=~is_repeated
        ),
    }
    return pa.table(result_columns).filter(is_repeated | is_unresolved)


def _first_and_last_true(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices of the first and last true value in each row."""
    return mask.argmax(axis=1), mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1)


class _LcpArray:
    """Longest common prefix (LCP) lengths between adjacent byte strings in sorted order."""

    def __init__(self, strings: list[bytes], in_order: bool):
        order = range(len(strings))
        order = np.array(order if in_order else sorted(order, key=strings.__getitem__))
        lengths = np.array([len(string) for string in strings])[order]
        padded = np.array(strings, f"S{lengths.max() + 1}")[order]
        matrix = padded.view(np.uint8).reshape(len(strings), -1)
        mismatches = matrix[1:] != matrix[:-1]
        mismatches[:, -1] = True
        lcp_lengths = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        self._shared = np.concatenate(([matrix.shape[1]], lcp_lengths))
        self._places = order.argsort()

    def runs(self, prefix_length: int) -> np.ndarray:
        """Return each string's run ID, where a run shares its first ``prefix_length`` bytes."""
        run_ids = (self._shared < prefix_length).cumsum()
        return (run_ids - run_ids[0])[self._places]
