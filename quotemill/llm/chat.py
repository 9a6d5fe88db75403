"""Deduplicate cumulative conversation snapshots and render them for training.

Chat logs often store a new snapshot of a conversation after every turn. To detect these, each turn
gets a rolling 128-bit prefix hash, and a conversation is dropped if its final hash matches a
non-final hash of another. Turns are partitioned into *parts* (ranges of turn numbers) so that no
task has to hold all of a very long conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.corpus import prepare_for_skew_join
from quotemill.llm.workspace import Materializer, materialize_result, workspace

# ChatML format string for one turn, with placeholders for the role and text.
CHATML_TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ["high", "low"]


def format_chats(
    turns: DataFrame, turn_format: str = CHATML_TURN_FORMAT, turns_per_part: int = 4096
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are compared by role and text, and turn numbers are used only for ordering. Among
    duplicate conversations, the one with the smallest ID is kept.

    Returns ``conv_id``, ``part``, ``n_turns`` and ``text``. Each conversation is one row (part 0)
    unless its turn numbers cross a multiple of ``turns_per_part``, in which case concatenating its
    parts in order gives the full text. Rows with a null ``conv_id`` are dropped, and duplicate rows
    count once. Null text defaults to an empty string and a null role to ``unknown``. Null turn
    numbers sort last, and ties are broken by role and text.
    """
    with workspace(turns.sparkSession, "chat") as materialize:
        turns = materialize(_number_turns(turns, turns_per_part))
        maximal_parts = _get_maximal_conversation_parts(
            materialize(_compute_prefix_hashes(turns, materialize))
        )
        rendered = F.struct(
            "place", F.format_string(turn_format, "role", "text").alias("text")
        )
        parts = (
            turns.join(maximal_parts, _PART_KEY, "left_semi")
            .groupBy(*_PART_KEY)
            .agg(
                F.count("*").alias("n_turns"),
                F.array_join(F.sort_array(F.collect_list(rendered))["text"], "").alias(
                    "text"
                ),
            )
        )
        return materialize_result(parts, "chats")


def _number_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and assign each a ``part`` and a 1-based position (``place``) within it."""
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = F.floor(F.col("turn") / turns_per_part)
    unnumbered_stats = (
        turns.groupBy("conv_id")
        .agg(
            F.max(part).alias("last_part"),
            F.count_if(F.isnull("turn")).alias("unnumbered"),
        )
        .filter("unnumbered > 0")
    )
    salt = F.pmod(
        F.xxhash64("role", "text"), F.ceil(F.col("unnumbered") / turns_per_part)
    )
    unnumbered = turns.filter("turn IS NULL").join(
        prepare_for_skew_join(unnumbered_stats), "conv_id"
    )
    unnumbered = unnumbered.select(
        *turns.columns, F.coalesce("last_part", F.lit(0)) + salt
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return (
        turns.filter("turn IS NOT NULL")
        .withColumn("part", part)
        .union(unnumbered)
        .distinct()
        .withColumn("place", F.row_number().over(part_window))
    )


def _compute_prefix_hashes(turns: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute each turn's conversation prefix hash (``high``, ``low``) and ``is_last`` flag.

    The hash is a running XOR of (ordinal, role, text) digests, so it can be carried across parts.
    """
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_sizes = turns.groupBy(*_PART_KEY).count()
    offsets = part_sizes.select(
        *_PART_KEY,
        _coalesce_zero(F.sum("count").over(preceding_window)).alias("offset"),
        F.sum("count").over(conv_window).alias("length"),
    )
    ordinal = F.col("offset") + F.col("place")
    content_hash = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    content_hashes = turns.select(*_PART_KEY, "place", content_hash.alias("content"))
    digest = F.sha2(F.concat_ws(":", ordinal, "content"), 256)
    digests = content_hashes.join(offsets, _PART_KEY).select(
        *_PART_KEY,
        "place",
        (ordinal == F.col("length")).alias("is_last"),
        *(
            F.conv(F.substring(digest, 1 + 16 * i, 16), 16, -10)
            .cast("long")
            .alias(name)
            for i, name in enumerate(_HASH_COLUMNS)
        ),
    )
    digests = materialize(digests)

    part_hashes = digests.groupBy(*_PART_KEY).agg(
        *(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS)
    )
    carry_cols = (
        _coalesce_zero(F.bit_xor(name).over(preceding_window)).alias(name)
        for name in _HASH_COLUMNS
    )
    carry_hashes = part_hashes.select(*_PART_KEY, F.struct(*carry_cols).alias("carry"))
    running_window = Window.partitionBy(*_PART_KEY).orderBy("place")
    prefix_hash_cols = (
        F.bit_xor(name)
        .over(running_window)
        .bitwiseXOR(F.col("carry")[name])
        .alias(name)
        for name in _HASH_COLUMNS
    )
    return digests.join(carry_hashes, _PART_KEY).select(
        *_PART_KEY, "is_last", *prefix_hash_cols
    )


def _get_maximal_conversation_parts(prefixes: DataFrame) -> DataFrame:
    final_hashes = (
        prefixes.filter("is_last")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    non_final_hashes = prefixes.filter("NOT is_last").select(*_HASH_COLUMNS).distinct()
    maximal_convs = final_hashes.join(non_final_hashes, _HASH_COLUMNS, "left_anti")
    return (
        prefixes.select(*_PART_KEY)
        .distinct()
        .join(maximal_convs, "conv_id", "left_semi")
    )


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
