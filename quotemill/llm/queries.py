"""Queries that run each corpus operator on a full dataset table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.chat import format_chats
from quotemill.llm.decontamination import benchmark_overlap
from quotemill.llm.language import fit_languages, identify_languages
from quotemill.llm.licences import scan_licences
from quotemill.llm.mixing import mix_sources, word_count
from quotemill.llm.neighbours import build_index, find_nearest_neighbours
from quotemill.llm.simhash import near_duplicate_groups
from quotemill.llm.substring_dedup import remove_repeated_windows
from quotemill.llm.suffix_dedup import remove_repeated_bytes
from quotemill.llm.toxicity import fit_toxicity, score_toxicity
from quotemill.llm.workspace import materialize_result

TOXICITY_THRESHOLD = 0.7
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
MIN_REPEAT_BYTES = 400
BENCHMARK_WINDOW_WORDS = 10
MIX_PARAMS = {"weights": (5, 2, 1), "total": 1.5, "max_epochs": 2}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all duplicated 400-byte substrings."""
    return remove_repeated_bytes(
        read(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 50-word passages seen in earlier documents."""
    return remove_repeated_windows(
        read(spark, data_dir, "documents"), window_words=50
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"), **SIMHASH_PARAMS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of the labels ``held_out`` from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching passages."""
    return scan_licences(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read(spark, data_dir, "documents")
    sizes = materialize_result(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    return mix_sources(sizes, **MIX_PARAMS).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched word count and matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark_overlap(docs, benchmark, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations that are not a prefix of another, rendered as ChatML."""
    return format_chats(read(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_guess").alias("lang_pred"),
        "score",
        (F.col("language") != F.col("best_guess")).alias("rejected"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
