"""Five-stage pipeline that filters, deduplicates and mixes raw documents into a training corpus.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, regardless of their names. Every stage accepts nulls, duplicate rows and empty input; see
the individual operators for how these are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.corpus import force_shuffle_join
from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.mixing import mix_sources, explode_copies, word_count
from quotemill.llm.simhash import drop_near_duplicates
from quotemill.llm.substring_dedup import remove_repeated_windows
from quotemill.llm.suffix_dedup import remove_repeated_bytes
from quotemill.llm.toxicity import drop_toxic, fit_toxicity
from quotemill.llm.workspace import materialize_result, workspace
from quotemill.operators.frames import with_column_evaluated_once


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled examples. Empty texts are kept."""
    examples, labels = (
        queries.read(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(examples, labels), queries.TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each SimHash group. Texts without words form a single group."""
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages and drop any documents left blank as a result.

    The suffix array pass removes every occurrence of a long repeated substring. A passage of fifty
    short words can fall below its byte threshold, so a second pass removes such passages from all
    but the first document containing them. ``n_chars`` is updated to match. Documents without
    duplicate passages, including those with null text, are unchanged.
    """
    byte_deduped = remove_repeated_bytes(
        force_shuffle_join(_wrap_documents(docs)), queries.MIN_REPEAT_BYTES
    )
    remaining_docs = materialize_result(
        _apply_kept_text(byte_deduped), "without-long-repeats"
    )
    return _apply_kept_text(
        remove_repeated_windows(_wrap_documents(remaining_docs), keep_layout=True)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts without words are kept."""
    benchmark = queries.read(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW_WORDS)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of each document, with ``size`` and ``epoch`` columns."""
    docs_with_size = docs.drop("size", "epoch").select(
        F.struct("*").alias("document"), "doc_id", "source", word_count().alias("size")
    )
    return explode_copies(mix_sources(docs_with_size, **queries.MIX_PARAMS)).select(
        "document.*", "size", "epoch"
    )


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_passages),
    ("benchmark_decontamination", decontamination),
    ("source_mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), final_name)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct to avoid collisions with columns operators add."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text")


def _apply_kept_text(deduped: DataFrame) -> DataFrame:
    """Unwrap documents, applying ``kept_text`` to modified ones and dropping those left blank."""
    doc_schema = deduped.schema["document"].dataType
    updated_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in doc_schema.names:
        n_chars = F.length("kept_text").cast(doc_schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    is_unchanged = F.col("n_removed") == 0
    return (
        with_column_evaluated_once(deduped, "kept_text", F.col("kept_text"))
        .filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
        .select(
            F.when(is_unchanged, F.col("document"))
            .otherwise(updated_doc)
            .alias("document")
        )
        .select("document.*")
    )
