"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each source is repeated for as many full epochs as fit in its target, and the remainder is filled
with documents whose hash is below a threshold. The threshold is found by iteratively refining a
histogram of hash ranges. A larger budget only raises the threshold, so mixes with the same seed
are nested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.corpus import join_results
from quotemill.llm.workspace import Materializer, materialize_result, workspace

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60
_BUCKET_BITS = 12


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace; null counts as 0."""
    n_words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"\S+"))
    return n_words.cast("long")


def mix_sources(
    docs: DataFrame, weights: Weights, total: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``docs`` must have ``doc_id``, ``source`` and ``size`` columns. A budget of ``total`` times the
    corpus size is allocated to the sources by weight. Each source is capped at ``max_epochs`` times
    its own size, and the excess is redistributed to the others. ``weights`` is either a mapping
    from source to weight (default 0) or a sequence assigned round-robin to the sources in code
    point order, nulls last.

    Adds ``source_size``, ``target`` and ``copies`` to every row. Each source deviates from its
    target by at most half a document. A null source is its own group, and a null size counts as 0.
    Rows with the same id and size are sampled together.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", size), 64 - _HASH_BITS
    )
    with workspace(docs.sparkSession, "mixing") as materialize:
        # Wrap the source in a struct to make the join key null-safe.
        doc_hashes = docs.select(
            F.struct("source").alias("pool"), size.alias("size"), doc_hash.alias("lot")
        )
        doc_hashes = materialize(doc_hashes)
        source_sizes = doc_hashes.groupBy("pool").agg(
            F.sum("size").alias("source_size")
        )
        targets = materialize(
            _allocate_budget(source_sizes, weights, total, max_epochs)
            .withColumn("epochs", F.floor(F.try_divide("target", "source_size")))
            .withColumn("budget", F.expr("greatest(target - epochs * source_size, 0)"))
        )
        thresholds = compute_hash_thresholds(
            doc_hashes, targets.select("pool", "budget"), materialize
        )
        plan = targets.join(thresholds, ["pool", "budget"], "left")
        plan = materialize_result(plan.withColumn("key", F.col("pool.source")), "mix")

    def build_result(source_plan: Column) -> Column:
        copies = source_plan["epochs"] + (doc_hash < source_plan["threshold"]).cast(
            "int"
        )
        return F.struct(
            source_plan["source_size"].alias("source_size"),
            source_plan["target"].alias("target"),
            F.coalesce(copies, F.lit(0)).cast("int").alias("copies"),
        )

    return join_results(docs, F.col("source"), plan, build_result)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``epoch`` column."""
    sampled_docs = mixed_docs.filter(F.col("copies") > 0)
    return sampled_docs.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def compute_hash_thresholds(
    doc_hashes: DataFrame, budgets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute the hash ``threshold`` for each ``pool`` and ``budget``.

    The total size of the rows whose hash (``lot``) is below the threshold is as close as possible
    to the budget. A pool may have several budgets; a budget at or above the pool's size produces no
    row. Each iteration subdivides only the bucket where the cumulative size exceeds the budget,
    until that bucket contains a single hash value.
    """
    boundary_buckets = budgets.withColumns(
        {"bucket": F.lit(0), "unspent": F.col("budget")}
    )
    bucket_window = Window.partitionBy("pool", "budget").orderBy("bucket")
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        histogram = (
            doc_hashes.withColumn("bucket", F.shiftright("lot", shift))
            .join(
                boundary_buckets.select("pool", "budget", "bucket", "unspent"),
                ["pool", "bucket"],
            )
            .withColumn("bucket", F.shiftright("lot", shift - _BUCKET_BITS))
            .groupBy("pool", "budget", "unspent", "bucket")
            .agg(
                F.sum("size").alias("size"),
                F.min("lot").alias("low"),
                F.max("lot").alias("high"),
            )
        )
        preceding_size = F.sum("size").over(bucket_window) - F.col("size")
        histogram = histogram.withColumn("unspent", F.col("unspent") - preceding_size)
        boundary_buckets = materialize(
            histogram.filter("0 <= unspent AND unspent < size")
        )
        if boundary_buckets.filter("low < high").isEmpty():
            break
    return boundary_buckets.selectExpr(
        "pool", "budget", "low + int(2 * unspent > size) AS threshold"
    )


def _allocate_budget(
    source_sizes: DataFrame, weights: Weights, total: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget with the water-filling algorithm, given one row per source.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming that all
    preceding sources are capped gives a lower bound on the fill level of the rest, so the maximum
    of these bounds is the true level.
    """
    global_window = Window.partitionBy()
    cap_order_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "pool"
    )
    capped_size = F.sum("cap").over(cap_order_window) - F.col("cap")
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide("cap", "weight").desc_nulls_first(), F.desc("pool"))
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * total - capped_size, uncapped_weight
    )
    allocation = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    return (
        source_sizes.withColumn("weight", _source_weight(F.col("pool.source"), weights))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("level", level)
        .select("pool", "source_size", F.least("cap", allocation).alias("target"))
    )


def _source_weight(source: Column, weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(value) for value in weights])[source_index % len(weights)]
