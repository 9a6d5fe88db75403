"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import prepare_for_skew_join
from quotemill.llm.workspace import Materializer


def component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``edges`` has two long columns, ``high`` and ``low``, with ``high > low``. No iteration
    increases the edge count or collects a node's neighbours, and even long chains converge in a
    few iterations.
    """
    edges, previous_stats = materialize(edges), None
    while (stats := _compute_convergence_stats(edges)) != previous_stats:
        edges = materialize(_small_star(_large_star(edges)))
        previous_stats = stats
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _compute_convergence_stats(edges: DataFrame) -> tuple:
    """Return the edge count and the sum of all endpoint IDs.

    Iterations only merge edges or lower their endpoints, so these totals change until convergence.
    """
    endpoint_sum = F.col("high").cast("decimal(20, 0)") + F.col("low")
    return tuple(edges.agg(F.count("*"), F.sum(endpoint_sum)).first())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
