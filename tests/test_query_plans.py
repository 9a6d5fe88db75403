"""Test the physical plan properties that let queries scale on a large cluster."""

import re

import pytest

from quotemill.analytics import queries as analytics
from quotemill.models import queries as models
from quotemill.named_queries import NAMED_QUERIES
from quotemill.sources import queries as sources

READ_ONLY_QUERIES = [
    name
    for name, query in NAMED_QUERIES.items()
    if query.__module__.split(".")[1] in ("sources", "operators", "analytics")
]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        query(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cartesian_products_nested_loops_or_row_wise_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", plan_of(NAMED_QUERIES[name])
    )


def test_lookback_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of(analytics.volume_trends)
    assert "GreaterThanOrEqual(snapshot_time,2025-05-01T18:30)" in plan
    assert "price" not in re.search("ReadSchema: .*", plan)[0]


def test_coin_filter_is_pushed_down(plan_of):
    assert "EqualTo(coin_id,bitcoin)" in plan_of(analytics.sentiment_vs_btc)


@pytest.mark.parametrize(
    "query", [sources.parse_market, sources.collect_candles, sources.parse_sentiment]
)
def test_payloads_are_parsed_once(plan_of, query):
    plan = plan_of(query)
    assert plan.count("from_json") == 1
    assert "EqualTo(status,success)" in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(analytics.top_gainers)
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(analytics.backfill_top_movers)
    )


def test_snapshot_candle_join_uses_no_window(plan_of):
    assert "Window" not in plan_of(analytics.snapshot_vs_candle)


def test_chunk_boundaries_are_literals_in_plan(plan_of, small_chunks):
    plan = plan_of(analytics.price_jumps)
    assert re.search(r"hashpartitioning\(coin_id#\d+, source#\d+, _chunk", plan)
    assert "from_json" not in plan


@pytest.mark.parametrize(
    "query", [analytics.snapshot_vs_candle, models.snapshot_anomaly_model]
)
def test_aqe_splits_skewed_join_partitions(
    spark, data_root, small_chunks, configure, capsys, query
):
    # Scale all size thresholds down together so the test data behaves like a large table.
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    result_df = query(spark, str(data_root / "sf0.1"))
    result_df.toArrow()
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out
