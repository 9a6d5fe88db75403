"""Compare the skew-resistant operators with brute-force results on data with a hot key."""

import itertools
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill.operators.asof import asof_join_within_hour
from quotemill.operators.runs import label_runs, merge_intervals
from quotemill.operators.series import Series
from quotemill.operators.smoothing import decaying_sums
from tests.support import ONE_MICROSECOND, ago, assert_same_rows, values

ORDER_COLUMNS = ["time", "id"]


def make_key_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


@pytest.fixture(scope="module")
def events():
    """Return events sorted by key, time and id. The hot key has many rows per timestamp."""
    rng = random.Random(0)
    keys = ["hot"] * 1500 + ["warm"] * 300 + [f"cold-{n % 40}" for n in range(200)]
    return sorted(
        (
            key,
            ago(minutes=rng.randrange(12)) + ONE_MICROSECOND,
            n,
            rng.choice([None, 0, 0, 0, rng.randrange(500)]),
        )
        for n, key in enumerate(keys)
    )


@pytest.fixture
def rows(spark, small_chunks, events):
    return spark.createDataFrame(
        events, "key string, time timestamp_ntz, id bigint, value int"
    )


def test_hot_key_is_split_into_small_window_partitions(rows):
    def build_size_column(window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"size": F.count("*").over(unbounded_window)}

    sizes_df = Series.of(rows, ["key"], ORDER_COLUMNS).with_neighbours(
        rows, build_size_column
    )
    assert max(values(sizes_df, "size")) < 80


@pytest.mark.parametrize("before, after", [(1, 0), (0, 1), (100, 100)])
def test_window_frames_span_chunk_boundaries(rows, before, after):
    def collect_frame_ids(window):
        return {"near": F.collect_list("id").over(window.rowsBetween(-before, after))}

    series = Series.of(rows, ["key"], ORDER_COLUMNS, reach=max(before, after))
    assert series.cuts
    chunked_df = series.with_neighbours(rows, collect_frame_ids)
    assert values(chunked_df) == values(
        rows.withColumns(collect_frame_ids(make_key_window()))
    )


def test_running_totals_span_chunk_boundaries(rows):
    chunked_df = Series.of(rows, ["key"], ORDER_COLUMNS).with_running_totals(
        rows, {"total": F.col("id")}
    )
    assert values(chunked_df) == values(
        rows.withColumn("total", F.sum("id").over(make_key_window()))
    )


def test_label_runs_matches_brute_force(rows, events):
    expected = []
    for key, key_events in itertools.groupby(events, lambda event: event[0]):
        runs = [
            list(run)
            for _, run in itertools.groupby(key_events, lambda event: event[3])
        ]
        for run_no, (run, next_run) in enumerate(
            itertools.zip_longest(runs, runs[1:]), 1
        ):
            expected.append(
                (
                    key,
                    run_no,
                    len(run),
                    run[0][2],
                    run[-1][2],
                    next_run and next_run[0][2],
                )
            )
    runs_df = label_runs(rows, ["key"], ORDER_COLUMNS, ["value"])
    assert (
        values(
            runs_df, "key", "run_no", "length", "first.id", "last.id", "following.id"
        )
        == expected
    )


def test_single_run_can_span_all_chunks(rows):
    runs_df = label_runs(
        rows.withColumn("value", F.lit(1)), ["key"], ORDER_COLUMNS, ["value"]
    )
    assert values(runs_df.filter("key = 'hot'"), "run_no", "length") == [(1, 1500)]


def test_merges_intervals_exactly_max_gap_apart(spark):
    hours_ago = [(20, 12), (19, 18), (10, 10), (8, 8)]
    intervals = [("k", ago(hours=start), ago(hours=end), 1) for start, end in hours_ago]
    separate_interval = ("k", ago(hours=6) + ONE_MICROSECOND, ago(hours=5), 1)
    df = spark.createDataFrame(
        [*intervals, separate_interval],
        "key string, a timestamp_ntz, b timestamp_ntz, n int",
    )
    merged_df = merge_intervals(df, ["key"], "a", "b", timedelta(hours=2), {"n": F.sum})
    assert values(merged_df) == [
        ("k", ago(hours=20), ago(hours=8), 4),
        separate_interval,
    ]


def test_decaying_sums_carry_across_many_blocks(spark):
    rng = random.Random(0)
    decays = {"fast": 0.1, "slow": 0.999}
    inputs = [("k", n, rng.uniform(0, 1e15), float(n == 1)) for n in range(1, 5001)]
    expected = itertools.accumulate(
        inputs,
        lambda acc, row: (*row[:2], acc[2] * 0.1 + row[2], acc[3] * 0.999 + row[3]),
    )
    df = spark.createDataFrame(
        inputs, "key string, position bigint, fast double, slow double"
    )
    assert_same_rows(decaying_sums(df, ["key"], "position", decays).collect(), expected)


def test_asof_join_matches_latest_row_within_hour(spark):
    rng = random.Random(0)
    left_times = [
        ago(minutes=30 * n) + offset * ONE_MICROSECOND
        for n in range(60)
        for offset in (-1, 0, 1)
    ]
    right_times = rng.sample(left_times, 20)
    left_df = spark.createDataFrame(
        [("k", time) for time in left_times], "key string, t timestamp_ntz"
    )
    right_df = spark.createDataFrame(
        [("k", time) for time in right_times], "key string, s timestamp_ntz"
    )
    assert values(asof_join_within_hour(left_df, right_df, "key", "t", "s")) == [
        (
            "k",
            time,
            max(
                (s for s in right_times if time - timedelta(hours=1) < s <= time),
                default=None,
            ),
        )
        for time in sorted(left_times)
    ]
