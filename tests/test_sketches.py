import bisect
from datetime import timedelta

from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.analytics import queries, sketches
from quotemill.functions.times import timestamp_lit
from tests.support import NOW, ago, make_df, run_sql, snapshot, values


def assert_quantiles(sorted_values, probabilities, estimates):
    rank_tolerance = len(sorted_values) / sketches.QUANTILE_ACCURACY * 2 + 1
    for probability, estimate in zip(probabilities, estimates, strict=True):
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank, "not one of the values"
        assert (
            min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_latency_quantiles(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    _, groups = run_sql(
        """SELECT api_name, coalesce(day::VARCHAR, 'all'), list(duration ORDER BY duration)
           FROM (SELECT *, timestamp::DATE AS day FROM api_request_logs WHERE duration IS NOT NULL)
           GROUP BY api_name, ROLLUP (day)""",
        data_dir,
    )
    actual_rows = values(queries.approx_latency_quantiles(spark, data_dir))
    for (*group_key, durations), row in zip(sorted(groups), actual_rows, strict=True):
        assert row[:3] == (*group_key, len(durations))
        assert_quantiles(durations, (0.5, 0.95, 0.99), row[3:])


def test_change_quantiles(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    _, daily_changes = run_sql(
        """SELECT snapshot_time::DATE, list(price_change_24h ORDER BY price_change_24h)
           FROM processed_market WHERE price_change_24h IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    actual_rows = values(queries.approx_change_quantiles(spark, data_dir))
    for (day, changes), row in zip(sorted(daily_changes), actual_rows, strict=True):
        assert row[:3] == (
            day,
            len(changes),
            sum(abs(change) > 50 for change in changes),
        )
        assert_quantiles(changes, (0.01, 0.5, 0.99), row[3:])


def test_active_coins_uses_calendar_day_windows_and_counts_empty_id(spark):
    observations = [("", 0), ("", 6), ("a", 6), ("b", 7), ("c", 29), ("d", 30)]
    rows = [
        snapshot(coin_id=coin, snapshot_time=ago(days=days))
        for coin, days in observations
    ]
    actual_rows = values(
        sketches.active_coins(make_df(spark, schemas.PROCESSED_MARKET, rows))
    )
    assert (len(actual_rows), actual_rows[-1]) == (5, (NOW.date(), 1, 1, 2, 4))


def test_active_coin_estimates_are_within_tolerance_at_high_cardinality(spark):
    # Each day has 40,000 distinct coins, half of which also appear the next day.
    day_offset = F.floor(F.col("id") / 40_000)
    market_df = spark.range(400_000).select(
        (F.col("id") - day_offset * 20_000).cast("string").alias("coin_id"),
        (timestamp_lit(NOW) + F.lit(timedelta(days=1)) * day_offset).alias(
            "snapshot_time"
        ),
    )
    estimates = values(sketches.active_coins(market_df))[-1][2:]
    for estimate, exact_count in zip(
        estimates, (40_000, 160_000, 220_000), strict=True
    ):
        assert abs(estimate / exact_count - 1) < 0.03
