import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from quotemill import schemas
from quotemill.functions import numbers, ratios, times


def assert_function_results(spark, function, cases, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"given {data_type}"
    )
    results = [row[0] for row in input_df.select(function(F.col("given"))).collect()]
    assert dict(zip(cases, results)) == cases


def round_exact(value: Fraction, scale: int) -> Fraction:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


def test_parse_number_accepts_only_finite_numbers(spark):
    valid = {
        "12.5": 12.5,
        " 12.5\t": 12.5,
        "1.2e-06": 1.2e-6,
        "+7": 7,
        ".5": 0.5,
        "5.": 5,
    }
    invalid = [
        None,
        "",
        "abc",
        "NaN",
        "-Infinity",
        "inf",
        "1,234.50",
        "1d",
        "0x1p3",
        "1e999",
        "1 2",
    ]
    assert_function_results(
        spark, numbers.parse_number, {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_number_returns_null_for_non_finite_doubles(spark):
    assert_function_results(
        spark,
        numbers.parse_number,
        {1e-7: 1e-7, float("inf"): None, float("nan"): None},
        "double",
    )


def test_round_to_type_rounds_from_exact_digits(spark):
    cases = {
        "1234567890123456.123456785": Decimal("1234567890123456.12345679"),
        "-0.000000005": Decimal("-0.00000001"),
        "1e-999999999": 0,
        "9999999999999999.999999995": None,
        "abc": None,
    }
    assert_function_results(
        spark,
        lambda col: numbers.round_to_type(
            col, numbers.parse_number(col), schemas.PRICE
        ),
        cases,
    )


def test_parse_integer_accepts_only_in_range_integer_literals(spark):
    cases = {"57": 57, "-7": -7, "57.0": None, "1e2": None, "9" * 30: None, None: None}
    assert_function_results(spark, numbers.parse_integer, cases)


def test_parse_time_converts_iso_strings_to_utc(spark):
    cases = {
        "2024-06-01T23:30:00-02:00": datetime(2024, 6, 2, 1, 30),
        "2024-06-01 12:00:00.000001+0530": datetime(2024, 6, 1, 6, 30, 0, 1),
        "2024-06-01T12:00:00-00:30": datetime(2024, 6, 1, 12, 30),
        "2024-06-01T12:00+02": datetime(2024, 6, 1, 10),
        " 2024-06-01T12:00Z ": datetime(2024, 6, 1, 12),
        "2024-06-01": datetime(2024, 6, 1),
        # This time falls in a DST gap in the session time zone.
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            ["2025-02-30 10:00:00", "2025-01-01 25:00:00", "12:00", "2025", "", None]
        ),
    }
    assert_function_results(spark, times.parse_time, cases)


def test_to_utc_converts_timezone_aware_timestamps(spark):
    noon_in_berlin = datetime(2024, 6, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    cases = {noon_in_berlin: datetime(2024, 6, 1, 10)}
    assert_function_results(
        spark, lambda col: times.to_utc(col, TimestampType()), cases, "timestamp"
    )


def test_from_epoch_returns_null_when_out_of_range(spark):
    cases = {
        1717243200000: datetime(2024, 6, 1, 12),
        -1000: datetime(1969, 12, 31, 23, 59, 59),
    }
    assert_function_results(
        spark,
        lambda col: times.from_epoch(col, "MILLISECOND"),
        {**cases, 2**62: None},
        "bigint",
    )


@pytest.mark.parametrize(
    "kind", [schemas.PRICE, schemas.DOLLARS, schemas.QUANTITY, schemas.PERCENT]
)
def test_rounded_quotient_rounds_correctly_near_midpoint(spark, kind):
    counts = [
        1,
        2,
        3,
        99,
        101,
        9_999,
        10_001,
        999_999,
        1_000_001,
        2_000_000,
        999_999_999,
    ]
    unscaled_pairs = [
        (sign * (count * 15 // 2 + offset), count)
        for count in counts
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    input_df = spark.createDataFrame(
        [
            (Decimal(total).scaleb(-kind.scale), count)
            for total, count in unscaled_pairs
        ],
        f"total decimal({min(kind.precision + 10, 38)},{kind.scale}), count bigint",
    )
    mean = ratios.rounded_quotient(F.col("total"), F.col("count"), kind)
    for total, count, result in input_df.select("*", mean).collect():
        assert result == round_exact(Fraction(total) / count, kind.scale)


def test_rounded_percent_avoids_double_rounding(spark):
    rng = random.Random(0)
    pairs = [
        (123449996, 10**9),
        (12345, 10**5),
        (-12345, 10**5),
        (0, 7),
        (1, 3),
        (10**23, 1),
    ]
    pairs += [
        (rng.randrange(-(10**20), 10**20), rng.randrange(1, 10**20)) for _ in range(200)
    ]
    input_df = spark.createDataFrame(
        [
            tuple(Decimal(unscaled).scaleb(-8) for unscaled in pair)
            for pair in [*pairs, (5, 0)]
        ],
        "part decimal(24,8), whole decimal(24,8)",
    )
    percent = ratios.rounded_percent(
        F.col("part"), F.col("whole"), schemas.WIDE_PERCENT
    )
    for part, whole, result in input_df.select("*", percent).collect():
        assert result == (
            round_exact(Fraction(part) / Fraction(whole) * 100, 2) if whole else None
        )
