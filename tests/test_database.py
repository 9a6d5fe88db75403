"""Tests for JDBC publishing, using the embedded database that ships with Spark."""

from decimal import Decimal

import pytest
from quotemill.plans.refresh import MARTS
from quotemill.schemas import MARKET_OVERVIEW, TOP_GAINERS
from quotemill.sources.database import SETTINGS_PREFIX, configured_database
from tests.support import NOW, ONE_MICROSECOND, ago, make_df, values

TODAY, YESTERDAY = NOW.date(), ago(days=1).date()


@pytest.fixture
def database(spark):
    return configured_database(spark, allow_embedded=True)


def make_top_gainers_df(spark, *rows):
    columns = ("coin_id", "snapshot_date", "symbol", "price")
    return make_df(spark, TOP_GAINERS, [dict(zip(columns, row)) for row in rows])


def test_round_trip_preserves_values(spark, database):
    row = {
        "snapshot_date": TODAY,
        "total_market_cap": Decimal("1e20") + Decimal("0.01"),
    }
    overview_df = make_df(
        spark, MARKET_OVERVIEW, [{**row, "updated_at": NOW + ONE_MICROSECOND}]
    )
    assert database.publish(overview_df, MARKET_OVERVIEW) == 1
    assert values(database.read(MARKET_OVERVIEW)) == values(overview_df)


def test_upsert_updates_measures_and_preserves_labels(spark, database):
    database.publish(
        make_top_gainers_df(spark, ("a", TODAY, "A", 1), ("b", TODAY, "B", 2)),
        TOP_GAINERS,
    )
    database.publish(
        make_top_gainers_df(spark, ("a", TODAY, "X", None), ("c'", TODAY, None, 3)),
        TOP_GAINERS,
    )
    assert values(database.read(TOP_GAINERS), "coin_id", "symbol", "price") == [
        ("a", "A", None),
        ("b", "B", 2),
        ("c'", None, 3),
    ]


def test_keys_differing_only_in_trailing_spaces_stay_distinct(spark, database):
    gainers_df = make_top_gainers_df(spark, ("a", TODAY, "A ", 1), ("a ", TODAY, "", 2))
    for _ in range(2):
        database.publish(gainers_df, TOP_GAINERS)
    assert values(database.read(TOP_GAINERS)) == values(gainers_df)


def test_publishing_empty_df_deletes_only_replaced_dates(spark, database):
    database.publish(
        make_top_gainers_df(spark, ("a", YESTERDAY), ("a", TODAY)), TOP_GAINERS
    )
    database.publish(make_top_gainers_df(spark), TOP_GAINERS, replacing=[TODAY])
    assert values(database.read(TOP_GAINERS), "snapshot_date") == [YESTERDAY]


def test_failed_transaction_rolls_back_deletes(spark, database):
    database.publish(make_top_gainers_df(spark, ("a", TODAY)), TOP_GAINERS)
    with pytest.raises(Exception, match="duplicate key"):
        database.publish(
            make_top_gainers_df(spark, ("b", TODAY), ("b", TODAY)),
            TOP_GAINERS,
            replacing=[TODAY],
        )
    assert values(database.read(TOP_GAINERS), "coin_id") == ["a"]


def test_rejects_values_that_overflow_column_type(spark, database):
    with pytest.raises(Exception, match="symbol does not fit"):
        database.publish(
            make_top_gainers_df(spark, ("a", TODAY, "x" * 4001)), TOP_GAINERS
        )
    overflow_df = make_df(
        spark, MARKET_OVERVIEW, [{"snapshot_date": TODAY, "total_volume": 10**29}]
    )
    with pytest.raises(Exception, match="total_volume does not fit"):
        database.publish(overflow_df, MARKET_OVERVIEW)


def test_reads_jdbc_settings_from_session_config(spark, configure):
    with pytest.raises(ValueError, match="jdbc.url"):
        configured_database(spark)
    # The URL and password are dummy test values.
    configure(SETTINGS_PREFIX + "url", "jdbc:example://db.invalid/reports")
    configure(SETTINGS_PREFIX + "password", "not-a-secret")
    database = configured_database(spark)
    assert database.properties == {"password": "not-a-secret"}
    assert "db.invalid" in repr(database) and "not-a-secret" not in repr(database)
