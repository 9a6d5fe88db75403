import numpy as np
import pytest

from quotemill import schemas
from quotemill.analytics import correlation
from tests.support import ago, make_df, snapshot, values

DAYS = 200


def make_market_df(spark, closes):
    """Build daily snapshots from closing prices, giving earlier coins a larger market cap."""
    rows = [
        snapshot(
            coin_id=coin,
            snapshot_time=ago(days=DAYS - day),
            price=f"{close:.8f}",
            market_cap=99 - rank,
        )
        for rank, (coin, prices) in enumerate(closes.items())
        for day, close in enumerate(prices)
    ]
    return make_df(spark, schemas.PROCESSED_MARKET, rows)


def test_correlation_is_null_for_constant_returns(spark):
    closes = {
        "doubling": 2.0 ** np.arange(40),
        "peg": np.ones(40),
        "wild": np.tile([1, 3, 2, 7], 10),
    }
    closes["mirror"] = 42 / closes["wild"]
    actual = values(correlation.leader_correlations(make_market_df(spark, closes)))
    assert len(actual) == 6
    assert [row for row in actual if row[3] is not None] == [
        ("mirror", "wild", 39, pytest.approx(-1))
    ]


def test_comovement_groups_are_transitive_and_link_only_to_leaders(spark):
    # The correlation of two coins' returns is roughly the cosine of the angle between them.
    angles = {
        "w": 0,
        "x": 10,
        "y": 35,
        "z": 75,
        "far": 200,
        "a": 110,
        "lone": 280,
        "twin": 281,
    }
    factors = np.random.default_rng(0).normal(0, 0.01, (2, DAYS))
    closes = {
        coin: 100
        * np.exp(
            np.cumsum([np.cos(np.radians(angle)), np.sin(np.radians(angle))] @ factors)
        )
        for coin, angle in angles.items()
    }
    assert values(
        correlation.comovement_groups(make_market_df(spark, closes), leaders=5)
    ) == [
        ("a", "z", "a", 5),
        ("far", None, "far", 1),
        ("lone", None, "lone", 1),
        ("twin", None, "twin", 1),
        ("w", "x", "a", 5),
        ("x", "w", "a", 5),
        ("y", "x", "a", 5),
        ("z", "y", "a", 5),
    ]
