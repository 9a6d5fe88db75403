import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import bloom

NON_MEMBER_HASHES = np.random.default_rng(1).integers(-(2**63), 2**63, 200_000)


def make_member_hashes(spark, count):
    hashes_df = spark.range(count).select(F.xxhash64("id"))
    return hashes_df, hashes_df.toArrow()[0].to_numpy()


@pytest.mark.parametrize("count", [0, 1000, 2_000_000])
def test_no_false_negatives_and_low_false_positive_rate(spark, count):
    hashes_df, member_hashes = make_member_hashes(spark, count)
    bloom_filter = bloom.BloomFilter.of(hashes_df, count)
    assert len(bloom_filter.passing(member_hashes)) == count
    assert len(bloom_filter.passing(NON_MEMBER_HASHES)) < 0.002 * len(NON_MEMBER_HASHES)


def test_caps_filter_size_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_SLOTS", 100)
    hashes_df, member_hashes = make_member_hashes(spark, 5000)
    bloom_filter = bloom.BloomFilter.of(hashes_df, 5000)
    assert (
        len(bloom_filter.slots.value) == 100
        and len(bloom_filter.passing(member_hashes)) == 5000
    )
