"""A blocked Bloom filter over 64-bit hashes, built by an aggregation and probed inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each slot has 64 bits. Two hashes per slot give a false positive rate of about 0.1%.
HASHES_PER_SLOT = 2
MIN_SLOTS = 1 << 16
# Cap the filter at 64 MB. Beyond that, false positives increase, but there are no false negatives.
MAX_SLOTS = 1 << 23

# The four lowest 6-bit fields of a hash select the bits to set; the higher bits select the slot.
_BIT_SHIFTS = (0, 6, 12, 18)
_SLOT_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter for hashes, with few false positives and no false negatives."""

    slots: Broadcast[np.ndarray]

    @classmethod
    def of(cls, hashes: DataFrame, expected_items: int) -> BloomFilter:
        """Build a filter from one column of longs, sized for ``expected_items`` distinct values."""
        num_slots = min(max(expected_items // HASHES_PER_SLOT, MIN_SLOTS), MAX_SLOTS)
        masks = (
            F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
            for shift in _BIT_SHIFTS
        )
        populated_slots = (
            hashes.toDF("hash")
            .groupBy(
                F.pmod(F.shiftright("hash", _SLOT_SHIFT), F.lit(num_slots)).alias(
                    "slot"
                )
            )
            .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)).alias("bits"))
            .toArrow()
        )
        slots = np.zeros(num_slots, np.int64)
        slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(slots))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed ``hashes`` that the filter might contain."""
        slots = self.slots.value
        slot_values = slots[(hashes >> _SLOT_SHIFT) % len(slots)]
        bits = (slot_values >> (hashes >> shift & 63) for shift in _BIT_SHIFTS)
        return np.flatnonzero(reduce(np.bitwise_and, bits) & 1)
