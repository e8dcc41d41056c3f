"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

BITS_PER_HASH = 128
# 32 MiB. Exceeding the filter's capacity raises the false positive rate but never causes false negatives.
MAX_BITS = 1 << 28
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that derives three bit indices from different slices of each hash."""

    blocks: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of hashes."""
        num_bits = min(
            1 << (BITS_PER_HASH * (hashes.count() + 1)).bit_length(), MAX_BITS
        )
        bit_indices = array(
            *(
                shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
                for shift in _SHIFTS
            )
        )
        nonzero_blocks = (
            hashes.toDF("hash")
            .select(explode(bit_indices).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("block"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        blocks = np.zeros(num_bits // 64, np.int64)
        blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the unsigned hashes that may be in the filter."""
        positions = np.flatnonzero(self._is_set(hashes, _SHIFTS[0]))
        for shift in _SHIFTS[1:]:
            positions = positions[self._is_set(hashes[positions], shift)]
        return positions

    def _is_set(self, hashes: np.ndarray, shift: int) -> np.ndarray:
        bit_indices = (hashes >> shift) & (64 * len(self.blocks) - 1)
        return (
            self.blocks[(bit_indices >> 6).view(np.int64)] >> (bit_indices & 63)
        ) & 1 == 1
