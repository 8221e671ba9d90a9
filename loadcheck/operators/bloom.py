"""A split-block Bloom filter, built with an aggregation and probed with a join.

Each key sets two bits in each word of one block. The filter is a DataFrame with one row per block, so it can be
broadcast when small and shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BLOCK_COLUMN = "_bloom_block"
WORD_COLUMNS = ("_bloom_0", "_bloom_1", "_bloom_2", "_bloom_3")
BLOCK_BYTES = 40

# The false positive rate is about 1 in 5,000 at the target load and 1 in 3 at the maximum useful load.
KEYS_PER_BLOCK = 10
MAX_KEYS_PER_BLOCK = 64


class BloomFilter:
    """A Bloom filter with ``num_blocks`` blocks. The ``key`` types must match on the build and probe sides."""

    def __init__(self, key: Sequence[Column], num_blocks: int):
        self._block = pmod(xxhash64(*key), lit(num_blocks))
        self._masks = {
            word: _word_bitmask(xxhash64(lit(1), *key), i)
            for i, word in enumerate(WORD_COLUMNS)
        }

    def build(self, df: DataFrame) -> DataFrame:
        """Build the filter from the keys in ``df``, returning ``BLOCK_COLUMN`` and ``WORD_COLUMNS`` per non-empty block."""
        return (
            self.locate(df)
            .groupBy(BLOCK_COLUMN)
            .agg(*(bit_or(mask).alias(word) for word, mask in self._masks.items()))
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN``, the block index of each row's key."""
        return df.withColumn(BLOCK_COLUMN, self._block)

    def may_hold_key(self) -> Column:
        """Return whether all bits of a row's key are set. Use after left-joining ``locate`` output to the filter."""
        masked_words = (
            col(word).bitwiseAND(mask) for word, mask in self._masks.items()
        )
        return array(*masked_words) == array(*self._masks.values())


def _word_bitmask(key_hash: Column, word_index: int) -> Column:
    """Return the bitmask for one word, using 12 bits of the hash to select two bit positions."""
    one = lit(1).cast("bigint")
    first_bit, second_bit = (
        shiftright(key_hash, 12 * word_index + shift).bitwiseAND(63).cast("int")
        for shift in (0, 6)
    )
    return call_function("shiftleft", one, first_bit).bitwiseOR(
        call_function("shiftleft", one, second_bit)
    )
