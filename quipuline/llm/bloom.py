"""A blocked Bloom filter in built-in functions (Putze, Sanders and Singler, 2007).

A key picks one block of eight 64-bit words and sets one bit in each word. The filter is a table with a row
per block, so testing a key is one probe of a broadcast hash join and eight bit tests.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS_PER_BLOCK = 8
# Bounds the broadcast at 64 MB of bits. More keys only let more false positives through.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, digest: str, bits_per_key: float = 24
    ) -> "BlockedBloomFilter":
        """A filter of the 64-bit hashes in column ``digest``. ``rows`` is read twice."""
        n_blocks = min(
            max(math.ceil(rows.count() * bits_per_key / (64 * WORDS_PER_BLOCK)), 1),
            MAX_BLOCKS,
        )
        one = lit(1).cast("bigint")
        words = (
            bit_or(call_function("shiftleft", one, bit)).alias(name)
            for name, bit in _bit_masks(digest).items()
        )
        return cls(
            rows.groupBy(pmod(digest, lit(n_blocks)).alias("_block")).agg(*words),
            n_blocks,
        )

    def possible_hits(self, rows: DataFrame, digest: str) -> DataFrame:
        """All rows whose hash is in the filter, and a few others. Nothing is shuffled."""
        in_block = pmod(digest, lit(self.n_blocks)) == col("_block")
        all_set = reduce(
            operator.and_,
            (getbit(name, bit) == 1 for name, bit in _bit_masks(digest).items()),
        )
        return rows.join(broadcast(self.blocks), in_block & all_set).select(
            *rows.columns
        )


def _bit_masks(digest: str) -> dict[str, Column]:
    """A key's bit in each word, from a second hash so that it is independent of the block."""
    second = xxhash64(digest)
    return {
        f"_word{word}": shiftright(second, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    }
