"""A blocked Bloom filter of 64-bit hashes (Putze, Sanders and Singler, 2007), built and probed with column functions.

A hash selects one block of eight 64-bit words and one bit in each word, so a probe is a single lookup.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

WORDS_PER_BLOCK = 8
BIT_INDEX_WIDTH = 6
MAX_BLOCKS = 2**19


@dataclass(frozen=True)
class BlockedBloom:
    """A Bloom filter with `blocks` blocks. `table` holds one (`_block`, `_words`) row per non-empty block."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, key_hash: Column, bits_per_key: float = 16
    ) -> "BlockedBloom":
        """Build a filter from the `key_hash` values of `rows`. 16 bits per key give about 0.1% false positives.

        Size is capped at MAX_BLOCKS (32 MiB) so it can always be broadcast. More keys only add false positives.
        """
        n_blocks = (
            min(
                math.ceil(rows.count() * bits_per_key / (64 * WORDS_PER_BLOCK)),
                MAX_BLOCKS - 1,
            )
            | 1
        )
        words = array(*(bit_or(_bit_mask(key_hash, i)) for i in range(WORDS_PER_BLOCK)))
        return cls(
            rows.groupBy(pmod(key_hash, lit(n_blocks)).alias("_block")).agg(
                words.alias("_words")
            ),
            n_blocks,
        )

    def possible_hits(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return all rows whose `key_hash` is in the filter, plus a few false positives, without shuffling `rows`."""
        return self._probed(rows, key_hash, "left_semi")

    def sure_misses(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows that are definitely not in the filter: the complement of `possible_hits`."""
        return self._probed(rows, key_hash, "left_anti")

    def _probed(self, rows: DataFrame, key_hash: Column, how: str) -> DataFrame:
        bit_checks = (
            col("_words")[i].bitwiseAND(_bit_mask(key_hash, i)) != 0
            for i in range(WORDS_PER_BLOCK)
        )
        in_block = pmod(key_hash, lit(self.blocks)) == col("_block")
        return rows.join(
            broadcast(self.table), reduce(operator.and_, bit_checks, in_block), how
        )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = shiftright(key_hash, BIT_INDEX_WIDTH * word_index).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
