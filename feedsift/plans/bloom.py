"""A blocked Bloom filter implemented with built-in Spark functions.

The filter is a table of bitmaps. Each key hashes to one block and a few bits within it, so a membership
test takes one broadcast join lookup. Tasks build partial bitmaps, which are merged with bitwise OR.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from feedsift.functions import bitmaps

# Gives a false positive rate of about 1 in 5,000.
BITS_PER_KEY = 24
# Maximum filter size. Additional keys raise the false positive rate but never cause false negatives.
FILTER_BYTES = 128 << 20

_BITS_PER_PROBE = bitmaps.BLOCK_SIZE.bit_length() - 1
_MAX_PROBES = 64 // _BITS_PER_PROBE


class BloomFilter(NamedTuple):
    """A Bloom filter stored as its non-empty ``blocks``, out of ``block_count``, with ``probes`` bit tests per key."""

    blocks: DataFrame
    block_count: int
    probes: int

    @classmethod
    def of(cls, keys_df: DataFrame, key_count: int) -> Self:
        """Build a filter from the single-column ``keys_df``, sized for ``key_count`` distinct values."""
        bit_count = min(BITS_PER_KEY * key_count, 8 * FILTER_BYTES)
        probes = min(
            max(round(math.log(2) * bit_count / max(key_count, 1)), 1), _MAX_PROBES
        )
        template = cls(keys_df, max(1, bit_count // bitmaps.BLOCK_SIZE), probes)
        block, positions = template._places(keys_df[0])
        positions_df = keys_df.select(
            block.alias("block"), explode(array(*positions)).alias("place")
        )
        return template._replace(
            blocks=positions_df.groupBy("block").agg(
                bitmaps.bitmap_agg("place").alias("bits")
            )
        )

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Keep rows whose ``key`` may be in the filter, without a shuffle. ``key`` must have the filter's key type."""
        return df.join(broadcast(self.blocks), self._is_set_for(df[key]), "left_semi")

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether :meth:`screen` would keep each row."""
        joined_df = df.join(broadcast(self.blocks), self._is_set_for(df[key]), "left")
        return joined_df.select(
            df["*"], self.blocks["block"].isNotNull().alias(output_col)
        )

    def _is_set_for(self, key: Column) -> Column:
        block, positions = self._places(key)
        bit_checks = [
            getbit(self.blocks["bits"][shiftright(pos, 6)], pos.bitwiseAND(63)) == 1
            for pos in positions
        ]
        return reduce(and_, bit_checks, block == self.blocks["block"])

    def _places(self, key: Column) -> tuple[Column, list[Column]]:
        key_hash = xxhash64(key)
        hash_slices = [
            shiftrightunsigned(key_hash, probe * _BITS_PER_PROBE)
            for probe in range(self.probes)
        ]
        positions = [
            hash_slice.bitwiseAND(bitmaps.BLOCK_SIZE - 1).cast("int")
            for hash_slice in hash_slices
        ]
        return pmod(xxhash64(key_hash), lit(self.block_count)), positions
