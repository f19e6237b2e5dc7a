"""A Bloom filter stored as a table of 64-bit words, so that it is built and applied with plain DataFrame operations.

Its size is fixed in advance, regardless of the number of keys. Each key sets a few bits of a single word.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from fangrid.sources.scratch import materialize

BITS_PER_KEY = 3

# Size of one word in a broadcast table, including its index and Spark's overhead.
BYTES_PER_WORD = 48

# The false positive rate is about 1% at the ideal load, and 50% or more above the maximum load.
IDEAL_KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32


def _word_index(key_hash: Column, num_words: int) -> Column:
    return shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


@dataclass(frozen=True)
class BloomFilter:
    table: DataFrame
    words: int

    @classmethod
    def build(
        cls, df: DataFrame, key_hash: Column, row_count: int, max_bytes: int
    ) -> "BloomFilter | None":
        """Build a filter from the 64-bit hashes of `row_count` rows, or return None if it would saturate at `max_bytes`."""
        num_words = min(
            max_bytes // BYTES_PER_WORD, row_count // IDEAL_KEYS_PER_WORD + 1
        )
        if row_count >= num_words * MAX_KEYS_PER_WORD:
            return None
        table = df.groupBy(_word_index(key_hash, num_words).alias("_word")).agg(
            bit_or(_bit_mask(key_hash)).alias("_bits")
        )
        return cls(materialize(table), num_words)

    def apply(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return every row whose hash is in the filter, possibly with some false positives."""
        mask = _bit_mask(key_hash)
        might_contain = (_word_index(key_hash, self.words) == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self.table), might_contain, "semi")
