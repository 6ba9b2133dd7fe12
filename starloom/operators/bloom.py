"""A blocked Bloom filter stored as a table of 64-bit words, so that it never has to fit on one machine.

All bits of a key fall in one word, so a probe is a single equi-join. See Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starloom.operators.joins import lookup

# About 21 bits of storage per key, for a false positive rate of 1 in 500.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7


@dataclass(frozen=True)
class BloomFilter:
    """A filter represented by its non-zero words, as rows of ``word`` and ``bits``, and its total word count."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        word_count = df.count() // KEYS_PER_WORD + 1
        by_word = df.groupBy(_word_index(key, word_count).alias("word"))
        return cls(by_word.agg(bit_or(_bit_mask(key)).alias("bits")), word_count)

    def surely_absent(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is definitely absent. Pass distinct keys of the type the filter was built with."""
        probes = df.withColumn("_word", _word_index(key, self.word_count))
        joined = lookup(probes, self.words.toDF("_word", "_bits"), "_word", "left")
        unset_bits = bitwise_not(coalesce("_bits", lit(0)))
        return joined.filter(_bit_mask(key).bitwiseAND(unset_bits) != 0).select(
            df.columns
        )


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bit_mask(key: str) -> Column:
    """Build the key's 64-bit mask. A single hash supplies all bit positions, using six bits for each."""
    key_hash = xxhash64(key, lit("bits"))
    one = lit(1).cast("bigint")
    bits = [
        call_function("shiftleft", one, _bit_position(key_hash, i))
        for i in range(BITS_PER_KEY)
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _bit_position(key_hash: Column, index: int) -> Column:
    return shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
