"""A Bloom filter on keys, used to avoid shuffling rows that cannot have a match.

The filter is a table of at most `2 ** WORD_BITS` 64-bit words, so it can be broadcast regardless
of the key count. It has no false negatives. The false positive rate is about 1 in 200 at four
million keys and rises beyond that, so callers must still compare the keys of candidate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 20
BITS_PER_KEY = 4

_WORD, _BITS = "_filter_word", "_filter_bits"


def key_hash(keys: Sequence[str]) -> Column:
    """Return the 64-bit hash of the key columns, aliased as `key_hash`."""
    return F.xxhash64(*keys).alias("key_hash")


def build_bloom_filter(hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter from the `key_hash` column."""
    word_index, mask = _word_index_and_mask(F.col("key_hash"))
    return hashes.groupBy(word_index.alias(_WORD)).agg(F.bit_or(mask).alias(_BITS))


def build_duplicate_key_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of duplicate keys, shuffling only the key hashes."""
    return build_bloom_filter(
        df.groupBy(key_hash(keys)).count().filter(F.col("count") > 1)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against `bloom_filter`."""
    word_index, mask = _word_index_and_mask(F.xxhash64(*keys))
    joined = df.withColumn(_WORD, word_index).join(
        F.broadcast(bloom_filter), _WORD, "left"
    )
    might_contain = F.coalesce(_BITS, F.lit(0)).bitwiseAND(mask) == mask
    candidates, unmatched = (
        joined.filter(condition) for condition in (might_contain, ~might_contain)
    )
    return candidates.drop(_WORD, _BITS), unmatched.drop(_WORD, _BITS)


def _word_index_and_mask(hash_value: Column) -> tuple[Column, Column]:
    """Derive the word index from the hash's high bits and the bit mask from its low bits."""
    positions = (
        F.shiftright(hash_value, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    word_index = F.shiftrightunsigned(hash_value, 64 - WORD_BITS)
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
