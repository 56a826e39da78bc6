"""Bloom filters for finding rows that may match another table, without shuffling those rows.

The other table's keys are hashed into a blocked Bloom filter (Putze, Sanders and Singler, 2007):
each key sets a few bits of one 64-bit word. The filter is a table with one row per word, so its
size is bounded regardless of the key count, and it is applied with an ordinary broadcast join. A
saturated filter gives more false positives, but never false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Gives a false positive rate of about 1 in 30.
KEYS_PER_WORD = 8
MAX_WORDS = 4_000_000

_BITS_PER_KEY = 4
_BIT_INDEX_WIDTH = 6


def build_bloom_filter(
    lookup_df: DataFrame, join_key: str, num_words: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of the table's keys and the join condition that tests membership.

    Null keys are treated like any other value. The key must have the same type on both sides.
    """
    key_hash = xxhash64(join_key)
    word_index = pmod(shiftright(key_hash, _BITS_PER_KEY * _BIT_INDEX_WIDTH), num_words)
    bitmask = _bits(key_hash)
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return broadcast(bloom_df), (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )


def split_by_match(
    df: DataFrame, lookup_df: DataFrame, join_key: str, among: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the materialized ``lookup_df``, and the rest.

    ``df`` is not shuffled. Rows that fail the ``among`` predicate always go to the second result.
    """
    keys_df = lookup_df.select(col(join_key).try_cast(df.schema[join_key].dataType))
    bloom_df, might_match = build_bloom_filter(
        keys_df, join_key, min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    )
    if among is not None:
        might_match &= among
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def _bits(key_hash: Column) -> Column:
    bit_positions = (
        shiftright(key_hash, n * _BIT_INDEX_WIDTH).bitwiseAND(63)
        for n in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
        for p in bit_positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), masks)
