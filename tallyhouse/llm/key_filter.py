"""Prefilter the large side of a join with a Bloom filter to reduce the shuffle."""

from pyspark.sql import DataFrame

from tallyhouse.operators.bloom import MAX_WORDS, build_bloom_filter

# The false positive rate is about 1 in 900 up to 8 million keys, and 1 in 100 at 20 million.
KEYS_PER_WORD = 2


def filter_likely_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Keep rows whose ``key`` is in the materialized ``lookup_df``, plus a few false positives.

    ``df`` is not shuffled. Null keys match like any other value, and the join key must have the
    same type on both sides.
    """
    num_words = min(lookup_df.count() // KEYS_PER_WORD + 1, max_words)
    return df.join(*build_bloom_filter(lookup_df, key, num_words), "left_semi")
