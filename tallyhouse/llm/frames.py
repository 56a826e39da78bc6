"""DataFrame helpers that let corpus operators avoid text shuffles and column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from tallyhouse.llm.key_filter import filter_likely_matches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import estimate_size_bytes
from tallyhouse.sources.scratch import materialize

# Broadcasting a lookup table avoids shuffling the corpus text, which justifies a higher limit than
# Spark's auto-broadcast threshold. Set the row limit to -1 to disable these broadcasts.
BROADCAST_ROWS_KEY = "spark.tallyhouse.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 4_000_000
MAX_BROADCAST_BYTES = 32 * 2**20


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast byte and row limits."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS))
    )
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES and df.count() <= max_rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it passes :func:`is_broadcastable`."""
    return broadcast(df) if is_broadcastable(df) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with unique keys, without shuffling hot keys."""
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return lookup_join(df, lookup_df, key, how)


def join_lookup_prefiltered(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like :func:`join_lookup`, for inner or semi joins where few rows of ``df`` match.

    Even with a large lookup table, ``df`` is computed once and only likely matches are shuffled.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return lookup_join(
        materialize(filter_likely_matches(df, lookup_df, key)), lookup_df, key, how
    )


def wrap_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``helper_cols``, avoiding name collisions."""
    aliased_cols = (value.alias(name) for name, value in helper_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(wrapped_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and add ``extra_cols``, replacing any columns of the same name."""
    row = col("row")
    for name, value in extra_cols.items():
        row = row.withField(f"`{name}`", value)
    return wrapped_df.select(row.alias("row")).select("row.*")


def null_to_empty(text_col: str) -> Column:
    return coalesce(text_col, lit(""))
