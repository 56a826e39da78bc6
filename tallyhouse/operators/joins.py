"""Skew-resistant joins that choose their strategy based on table size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    forall,
    greatest,
    grouping,
    lit,
    when,
)

from tallyhouse.functions.missing import is_true
from tallyhouse.operators.bloom import split_by_match
from tallyhouse.session import fits_broadcast, get_parallelism
from tallyhouse.sources.scratch import materialize

PROBE_FRACTION = 0.01
MIN_PROBE_HITS = 10
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: list | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with unique keys: inner, left, left_semi or left_anti.

    A lookup table within the broadcast threshold is broadcast, so ``df`` is not shuffled.
    Otherwise ``df`` is split: rows with null or hot keys are broadcast-joined to their few lookup
    rows, and only the evenly distributed remainder is shuffled. Pass ``hot`` to reuse values
    already computed by :func:`hot_keys`.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    hot = hot_keys(df, key)[key] if hot is None else hot
    filtered_lookup = prefilter_by_changed_keys(lookup_df, df, key)
    if not hot:
        return df.join(filtered_lookup, key, how)
    is_hot = is_null_or_hot_key(key, hot)
    broadcast_joined = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), key, how
    )
    return df.filter(~is_hot).join(filtered_lookup, key, how).union(broadcast_joined)


def lookup_join_flags(
    df: DataFrame, lookup_df: DataFrame, key: str, hot: list | None = None
) -> DataFrame:
    """Perform a left :func:`lookup_join` against boolean flags that are true for most keys.

    If the lookup table is large, only the keys are shuffled to find the exceptions: keys that are
    unmatched or have a flag that is not true. Rows that can't be an exception then get their flags
    without a shuffle. ``df`` is read several times, so pass a materialized table.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, key, "left")
    flag_cols = lookup_df.drop(key).columns
    key_flags = df.select(key).distinct().join(lookup_df, key, "left")
    exception_flags = key_flags.filter(~forall(array(*flag_cols), is_true))
    exceptions = materialize(exception_flags.withColumn("_exception", lit(True)))
    if fits_broadcast(exceptions):
        joined = lookup_join(df, exceptions, key, "left")
    else:
        is_hot = is_null_or_hot_key(key, hot_keys(df, key)[key] if hot is None else hot)
        candidates, remaining = split_by_match(df, exceptions, key, among=~is_hot)
        broadcast_joined = remaining.join(
            broadcast(exceptions.filter(is_hot)), key, "left"
        )
        joined = candidates.join(exceptions, key, "left").unionByName(broadcast_joined)
    all_flags_true = col(key).isNotNull() & col("_exception").isNull()
    flag_exprs = {
        name: when(all_flags_true, True).otherwise(col(name)) for name in flag_cols
    }
    return joined.withColumns(flag_exprs).drop("_exception")


def hot_keys(df: DataFrame, *keys: str) -> dict[str, list]:
    """Return the hot values of each key column, including null, up to ``MAX_HOT_KEYS`` in total.

    A value is hot if it would fill half a shuffle partition on its own. This is estimated from a
    single sample of the columns, so it may guide the query plan but must never affect results.
    """
    sample_df = df.select(*keys).sample(PROBE_FRACTION, seed=0)
    column_name = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    key_counts = sample_df.groupingSets([[], *([key] for key in keys)], *keys).agg(
        count("*").alias("_hits"), column_name.alias("_column")
    )
    half_partition_size = key_counts.agg(F.max("_hits")).scalar() / (
        2 * get_parallelism(df.sparkSession)
    )
    meets_threshold = col("_hits") >= greatest(half_partition_size, lit(MIN_PROBE_HITS))
    hot_rows = (
        key_counts.filter(meets_threshold).orderBy(desc("_hits")).take(MAX_HOT_KEYS + 1)
    )
    return {
        key: [row[key] for row in hot_rows if row["_column"] == key] for key in keys
    }


def is_null_or_hot_key(key: str, hot: list) -> Column:
    """Return a predicate that is true if the key is null or in ``hot``."""
    return col(key).isNull() | col(key).isin(
        [value for value in hot if value is not None]
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a table too large to broadcast, since :func:`lookup_join` may read it twice."""
    return df if fits_broadcast(df) else materialize(df)


def prefilter_by_changed_keys(
    target: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Prefilter a large table to the rows that ``changes`` could affect, without shuffling it.

    If the changed keys can be broadcast, a semi join filters the table. Otherwise the table is
    returned unfiltered, and the caller's join does the filtering.
    """
    changed_keys = changes.select(key).distinct()
    return (
        target.join(broadcast(changed_keys), key, "left_semi")
        if fits_broadcast(changed_keys)
        else target
    )


def split_merge_candidates(
    target: DataFrame, changes: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a large table into rows that must be joined with ``changes`` and rows that can skip it.

    If ``changes`` can be broadcast, the join needs no shuffle, so all rows are returned as
    candidates. ``changes`` is read twice.
    """
    if fits_broadcast(changes):
        return target, target.limit(0)
    return split_by_match(target, changes, key)


def filter_new_keys(changes: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the ``changes`` whose key is not in ``target``. Keys must be unique in both inputs."""
    return changes.join(
        prefilter_by_changed_keys(target.select(key), changes, key), key, "left_anti"
    )
