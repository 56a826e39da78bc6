"""Key-based deduplication, duplicate counting, repartitioning and row replication.

Deduplication uses aggregates rather than window functions. Partial aggregation runs before the
shuffle, so even a hot key covering a third of the table shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.operators.bloom import split_by_match
from tallyhouse.operators.joins import hot_keys, is_null_or_hot_key
from tallyhouse.session import (
    estimate_aggregation_tasks,
    get_parallelism,
    estimate_shuffle_passes,
)
from tallyhouse.sources.scratch import materialize

COPIES_PER_BLOCK = 50_000
BUCKETS_PER_TASK = 256


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key."""
    return _select_row_per_key(rows, keys, order, F.max)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key."""
    return _select_row_per_key(rows, keys, order, F.min)


def deduplicate_by_key(
    rows: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key, flagged ``contested`` if ``compare_cols`` values conflict.

    Drops exact duplicates and detects key conflicts in a single shuffle. Other columns must be
    functionally dependent on ``compare_cols``; they are pruned unless selected downstream.
    """
    other_cols = [
        name for name in rows.columns if name != key and name not in compare_cols
    ]
    version = struct(*(name for name in compare_cols if name != key))
    return (
        rows.filter(col(key).isNotNull())
        .select(key, version.alias("version"), *other_cols)
        .groupBy(key)
        .agg(
            F.min("version").alias("least"),
            F.max("version").alias("greatest"),
            *(first(name).alias(name) for name in other_cols),
        )
        .select(
            key,
            "least.*",
            *other_cols,
            (col("least") != col("greatest")).alias("contested"),
        )
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in ``copies``. Nulls compare equal."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def count_rare_copies(rows: DataFrame) -> DataFrame:
    """Run :func:`count_copies` in bounded memory on a materialized table of mostly unique rows."""
    num_tasks = estimate_aggregation_tasks(rows)
    if num_tasks is None:
        return count_copies(rows)
    bucketed = rows.withColumn(
        "_lot", pmod(F.hash(*rows.columns), num_tasks * BUCKETS_PER_TASK)
    )
    hot = hot_keys(bucketed, "_lot")["_lot"]
    return repartition_and_aggregate(
        bucketed, "_lot", count_copies, num_tasks, hot
    ).drop("_lot")


def count_duplicates_by_hash(rows: DataFrame) -> DataFrame:
    """Count wide rows like :func:`count_rare_copies`, without shuffling most unique rows.

    Only hashes are shuffled to find duplicate candidates, which are then compared on all columns.
    """
    num_tasks = estimate_aggregation_tasks(rows)
    if num_tasks is None:
        return count_copies(rows)
    hashed = rows.withColumn("_lot", xxhash64(*rows.columns))
    hot = hot_keys(hashed, "_lot")["_lot"]
    counts = repartition_and_aggregate(
        hashed.select("_lot"), "_lot", count_copies, num_tasks, hot
    )
    duplicate_hashes = materialize(counts.filter(col("copies") > 1).select("_lot"))
    candidates, unique_rows = (
        df.drop("_lot") for df in split_by_match(hashed, duplicate_hashes, "_lot")
    )
    # Add zero to normalize -0.0 to 0.0, matching groupBy.
    normalized = {
        name: col(name) + lit(0).cast(dtype) for name, dtype in _get_float_columns(rows)
    }
    unique_counts = unique_rows.withColumns(
        normalized | {"copies": lit(1).cast("long")}
    )
    return count_rare_copies(candidates).unionByName(unique_counts)


def split_duplicate_candidates(
    rows: DataFrame, key: str, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into possible duplicates and rows known to have a unique ``key``.

    Only the keys are shuffled, and they are counted across ``num_tasks`` tasks.
    """
    counts = repartition_and_aggregate(
        rows.select(key), key, count_copies, num_tasks, hot_keys(rows, key)[key]
    )
    return split_by_match(
        rows, materialize(counts.filter(col("copies") > 1).select(key)), key
    )


def split_by_key(rows: DataFrame, key: str) -> list[DataFrame]:
    """Split a DataFrame into a few disjoint batches by ``key``, or one batch if it is small.

    Spark pushes the filter below a join or aggregation on ``key``, so each batch shuffles only
    its own rows.
    """
    num_passes = estimate_shuffle_passes(
        rows.sparkSession, estimate_aggregation_tasks(rows) or 1
    )
    if num_passes == 1:
        return [rows]
    # Use xxhash64: reusing Spark's shuffle hash would leave most partitions of each batch empty.
    return [
        rows.filter(pmod(xxhash64(key), num_passes) == batch)
        for batch in range(num_passes)
    ]


def repartition_and_aggregate(
    rows: DataFrame,
    key: str,
    agg_func: Callable[[DataFrame], DataFrame],
    num_tasks: int,
    hot: list,
) -> DataFrame:
    """Repartition into ``num_tasks`` partitions and apply ``agg_func``, which groups by ``key``.

    With mostly unique keys, map-side aggregation holds a whole input split in memory without
    reducing the shuffle, so it is used only for ``hot`` keys.
    """
    if not hot:
        return agg_func(rows.repartition(num_tasks, key))
    is_hot = is_null_or_hot_key(key, hot)
    non_hot_result = agg_func(rows.filter(~is_hot).repartition(num_tasks, key))
    return non_hot_result.unionByName(agg_func(rows.filter(is_hot)))


def repartition_by_key(rows: DataFrame, key: str, num_tasks: int | None) -> DataFrame:
    """Repartition by ``key`` into ``num_tasks`` partitions, or Spark's default number if unset."""
    return rows.repartition(num_tasks, key) if num_tasks else rows.repartition(key)


def repeat_rows(
    rows: DataFrame, times: Column, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 1 in ``copy_no``.

    The first ``block`` copies are generated without a shuffle. Remaining blocks are repartitioned
    before being exploded, so no single task or array has to hold every copy of a row.
    """
    first_block = rows.filter(times > 0).withColumn("_start", lit(1).cast("long"))
    remaining_blocks = (
        rows.filter(times > block)
        .withColumn("_start", explode(sequence(lit(block + 1), times, lit(block))))
        .repartition(get_parallelism(rows.sparkSession), *rows.columns, "_start")
    )
    copy_numbers = sequence("_start", least(col("_start") + (block - 1), times))
    return (
        first_block.unionByName(remaining_blocks)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("_start")
    )


def _get_float_columns(rows: DataFrame) -> list[tuple[str, str]]:
    return [
        (name, dtype) for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    packed = rows.select(*keys, struct(*order, *other_cols).alias("picked"))
    selected = packed.groupBy(*keys).agg(agg_func("picked").alias("picked"))
    return selected.select(*keys, "picked.*").select(*rows.columns)
