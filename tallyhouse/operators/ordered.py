"""Running totals and medians over groups that may be too large for one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    median,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import estimate_size_bytes
from tallyhouse.sources.scratch import materialize

SLICE_BYTES = 16 * 2**20
MAX_VALUES_IN_MEMORY = 100_000


def add_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Column,
    measures: Mapping[str, Column],
    slice_bytes: int = SLICE_BYTES,
    min_slices: int = 1,
) -> DataFrame:
    """Add cumulative sums of ``measures`` within each group, including the current row.

    ``order`` must be unique within a group. Rows are range-partitioned into slices of bounded size.
    Each slice is summed independently, then offset by the group's total from preceding slices.
    Slices are materialized because their boundaries are sampled and must not change on retry.
    """
    sliced = materialize(rows.withColumn("_slice", lit(0)))
    num_slices = max(math.ceil(estimate_size_bytes(sliced) / slice_bytes), min_slices)
    partition_cols = [*group_cols, "_slice"]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        name: F.sum(expr).over(running_window) for name, expr in measures.items()
    }
    if num_slices <= 1:
        return sliced.withColumns(local_totals).drop("_slice")

    range_partitioned = sliced.repartitionByRange(num_slices, *group_cols, order)
    sliced = materialize(range_partitioned.withColumn("_slice", spark_partition_id()))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group spans each boundary, so there are fewer offset rows than slices.
    offsets = (
        sliced.groupBy(*partition_cols)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            struct(*partition_cols).alias("_piece"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
        )
        .dropna()
    )
    return (
        sliced.withColumns({**local_totals, "_piece": struct(*partition_cols)})
        .join(broadcast(offsets), "_piece", "left")
        .select(
            *rows.columns,
            *(
                (col(name) + zeroifnull(f"_before_{name}")).alias(name)
                for name in measures
            ),
        )
    )


def compute_exact_medians(
    rows: DataFrame, key: str, value_col: str, max_values: int = MAX_VALUES_IN_MEMORY
) -> DataFrame:
    """Compute the exact ``median`` of a non-null column for each non-null key.

    Spark's built-in median buffers a group's values in memory, so it is used only for groups of at
    most ``max_values`` rows. Larger groups use :func:`add_running_totals` to find the middle ranks.
    Scans ``rows`` up to three times.
    """
    group_sizes = rows.groupBy(key).agg(count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(col("size") > max_values))
    small_group_rows = lookup_join(rows, large_groups.select(key), key, "left_anti")
    medians = small_group_rows.groupBy(key).agg(median(value_col).alias("median"))
    if large_groups.isEmpty():
        return medians

    value_counts = (
        lookup_join(rows, large_groups, key).groupBy(key, "size", value_col).count()
    )
    ranked = add_running_totals(
        value_counts, [key], col(value_col), {"up_to": col("count")}
    )
    count_below = col("up_to") - col("count")
    middle_rows = ranked.filter(
        (2 * count_below <= col("size")) & (2 * col("up_to") >= col("size"))
    )
    median_expr = (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    return medians.unionByName(middle_rows.groupBy(key).agg(median_expr))
