"""Data profiling for raw tables before cleaning."""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    spark_partition_id,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.missing import replace_missing_with_null
from tallyhouse.functions.reshape import stack, union_all
from tallyhouse.operators.keys import count_copies, count_rare_copies
from tallyhouse.schemas import LONG, TEXT, schema
from tallyhouse.session import estimate_aggregation_tasks, create_local_dataframe

SKETCH_GROUPS = 512

# Columns with up to roughly this many distinct values use map-side aggregation.
FEW_VALUES = 100_000


def build_profile_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    """Build row, missing-cell and duplicate count aggregates over distinct rows with ``copies``."""
    copies = col("copies")
    null_count = sum(col(name).isNull().cast("int") for name in columns)
    return {
        "row_count": zeroifnull(F.sum(copies)),
        "missing_cells": zeroifnull(F.sum(copies * null_count)),
        "duplicate_rows": zeroifnull(F.sum(copies - 1)),
    }


def profile_table(rows: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, missing cells and exact duplicates."""
    metrics = build_profile_aggregates(rows.columns)
    row_counts = count_rare_copies(replace_missing_with_null(rows))
    return row_counts.agg(*(expr.alias(name) for name, expr in metrics.items()))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's missing count, exact cardinality, top value frequency and range."""

    def build_unpivot_fields(column):
        is_numeric = isinstance(column.dataType, NumericType)
        value = col(column.name)
        return {
            "column_name": column.name,
            "text": lit(None if is_numeric else value).cast("string"),
            "number": lit(value if is_numeric else None).cast("double"),
        }

    high_cardinality = _find_high_cardinality_columns(rows)
    low_cardinality = [
        column for column in rows.schema if column not in high_cardinality
    ]
    value_counts = union_all(
        count_func(
            replace_missing_with_null(rows).select(
                stack(map(build_unpivot_fields, columns))
            )
        )
        for count_func, columns in (
            (count_copies, low_cardinality),
            (count_rare_copies, high_cardinality),
        )
        if columns
    )
    zero_counts = create_local_dataframe(
        rows.sparkSession,
        [(name, 0) for name in rows.columns],
        schema(column_name=TEXT, copies=LONG),
    )
    has_value = col("text").isNotNull() | col("number").isNotNull()
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(has_value, 0).otherwise(col("copies"))).alias("missing"),
            count_if(has_value).alias("distinct_values"),
            F.max(when(has_value, col("copies")).otherwise(0)).alias("top_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )


def profile_date_formats(rows: DataFrame, column: str) -> DataFrame:
    """Summarize a date column by format and validity, masking digits as 9 and letters as A."""
    raw_date = col(column)
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return (
        count_copies(replace_missing_with_null(rows.select(column)))
        .groupBy(
            translate(raw_date, string.digits + string.ascii_letters, mask_chars).alias(
                "shape"
            ),
            parse_date(raw_date).isNotNull().alias("is_valid"),
        )
        .agg(
            F.sum("copies").alias("row_count"),
            count(raw_date).alias("distinct_values"),
            F.min(raw_date).alias("example"),
        )
    )


def find_frequent_values(rows: DataFrame, support: float = 0.01) -> DataFrame:
    """Find the values in each string column whose relative frequency exceeds ``support``.

    Uses one pass and no large shuffle. Each column gets a frequent-items sketch with a frequency
    error of at most ``3.5 / capacity``. A capacity of ``20 / support`` keeps the error below
    ``support / 4``, so a threshold of ``0.75 * support`` reports every value above ``support`` and
    none below half of it. Per-task sketches are merged in two stages because there may be too many
    for a single task.
    """
    columns = [
        column.name for column in rows.schema if isinstance(column.dataType, StringType)
    ]
    top_k = lit(math.ceil(2 / support))
    capacity = lit(math.ceil(20 / support))

    def build_sketch(name: str) -> Column:
        return call_function("approx_top_k_accumulate", col(name), capacity).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", col(name), capacity)
        return call_function("approx_top_k_estimate", merged, top_k).alias(name)

    top_values = (
        replace_missing_with_null(rows.select(*columns))
        .withColumn("_group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("_rows"), *map(build_sketch, columns))
        .groupBy(lit(True))
        .agg(F.sum("_rows").alias("_rows"), *map(estimate_top_k, columns))
    )
    return (
        top_values.unpivot("_rows", columns, "column_name", "top")
        .select("_rows", "column_name", inline("top"))
        .filter(
            col("item").isNotNull() & (col("count") >= 0.75 * support * col("_rows"))
        )
        .select(
            "column_name",
            col("item").alias("value"),
            col("count").alias("estimated_rows"),
        )
    )


def _find_high_cardinality_columns(rows: DataFrame) -> list[StructField]:
    """Find columns with too many distinct values to aggregate map-side. Affects only the plan."""
    if estimate_aggregation_tasks(rows) is None:
        return []
    estimates = rows.agg(
        *(approx_count_distinct(name) for name in rows.columns)
    ).first()
    cardinalities = zip(rows.schema, estimates, strict=True)
    return [column for column, cardinality in cardinalities if cardinality > FEW_VALUES]
