"""Normalize missing values, which the legacy systems send as null, empty strings or NaN."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit


def replace_missing_with_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null. Whitespace-only strings are preserved."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.replace("", None).replace(float("nan"), None, subset=float_cols)


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(number: Column) -> Column:
    """Return false for NaN and both infinities; Spark orders NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))
