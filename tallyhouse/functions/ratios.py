"""Percentages of row counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

COUNT_TYPE = "decimal(19,0)"


def percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half up to 2 decimals, or null if ``total`` is 0.

    Uses decimal division because a floating-point quotient can fall just below a rounding tie.
    """
    return F.round(
        try_divide(count.cast(COUNT_TYPE) * 100, total.cast(COUNT_TYPE)), 2
    ).cast("double")


def percent_or_zero(count: Column, total: Column) -> Column:
    """Like :func:`percent`, but return 0 if ``total`` is 0, as is usual for classifier metrics."""
    return coalesce(percent(count, total), lit(0.0))
