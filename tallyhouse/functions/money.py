"""Aggregation and formatting of rupee amounts.

The sum of doubles depends on how the rows are partitioned, so amounts are summed as decimals.
Amounts that would overflow the decimal type are summed separately as doubles, so they appear in
the total instead of being dropped or failing the job. This pair of sums is a *subtotal*: a partial
aggregate that can be merged with others and is rounded only once, at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    format_string,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.schemas import DOUBLE, schema

# The two precisions sum to less than 38, so multiplication does not lose scale.
EXACT_AMOUNT_TYPE = DecimalType(23, 8)
EXACT_MULTIPLIER_TYPE = DecimalType(14, 0)
EXACT_AMOUNT_LIMIT = 1e15
SUBTOTAL_SCHEMA = schema(exact=DecimalType(38, 8), oversized=DOUBLE)

LAKH = 100_000
CRORE = 10_000_000


def subtotal(amount: Column, times: Column | None = None) -> Column:
    """Aggregate finite amounts into an unrounded subtotal, optionally weighted by ``times``."""
    exact, oversized = _split_amount(amount)
    if times is not None:
        exact = exact * times.cast(EXACT_MULTIPLIER_TYPE)
        oversized = oversized * times
    return struct(F.sum(exact).alias("exact"), F.sum(oversized).alias("oversized"))


def to_subtotal(amount: Column) -> Column:
    """Convert a single amount to the struct that :func:`sum_subtotals` expects."""
    exact, oversized = _split_amount(amount)
    return struct(exact.alias("exact"), oversized.alias("oversized"))


def sum_subtotals(subtotals: Column) -> Column:
    """Aggregate subtotals into a single subtotal."""
    return struct(
        *(F.sum(subtotals[field]).alias(field) for field in SUBTOTAL_SCHEMA.names)
    )


def subtotal_to_rupees(unrounded: Column) -> Column:
    """Convert a subtotal to rupees, rounded half up to whole paise; 0 if it is empty."""
    exact = F.round(unrounded["exact"], 2).cast("double")
    return coalesce(exact, lit(0.0)) + coalesce(unrounded["oversized"], lit(0.0))


def total(amount: Column, times: Column | None = None) -> Column:
    """Aggregate amounts into a sum rounded half up to whole paise; 0 if there are none."""
    return subtotal_to_rupees(subtotal(amount, times))


def amount_for_type(transaction_type: str) -> Column:
    """Return the amount if the transaction type matches exactly, otherwise null."""
    return when(col("transaction_type") == transaction_type, col("amount"))


def rupee_label(amount: Column) -> Column:
    """Format an amount in Indian notation: ``₹1.25Cr``, ``₹3.40L`` or ``₹12,345``."""
    return (
        when(amount >= CRORE, format_string("₹%.2fCr", F.round(amount / CRORE, 2)))
        .when(amount >= LAKH, format_string("₹%.2fL", F.round(amount / LAKH, 2)))
        .otherwise(concat(lit("₹"), format_number(F.round(amount), 0)))
    )


def _split_amount(amount: Column) -> tuple[Column, Column]:
    exact = when(F.abs(amount) < EXACT_AMOUNT_LIMIT, amount).cast(EXACT_AMOUNT_TYPE)
    return exact, when(F.abs(amount) >= EXACT_AMOUNT_LIMIT, amount)
