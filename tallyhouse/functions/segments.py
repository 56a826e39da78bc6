"""Business rules for segmenting customers and transactions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Credit score bands: name, lowest score, highest score.
CREDIT_BANDS = (
    ("Poor", 300, 499),
    ("Fair", 500, 649),
    ("Good", 650, 749),
    ("Excellent", 750, 900),
)

NEW_ACCOUNT_DAYS = 60
HIGH_AMOUNT_THRESHOLD = 100_000


def credit_band(score: Column, label: str = "{name}") -> Column:
    """Return the band of a credit score, or ``Unknown``.

    ``label`` is a format string that may use ``{name}``, ``{low}`` and ``{high}``.
    """
    bands = (
        when(score.between(low, high), label.format(name=name, low=low, high=high))
        for name, low, high in CREDIT_BANDS
    )
    return coalesce(*bands, lit("Unknown"))


def has_poor_credit(score: Column) -> Column:
    """Return true for a score in the lowest band."""
    return credit_band(score) == "Poor"


def is_new_account(age_days: Column) -> Column:
    """Return true for an account opened less than 60 days ago."""
    return age_days < NEW_ACCOUNT_DAYS


def is_high_amount(amount: Column, threshold: float = HIGH_AMOUNT_THRESHOLD) -> Column:
    """Return true for an amount strictly above the threshold."""
    return amount > threshold


def is_labelled() -> Column:
    """Return true for a transaction labelled as either legitimate or fraud."""
    return col("fraud_label").isin(0, 1)


def is_fraud() -> Column:
    """Return true for a transaction confirmed as fraud."""
    return col("fraud_label") == 1
