"""Inject defects into clean data at known rates to verify that a rule set detects them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from tallyhouse.operators.sampling import exact_sample_mask
from tallyhouse.session import map_concurrently


@dataclass(frozen=True)
class Overwrite:
    """Sets ``column`` to ``value`` in a fraction of the rows."""

    column: str
    value: object
    fraction: float
    seed: int


@dataclass(frozen=True)
class Duplicate:
    """Adds one exact copy of a fraction of the rows."""

    fraction: float
    seed: int


# Typical defects in the legacy exports, at their usual rates.
CUSTOMER_DEFECTS = (
    Overwrite("city", "", fraction=0.05, seed=1),
    Overwrite("age", 999, fraction=0.03, seed=2),
    Duplicate(fraction=0.02, seed=3),
)
TRANSACTION_DEFECTS = (
    Overwrite("amount", None, fraction=0.04, seed=4),
    Overwrite("transaction_date", "00/00/0000", fraction=0.03, seed=5),
    Duplicate(fraction=0.02, seed=6),
)


def plant_defects(
    df: DataFrame, key: str, defects: Sequence[Overwrite | Duplicate]
) -> DataFrame:
    """Inject ``defects`` into a materialized table with a unique ``key``, which is not modified.

    Each defect applies to an independent sample of exactly its fraction of the original rows.
    Sampling is by key, so a duplicate gets the same defects as its original and the order of
    defects is irrelevant.
    """
    if any(
        isinstance(defect, Overwrite) and defect.column == key for defect in defects
    ):
        raise ValueError(f"{key} identifies the rows and can't be overwritten")

    def build_sample_mask(defect):
        return exact_sample_mask(df, [key], defect.fraction, defect.seed)

    corrupted_df = df
    for defect, mask in map_concurrently(
        df.sparkSession, build_sample_mask, defects
    ).items():
        if isinstance(defect, Overwrite):
            value = when(mask, lit(defect.value)).otherwise(col(defect.column))
            corrupted_df = corrupted_df.withColumn(defect.column, value)
        else:
            copies = explode(sequence(lit(0), mask.cast("int")))
            corrupted_df = corrupted_df.withColumn("_copy", copies).drop("_copy")
    return corrupted_df
