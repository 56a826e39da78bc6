"""Have new transactions moved away from the history that the model learned from?"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    ln,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.reshape import stack, union_with_label
from tallyhouse.sources.scratch import materialize

CATEGORICAL_FEATURES = ("transaction_type", "account_type")

# Bin edges for numeric features. A value equal to an edge falls into the lower bin.
BIN_EDGES = {
    "amount": (1_000, 10_000, 100_000, 200_000),
    "account_age_days": (59, 365),
    "credit_score": (499, 649, 749),
}

# Lower bound on each bin's fraction of rows, to avoid log(0) for empty bins.
MIN_BIN_FRACTION = 0.0001


def population_stability_index(base_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of five features between two datasets.

    Both inputs are facts joined with customer attributes. By convention, a PSI below 0.1 is stable
    and a PSI above 0.25 calls for retraining.
    """
    bins = {name: col(name) for name in CATEGORICAL_FEATURES} | {
        name: _bin_feature(name) for name in BIN_EDGES
    }
    bin_cols = [expr.alias(name) for name, expr in bins.items()]
    combined_df = union_with_label(
        {False: base_df.select(*bin_cols), True: new_df.select(*bin_cols)}, "is_new"
    )
    bin_counts = materialize(
        combined_df.groupBy(*bins)
        .agg(count_if(~col("is_new")).alias("base"), count_if("is_new").alias("new"))
        .select(
            stack({"feature": name, "bin": col(name)} for name in bins), "base", "new"
        )
        .groupBy("feature", "bin")
        .agg(F.sum("base").alias("base"), F.sum("new").alias("new"))
    )
    first_feature_counts = bin_counts.filter(col("feature") == CATEGORICAL_FEATURES[0])
    totals_df = first_feature_counts.agg(
        *(zeroifnull(F.sum(dataset)).alias(dataset) for dataset in ("base", "new"))
    )
    row_counts = {
        dataset: lit(count).cast("long")
        for dataset, count in totals_df.first().asDict().items()
    }

    def bin_fraction(dataset: str) -> Column:
        return when(
            row_counts[dataset] > 0,
            greatest(try_divide(dataset, row_counts[dataset]), lit(MIN_BIN_FRACTION)),
        )

    psi_term = (bin_fraction("new") - bin_fraction("base")) * ln(
        bin_fraction("new") / bin_fraction("base")
    )
    psi_rows = (
        {
            "feature": name,
            "base_rows": row_counts["base"],
            "new_rows": row_counts["new"],
            "psi": F.sum(when(col("feature") == name, psi_term)),
        }
        for name in bins
    )
    return bin_counts.agg(stack(psi_rows))


def _bin_feature(feature: str) -> Column:
    return sum((col(feature) > edge).cast("int") for edge in BIN_EDGES[feature]).cast(
        "string"
    )
