"""Amount distribution statistics for calibrating the fixed fraud thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    nullif,
    percentile_approx,
    sqrt,
    when,
)

from tallyhouse.functions.reshape import stack, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Prevents floating-point error from dropping an amount that lies exactly on a limit.
LIMIT_TOLERANCE = 1e-12


def amount_quantiles(
    facts: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return approximate amount percentiles for each group, using a bounded-size sketch."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated_df = facts.groupBy(*group_cols).agg(
        F.count("*").alias("size"),
        percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("amounts"),
    )
    quantiles = (
        {
            "percentile": percentile,
            "tx_count": col("size"),
            "amount": col("amounts")[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    return aggregated_df.select(*group_cols, stack(quantiles))


def outlier_limits(facts: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return the amount above which a transaction is an outlier, for each transaction type.

    Applies sigma clipping to the log amount: drop values more than ``num_stddevs`` standard
    deviations from the mean, and repeat until none are dropped. The facts are scanned once to build
    a histogram of distinct amounts. The retained values always form an interval, so each iteration
    needs only the histogram and one row per type. Converged types are skipped in later iterations.
    """
    log_amount, count = col("log"), col("count")
    # Null join keys never match, so use the empty string as a sentinel; it never occurs in facts.
    type_key = coalesce("transaction_type", lit("")).alias("type")
    histogram_df = materialize(
        facts.groupBy(type_key, ln("amount").alias("log")).count()
    )
    pending_df = materialize(
        histogram_df.groupBy("type").agg(
            lit(0).alias("rounds"),
            (F.sum(log_amount * count) / F.sum(count)).alias("mean"),
            F.min(log_amount).alias("low"),
            F.max(log_amount).alias("high"),
        )
    )
    converged_dfs = []
    while True:
        clipped_df = materialize(
            _sigma_clip_step(histogram_df, pending_df, num_stddevs)
        )
        converged_dfs.append(clipped_df.filter("settled"))
        pending_df = clipped_df.filter(~col("settled")).select(*pending_df.columns)
        if pending_df.isEmpty():
            break
    return union_all(converged_dfs).select(
        nullif("type", lit("")).alias("transaction_type"),
        *("rounds", "kept", "dropped_low", "dropped_high", "upper_limit"),
    )


def _sigma_clip_step(
    histogram_df: DataFrame, bounds_df: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute the mean and variance within each type's bounds, and tighten the bounds accordingly.

    Moments are taken about the previous mean. If that lies far outside the remaining values, the
    variance loses precision, so the iteration only updates the mean and drops nothing.
    """
    log_amount, count = col("log"), col("count")
    in_bounds = log_amount.between(col("low"), col("high"))
    inlier_count = F.sum(when(in_bounds, count))
    deviation = when(in_bounds, log_amount - col("mean"))
    mean_shift = F.sum(deviation * count) / inlier_count
    variance = greatest(
        F.sum(deviation * deviation * count) / inlier_count - mean_shift * mean_shift,
        lit(0.0),
    )
    stats_df = (
        lookup_join(histogram_df, bounds_df, "type")
        .groupBy("type", "rounds", "mean")
        .agg(
            inlier_count.alias("kept"),
            F.sum(when(log_amount < col("low"), count).otherwise(0)).alias(
                "dropped_low"
            ),
            F.sum(when(log_amount > col("high"), count).otherwise(0)).alias(
                "dropped_high"
            ),
            F.min(when(in_bounds, log_amount)).alias("least"),
            F.max(when(in_bounds, log_amount)).alias("greatest"),
            mean_shift.alias("shift"),
            (num_stddevs * sqrt(variance)).alias("reach"),
        )
    )
    mean = col("mean") + col("shift")
    margin = col("reach")
    is_precise = F.abs("shift") <= 10 * margin + LIMIT_TOLERANCE
    lower_bound = greatest("least", when(is_precise, mean - margin - LIMIT_TOLERANCE))
    upper_bound = least("greatest", when(is_precise, mean + margin + LIMIT_TOLERANCE))
    has_outliers = (lower_bound > col("least")) | (upper_bound < col("greatest"))
    return stats_df.withColumns(
        {
            "rounds": col("rounds") + has_outliers.cast("int"),
            "mean": mean,
            "low": lower_bound,
            "high": upper_bound,
            "upper_limit": exp(mean + margin),
            "settled": is_precise & ~has_outliers,
        }
    )
