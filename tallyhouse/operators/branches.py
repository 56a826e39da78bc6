"""Branch performance metrics over time.

Facts are pre-aggregated by branch and day or month, so every window partition has at most one row
per calendar day, regardless of the branch's transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    quarter,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from tallyhouse.functions import money
from tallyhouse.functions.dates import month_label

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def quarterly_deposits(facts: DataFrame) -> DataFrame:
    """Return deposit totals per calendar quarter, for each branch and across all branches."""
    deposits_df = facts.filter(col("transaction_type") == "Deposit").withColumns(
        {"year": year("date_id"), "quarter": quarter("date_id")}
    )
    group_cols = ["year", "quarter", "branch_id"]
    return (
        deposits_df.groupBy(*group_cols)
        .agg(
            count("*").alias("tx_count"),
            money.subtotal(col("amount")).alias("deposits"),
        )
        .groupingSets([group_cols, ["year", "quarter"]], *group_cols)
        .agg(
            branch_scope().alias("scope"),
            F.sum("tx_count").alias("tx_count"),
            money.subtotal_to_rupees(money.sum_subtotals(col("deposits"))).alias(
                "deposits"
            ),
        )
        .select("scope", *group_cols, "tx_count", "deposits")
        .withColumn("deposits_label", money.rupee_label(col("deposits")))
    )


def branch_scope() -> Column:
    """Label rollup totals ``all`` and other rows ``branch``, even if their ``branch_id`` is null."""
    return when(grouping("branch_id") == 1, "all").otherwise("branch")


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Return each branch's monthly volume with month-over-month and year-over-year ratios."""
    month = col("month")
    month_window = Window.partitionBy("branch_id").orderBy(
        year(month) * 12 + F.month(month)
    )

    def growth_ratio(lag_months: int) -> Column:
        prior_volume = F.max("volume").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide("volume", prior_volume)

    return (
        facts.groupBy("branch_id", trunc("date_id", "month").alias("month"))
        .agg(money.total(col("amount")).alias("volume"))
        .select(
            "branch_id",
            month_label(month).alias("month_label"),
            "volume",
            growth_ratio(1).alias("month_ratio"),
            growth_ratio(12).alias("year_ratio"),
        )
    )


def peak_load(facts_with_customer: DataFrame) -> DataFrame:
    """Return each branch's peak daily and rolling 7-day load, and cross-branch transaction count."""
    is_cross_branch = col("branch_id") != col("home_branch_id")
    week_window = (
        Window.partitionBy("branch_id")
        .orderBy(unix_date("date_id"))
        .rangeBetween(-6, 0)
    )
    return (
        facts_with_customer.groupBy("branch_id", "date_id")
        .agg(count("*").alias("on_day"), count_if(is_cross_branch).alias("visitors"))
        .withColumn("in_week", F.sum("on_day").over(week_window))
        .groupBy("branch_id")
        .agg(
            F.sum("on_day").alias("tx_count"),
            count("*").alias("active_days"),
            min_by("date_id", struct(-col("on_day"), "date_id")).alias("peak_date"),
            F.max("on_day").alias("peak_day_count"),
            F.max("in_week").alias("peak_week_count"),
            F.sum("visitors").alias("visitor_count"),
        )
    )


def active_customers(facts: DataFrame) -> DataFrame:
    """Estimate distinct customers per branch and month, with monthly, branch and bank totals.

    Sketches are built from the facts only at the finest grain. The totals are unions of those
    sketches, so a customer active at several branches is counted once.
    """
    scopes = array(*map(lit, ("branch_month", "branch", "month", "all")))
    return (
        facts.groupBy("branch_id", month_label(col("date_id")).alias("month_label"))
        .agg(
            count("*").alias("tx_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
        .cube("branch_id", "month_label")
        .agg(
            scopes[grouping_id().cast("int")].alias("scope"),
            F.sum("tx_count").alias("tx_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"),
        )
        .select("scope", "branch_id", "month_label", "tx_count", "active_customers")
    )
