"""Customer activity and credit risk aggregations.

Facts are aggregated to one row per customer before joining the dimension, which avoids join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions import money
from tallyhouse.functions.ratios import percent
from tallyhouse.functions.reshape import union_with_label
from tallyhouse.functions.segments import has_poor_credit, is_fraud
from tallyhouse.operators.ordered import compute_exact_medians
from tallyhouse.sources.scratch import materialize


def customer_activity(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one activity summary per customer, including customers with no transactions."""
    required_cols = (
        "customer_id",
        "date_id",
        "transaction_type",
        "amount",
        "branch_id",
        "fraud_label",
    )
    facts = materialize(facts.select(*required_cols))
    branch_activity = facts.groupBy("customer_id", "branch_id").agg(
        count("*").alias("tx_count"),
        count_if(is_fraud()).alias("fraud_count"),
        money.subtotal(money.amount_for_type("Deposit")).alias("deposits"),
        money.subtotal(money.amount_for_type("Withdrawal")).alias("withdrawals"),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
    )
    branch_sort_key = struct(col("branch_id").isNull(), -col("tx_count"), "branch_id")
    activity = branch_activity.groupBy("customer_id").agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("fraud_count").alias("fraud_count"),
        money.subtotal_to_rupees(money.sum_subtotals(col("deposits"))).alias(
            "deposits"
        ),
        money.subtotal_to_rupees(money.sum_subtotals(col("withdrawals"))).alias(
            "withdrawals"
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        min_by("branch_id", branch_sort_key).alias("main_branch"),
    )
    total_cols = ["tx_count", "fraud_count", "deposits", "withdrawals"]
    return (
        customers.select("customer_id")
        .join(activity, "customer_id", "left")
        .join(
            compute_exact_medians(facts, "customer_id", "amount"), "customer_id", "left"
        )
        .select(
            "customer_id",
            *(zeroifnull(name).alias(name) for name in total_cols),
            "first_date",
            "last_date",
            col("median").alias("median_amount"),
            "main_branch",
        )
    )


def credit_risk_by_branch(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate poor-credit customers and their transaction volume, per home branch and overall."""
    is_poor_credit = has_poor_credit(col("credit_score"))
    customer_volumes = facts.groupBy("customer_id").agg(
        money.subtotal(col("amount")).alias("volume")
    )
    branch_totals = (
        customers.join(customer_volumes, "customer_id", "left")
        .groupBy("branch_id")
        .agg(
            count("*").alias("customers"),
            count_if(is_poor_credit).alias("poor_customers"),
            money.sum_subtotals(col("volume")).alias("volume"),
            money.sum_subtotals(when(is_poor_credit, col("volume"))).alias(
                "poor_volume"
            ),
        )
    )
    bank_totals = branch_totals.agg(
        lit(None).alias("branch_id"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("customers", "poor_customers")
        ),
        *(
            money.sum_subtotals(col(name)).alias(name)
            for name in ("volume", "poor_volume")
        ),
    )
    return union_with_label(
        {"branch": branch_totals, "all": bank_totals}, "scope"
    ).select(
        "scope",
        "branch_id",
        "customers",
        "poor_customers",
        percent(col("poor_customers"), col("customers")).alias("poor_pct"),
        money.subtotal_to_rupees(col("volume")).alias("volume"),
        money.subtotal_to_rupees(col("poor_volume")).alias("poor_volume"),
    )
