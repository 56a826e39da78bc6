"""Data quality reports on the causes and monetary impact of rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    trim,
    upper,
    when,
)

from tallyhouse.functions import money
from tallyhouse.functions.dates import month_label, parse_date
from tallyhouse.functions.missing import is_finite, is_true, replace_missing_with_null
from tallyhouse.operators.cleaning import (
    DEFAULT_POLICY,
    ORPHAN_RULE,
    CleaningPolicy,
    transaction_rules,
)
from tallyhouse.operators.joins import materialize_if_large, lookup_join
from tallyhouse.operators.keys import count_copies
from tallyhouse.sources.scratch import materialize

# Regex (pattern, replacement) pairs that normalize other date formats to yyyy-MM-dd.
DATE_REPAIR_PATTERNS = {
    "trim": (r"\A *([^ ]+) *\z", "$1"),
    "drop_time": (r"\A([0-9-]+)[ T][0-9:]+\z", "$1"),
    "add_hyphens": (r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
    "day_first": (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
}


def quality_by_branch(validation_results: DataFrame) -> DataFrame:
    """Per branch: the transactions it sent, those that each rule removed, and its pass rate."""
    rules = transaction_rules()
    return rules.summary(validation_results, "branch_id").select(
        "branch_id",
        col("row_count").alias("raw_rows"),
        *(col(rule_id).alias(rule_id.lower()) for rule_id in rules.rule_ids),
        "clean_rows",
        "pass_rate",
    )


def orphan_causes(
    validation_results: DataFrame,
    raw_customers: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Per customer id of orphaned transactions: why there is no clean customer, and the cost."""
    orphans = (
        validation_results.filter(col("rule_id") == ORPHAN_RULE)
        .groupBy("customer_id")
        .agg(
            count("*").alias("tx_count"),
            money.total(col("amount")).alias("total_amount"),
        )
    )
    age_checks = raw_customers.groupBy("customer_id").agg(
        bool_or(is_true(col("age").between(*policy.ages))).alias("of_age")
    )
    cause = (
        when(col("customer_id").isNull(), "missing_id")
        .when(col("of_age").isNull(), "unknown_customer")
        .when(col("of_age"), "bad_credit_score")
        .otherwise("bad_age")
    )
    joined = orphans.join(age_checks, "customer_id", "left")
    return joined.select(
        "customer_id", cause.alias("cause"), "tx_count", "total_amount"
    )


def remediation_yield(validation_results: DataFrame, registry: DataFrame) -> DataFrame:
    """The rejected transactions that would pass if their date or customer id were tidied.

    The rules repair neither, since a repair is a guess. This tells what each guess would win, per
    pair of ``date_fix`` and ``customer_fix``; ``none`` means that the value is fine as it is.
    To pass means T1 to T5: the key constraints of a load may still hold a few of these rows back.
    """
    raw_date = col("transaction_date")
    date_candidates = {"none": raw_date} | {
        name: regexp_replace(raw_date, *rewrite)
        for name, rewrite in DATE_REPAIR_PATTERNS.items()
    }
    date_fixes = (
        when(parse_date(date).isNotNull(), name)
        for name, date in date_candidates.items()
    )
    customer_fix = when(col("known_customer"), "none").otherwise(col("tidying"))
    rejected = validation_results.filter(col("rule_id").isin("T4", ORPHAN_RULE))
    # The lookup may scan these rows three times, and validation is too expensive to recompute.
    normalized = materialize(
        rejected.select(
            upper(trim("customer_id")).alias("customer_id"),
            coalesce(*date_fixes).alias("date_fix"),
            "known_customer",
            "amount",
        )
    ).dropna(subset="date_fix")
    customer_lookup = registry.select(
        "customer_id", lit("trim_and_upper").alias("tidying")
    )
    return (
        lookup_join(
            normalized, materialize_if_large(customer_lookup), "customer_id", "left"
        )
        .groupBy("date_fix", customer_fix.alias("customer_fix"))
        .agg(
            count("*").alias("tx_count"),
            money.total(col("amount")).alias("total_amount"),
        )
        .dropna()
    )


def double_charges(raw_transactions: DataFrame) -> DataFrame:
    """Per customer: the transactions that were booked more than once, and the money to refund."""
    amount = col("amount")
    duplicate_count = col("copies") - 1
    charges = replace_missing_with_null(
        raw_transactions.filter(is_finite(amount) & (amount > 0))
    )
    return (
        count_copies(charges)
        .filter(duplicate_count > 0)
        .groupBy("customer_id")
        .agg(
            count("*").alias("repeated_transactions"),
            F.sum(duplicate_count).alias("surplus_rows"),
            F.max("copies").alias("max_copies"),
            money.total(amount, times=duplicate_count).alias("surplus_amount"),
        )
    )


def amount_reconciliation(outcomes: DataFrame) -> DataFrame:
    """Compute control totals (row count and amount) over all input rows, by month and outcome."""
    month = month_label(parse_date(col("transaction_date")))
    outcome = coalesce("rule_id", lit("LOADED"))
    amount = when(is_finite(col("amount")), col("amount"))
    return (
        transaction_rules()
        .charges(outcomes)
        .groupBy(month.alias("month_label"), outcome.alias("outcome"))
        .agg(
            F.sum("rows").alias("row_count"),
            money.total(amount, times=col("rows")).alias("total_amount"),
        )
    )
