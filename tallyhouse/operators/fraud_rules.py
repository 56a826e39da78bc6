"""The bank's three fixed fraud rules, and their use in screening, labelling and review."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    desc,
    row_number,
    when,
    zeroifnull,
)

from tallyhouse.functions import money
from tallyhouse.functions.missing import is_true
from tallyhouse.functions.ratios import percent_or_zero
from tallyhouse.functions.reshape import stack
from tallyhouse.functions.segments import is_fraud, is_labelled, is_new_account
from tallyhouse.operators.cleaning import mark_known_customers
from tallyhouse.operators.sampling import bernoulli_sample_mask
from tallyhouse.operators.scores import filter_scored

# Amounts above which a transaction is flagged, for new accounts and for any account respectively.
NEW_ACCOUNT_LIMIT = 150_000
REVIEW_LIMIT = 200_000

# Default account age for customers missing from the customer table.
UNKNOWN_ACCOUNT_AGE_DAYS = 365


def rule_flags() -> dict[str, Column]:
    """Return a non-null boolean expression for each rule, keyed by name.

    The expressions expect transactions enriched with account type and age.
    """
    amount = col("amount")
    on_new_account = is_new_account(col("account_age_days"))
    is_withdrawal = col("transaction_type") == "Withdrawal"
    return {
        "new_account_large": is_true(on_new_account & (amount > NEW_ACCOUNT_LIMIT)),
        "very_large": is_true(amount > REVIEW_LIMIT),
        "loan_withdrawal": is_true(is_withdrawal & (col("account_type") == "Loan")),
    }


def any_rule() -> Column:
    """Return a predicate that is true if at least one rule is triggered."""
    return reduce(or_, rule_flags().values())


def triggered_rule_names() -> Column:
    """Return the names of the triggered rules as an array column."""
    return array_compact(
        array(*(when(flag, name) for name, flag in rule_flags().items()))
    )


def with_account(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the account's age and type. Unknown customers get the default age and a null type."""
    accounts = customers.select("customer_id", "account_age_days", "account_type")
    account_age = when(col("known_customer"), col("account_age_days"))
    return (
        mark_known_customers(transactions, accounts)
        .withColumn("account_age_days", account_age.otherwise(UNKNOWN_ACCOUNT_AGE_DAYS))
        .select(*transactions.columns, "account_age_days", "account_type")
    )


def screen_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Add one column per rule and a 0/1 ``flagged`` column to every transaction, valid or not."""
    flags = {**rule_flags(), "flagged": any_rule().cast("int")}
    return with_account(transactions, customers).withColumns(flags)


def label_by_rules(
    enriched_facts: DataFrame, noise_rate: float = 0.03, seed: int = 42
) -> DataFrame:
    """Generate training labels from rule hits, plus random positives to simulate undetected fraud."""
    is_positive = any_rule() | bernoulli_sample_mask(
        ["transaction_id"], noise_rate, seed
    )
    return enriched_facts.select(
        "transaction_id",
        any_rule().alias("rule_hit"),
        is_positive.cast("int").alias("new_label"),
    )


def compare_detectors(enriched_facts: DataFrame) -> DataFrame:
    """Compare each rule, the scorer and their unions by precision, recall and missed amount."""
    flagged_by_score = col("fraud_predicted") == 1
    detectors = {
        **rule_flags(),
        "any_rule": any_rule(),
        "score": flagged_by_score,
        "rule_or_score": any_rule() | flagged_by_score,
    }
    evaluation_df = filter_scored(enriched_facts).filter(is_labelled())
    pattern_counts = evaluation_df.groupBy(
        *(flag.alias(name) for name, flag in detectors.items())
    ).agg(
        count("*").alias("rows"),
        count_if(is_fraud()).alias("frauds"),
        money.subtotal(when(is_fraud(), col("amount"))).alias("lost"),
    )

    def build_metrics(detector: str) -> dict:
        flagged = zeroifnull(F.sum(when(col(detector), col("rows"))))
        true_positives = zeroifnull(F.sum(when(col(detector), col("frauds"))))
        return {
            "detector": detector,
            "flagged": flagged,
            "caught": true_positives,
            "precision_pct": percent_or_zero(true_positives, flagged),
            "recall_pct": percent_or_zero(true_positives, F.sum("frauds")),
            "missed_amount": money.subtotal_to_rupees(
                money.sum_subtotals(when(~col(detector), col("lost")))
            ),
        }

    return pattern_counts.agg(stack(map(build_metrics, detectors)))


def review_queue(scored_facts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each branch's top predicted frauds by expected loss, with the rules they triggered.

    The facts must include customer attributes and ``risk_score``. Spark applies the row number
    limit in each task before the shuffle, so a large branch never sends all its rows to one task.
    """
    rank_window = Window.partitionBy("branch_id").orderBy(
        desc("expected_loss"), "transaction_id"
    )
    reasons = when(any_rule(), array_join(triggered_rule_names(), ",")).otherwise(
        "score_only"
    )
    return (
        scored_facts.filter(col("fraud_predicted") == 1)
        .withColumn("expected_loss", col("risk_score") * col("amount"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "branch_id",
            "position",
            "transaction_id",
            "customer_id",
            "amount",
            "risk_score",
            "expected_loss",
            reasons.alias("reasons"),
        )
    )
