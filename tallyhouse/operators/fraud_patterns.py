"""Analyse patterns in labelled fraud and detect behaviour that evades the fixed rules."""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    monthname,
    try_divide,
    when,
)

from tallyhouse.functions import money
from tallyhouse.functions.dates import is_weekend, weekday_name
from tallyhouse.functions.missing import is_true
from tallyhouse.functions.ratios import percent
from tallyhouse.functions.reshape import stack
from tallyhouse.functions.segments import (
    HIGH_AMOUNT_THRESHOLD,
    credit_band,
    has_poor_credit,
    is_fraud,
    is_high_amount,
    is_labelled,
    is_new_account,
)
from tallyhouse.operators.fraud_rules import NEW_ACCOUNT_LIMIT, REVIEW_LIMIT
from tallyhouse.schemas import INT, LONG, TEXT, schema
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.scratch import materialize

# Transaction and account types supported by the core system.
TRANSACTION_TYPES = ("Deposit", "Withdrawal", "Transfer", "Bill Payment")
ACCOUNT_TYPES = ("Savings", "Current", "Loan")

MINED_RULE_SCHEMA = schema(round_no=INT, rule_text=TEXT, covered=LONG, frauds=LONG)


def fraud_by_calendar(facts: DataFrame) -> DataFrame:
    """Compute fraud rates by weekday, weekend and month, with their lift over the overall rate."""
    date = col("date_id")
    tx_count = col("tx_count")
    fraud_count = col("fraud_count")
    dimensions = {
        "day_of_week": weekday_name(date),
        "day_kind": when(is_weekend(date), "weekend").otherwise("weekday"),
        "month_name": monthname(date),
    }
    dimension_window = Window.partitionBy("dimension")
    overall_rate = F.sum(fraud_count).over(dimension_window) / F.sum(tx_count).over(
        dimension_window
    )
    return (
        facts.filter(is_labelled())
        .groupBy(date)
        .agg(count("*").alias("tx_count"), count_if(is_fraud()).alias("fraud_count"))
        .select(
            stack({"dimension": d, "value": v} for d, v in dimensions.items()),
            tx_count,
            fraud_count,
        )
        .groupBy("dimension", "value")
        .agg(F.sum(tx_count).alias("tx_count"), F.sum(fraud_count).alias("fraud_count"))
        .withColumn("fraud_pct", percent(fraud_count, tx_count))
        .withColumn("lift", try_divide(fraud_count / tx_count, overall_rate))
    )


def fraud_by_segment(enriched_facts: DataFrame) -> DataFrame:
    """Compute fraud rates and losses by account age, credit band and amount class.

    Total rows are labelled ``all``.
    """
    is_new = is_new_account(col("account_age_days"))
    segments = {
        "account_age": when(is_new, "new")
        .when(~is_new, "established")
        .otherwise("unknown"),
        "credit_band": credit_band(col("credit_score")),
        "amount_class": when(is_high_amount(col("amount")), "high").otherwise("normal"),
    }
    return (
        enriched_facts.filter(is_labelled())
        .groupBy(*(segment.alias(name) for name, segment in segments.items()))
        .agg(
            count("*").alias("rows"),
            count_if(is_fraud()).alias("frauds"),
            money.subtotal(when(is_fraud(), col("amount"))).alias("lost"),
        )
        .cube(*segments)
        .agg(
            F.sum("rows").alias("tx_count"),
            F.sum("frauds").alias("fraud_count"),
            percent(F.sum("frauds"), F.sum("rows")).alias("fraud_pct"),
            money.subtotal_to_rupees(money.sum_subtotals(col("lost"))).alias(
                "fraud_amount"
            ),
        )
        .fillna("all", list(segments))
    )


def find_near_threshold_bursts(
    facts: DataFrame,
    amount_range: tuple[float, float] = (
        REVIEW_LIMIT - REVIEW_LIMIT / 10,
        REVIEW_LIMIT,
    ),
    max_gap_days: int = 7,
    min_transactions: int = 3,
) -> DataFrame:
    """Runs of one customer's transactions just under the review limit.

    Bursts are found on one row per customer and day, so the window of even the busiest customer
    is bounded by the calendar.
    """
    daily_branch_totals = (
        facts.filter(col("amount").between(*amount_range))
        .groupBy("customer_id", "date_id", "branch_id")
        .agg(count("*").alias("tx_count"), money.subtotal(col("amount")).alias("moved"))
        .transform(materialize)
    )
    date_window = Window.partitionBy("customer_id").orderBy("date_id")
    continues_burst = (
        datediff("date_id", lag("date_id").over(date_window)) <= max_gap_days
    )
    burst_days = (
        daily_branch_totals.select("customer_id", "date_id")
        .distinct()
        .withColumn("first_date", when(~is_true(continues_burst), col("date_id")))
        .withColumn("first_date", F.max("first_date").over(date_window))
    )
    return (
        daily_branch_totals.join(burst_days, ["customer_id", "date_id"])
        .groupBy("customer_id", "first_date")
        .agg(
            F.max("date_id").alias("last_date"),
            F.sum("tx_count").alias("tx_count"),
            count_distinct("branch_id").alias("branches"),
            money.subtotal_to_rupees(money.sum_subtotals(col("moved"))).alias(
                "total_amount"
            ),
        )
        .filter(col("tx_count") >= min_transactions)
    )


def mining_conditions() -> dict[str, Column]:
    """Return the named conditions used to build candidate fraud rules."""

    def build_equality_conditions(
        column: str, values: tuple[str, ...]
    ) -> dict[str, Column]:
        return {
            value.lower().replace(" ", "_"): col(column) == value for value in values
        }

    limits = (HIGH_AMOUNT_THRESHOLD, NEW_ACCOUNT_LIMIT, REVIEW_LIMIT)
    return {
        **build_equality_conditions("transaction_type", TRANSACTION_TYPES),
        **build_equality_conditions("account_type", ACCOUNT_TYPES),
        "new_account": is_new_account(col("account_age_days")),
        "poor_credit": has_poor_credit(col("credit_score")),
        "weekend": is_weekend(col("date_id")),
        **{f"over_{limit}": col("amount") > limit for limit in limits},
    }


def mine_rules(
    labelled_facts: DataFrame, max_rules: int = 10, max_conditions: int = 3
) -> DataFrame:
    """Mine a short list of interpretable fraud rules from labelled facts by sequential covering.

    Each round selects the conjunction that maximizes frauds minus non-frauds among the facts not
    yet covered; ties go to the shorter rule, then the alphabetically first. A single pass counts
    the facts per pattern of true conditions. There are at most 2^13 patterns regardless of table
    size, and rules are selected from those counts.
    """
    conditions = dict(sorted(mining_conditions().items()))
    pattern_counts = labelled_facts.groupBy(
        *(condition.alias(name) for name, condition in conditions.items())
    ).agg(count("*").alias("size"), count_if(is_fraud()).alias("frauds"))
    uncovered = [
        _Pattern(
            frozenset(name for name in conditions if row[name]), row.size, row.frauds
        )
        for row in pattern_counts.collect()
    ]
    lengths = range(1, max_conditions + 1)
    candidates = [
        rule for length in lengths for rule in combinations(conditions, length)
    ]

    def get_matching_patterns(rule: tuple[str, ...]) -> list[_Pattern]:
        return [pattern for pattern in uncovered if pattern.holds.issuperset(rule)]

    def compute_gain(rule: tuple[str, ...]) -> int:
        return sum(
            2 * pattern.frauds - pattern.size for pattern in get_matching_patterns(rule)
        )

    selected_rules = []
    while (
        len(selected_rules) < max_rules
        and compute_gain(best := max(candidates, key=compute_gain)) > 0
    ):
        covered = get_matching_patterns(best)
        covered_count = sum(p.size for p in covered)
        fraud_count = sum(p.frauds for p in covered)
        selected_rules.append(
            (len(selected_rules) + 1, "&".join(best), covered_count, fraud_count)
        )
        uncovered = [
            pattern for pattern in uncovered if not pattern.holds.issuperset(best)
        ]
    return create_local_dataframe(
        labelled_facts.sparkSession, selected_rules, MINED_RULE_SCHEMA
    )


class _Pattern(NamedTuple):
    holds: frozenset[str]
    size: int
    frauds: int
