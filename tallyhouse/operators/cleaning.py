"""The bank's nine data governance rules.

====  ==========================================================
C1    drop exact duplicates of a customer row
C2    reject an age outside 18 to 100
C3    set a missing city to ``Unknown``
C4    reject a credit score outside 300 to 900
T1    drop exact duplicates of a transaction row
T2    reject a missing or infinite amount
T3    reject a zero or negative amount
T4    reject a date that is not a valid year-month-day
T5    reject a transaction without a valid customer
====  ==========================================================

Strings are compared exactly, without trimming or case folding.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.missing import is_finite, replace_missing_with_null
from tallyhouse.operators.joins import (
    materialize_if_large,
    lookup_join,
    lookup_join_flags,
)
from tallyhouse.operators.keys import deduplicate_by_key
from tallyhouse.operators.rules import ValidationRule, FillNullRule, RuleSet

ORPHAN_RULE = "T5"


@dataclass(frozen=True)
class CleaningPolicy:
    """Valid ranges and default values for the customer rules. Ranges are inclusive."""

    ages: tuple[int, int] = (18, 100)
    credit_scores: tuple[int, int] = (300, 900)
    default_city: str = "Unknown"


DEFAULT_POLICY = CleaningPolicy()


def customer_rules(policy: CleaningPolicy = DEFAULT_POLICY) -> RuleSet:
    """Return rules C1 to C4."""
    return RuleSet(
        columns=schemas.CUSTOMER.names,
        copies_rule="C1",
        rules=[
            ValidationRule("C2", col("age").between(*policy.ages)),
            FillNullRule("C3", "city", policy.default_city),
            ValidationRule("C4", col("credit_score").between(*policy.credit_scores)),
        ],
    )


def transaction_rules() -> RuleSet:
    """Return rules T1 to T5. T5 requires the column added by :func:`mark_known_customers`."""
    return RuleSet(
        columns=schemas.TRANSACTION.names,
        copies_rule="T1",
        rules=[
            ValidationRule("T2", is_finite(col("amount"))),
            ValidationRule("T3", col("amount") > 0),
            ValidationRule("T4", parse_date(col("transaction_date")).isNotNull()),
            ValidationRule(ORPHAN_RULE, col("known_customer")),
        ],
    )


def mark_known_customers(
    rows: DataFrame, customers: DataFrame, hot: list | None = None
) -> DataFrame:
    """Left join ``customers`` (one row per id) and set ``known_customer`` on matching rows."""
    lookup_df = customers.withColumn("known_customer", lit(True))
    if all(dtype == "boolean" for _, dtype in lookup_df.drop("customer_id").dtypes):
        return lookup_join_flags(rows, lookup_df, "customer_id", hot)
    return lookup_join(rows, lookup_df, "customer_id", "left", hot)


def build_customer_registry(
    raw_customers: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one cleaned row per valid customer id.

    A row is ``loadable`` if it has a name and no conflicting row shares its id.
    """
    rules = customer_rules(policy)
    valid_df = replace_missing_with_null(raw_customers).filter(rules.passes())
    registry_df = rules.repair(
        deduplicate_by_key(valid_df, "customer_id", rules.columns)
    )
    is_loadable = ~col("contested") & col("name").isNotNull()
    return registry_df.select(*rules.columns, is_loadable.alias("loadable"))


def clean_customers(
    raw_customers: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
    through: str = "C4",
) -> DataFrame:
    """Return the rows that pass the customer rules. Distinct rows that share an id are all kept."""
    return (
        customer_rules(policy)
        .through(through)
        .clean(replace_missing_with_null(raw_customers))
    )


def get_well_formed_transactions(
    raw_transactions: DataFrame, through: str = "T4"
) -> DataFrame:
    """Return the transactions that pass the rules requiring no customer lookup."""
    return (
        transaction_rules()
        .through(through)
        .clean(replace_missing_with_null(raw_transactions))
    )


def get_passing_transactions(
    raw_transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the rows that pass T2 to T5, including duplicates, joined to their valid customer.

    The checks reject every representation of a missing value, so they run before null
    normalization and can be pushed down to the scan.
    """
    valid_df = mark_known_customers(raw_transactions, customers).filter(
        transaction_rules().passes()
    )
    return replace_missing_with_null(valid_df.drop("known_customer"))


def clean_transactions(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply T1 to T5, leaving dates as strings. Transactions of rejected customers are dropped."""
    customer_ids_df = materialize_if_large(
        build_customer_registry(raw_customers, policy).select("customer_id")
    )
    return (
        get_passing_transactions(raw_transactions, customer_ids_df)
        .select(*schemas.TRANSACTION.names)
        .distinct()
    )


def evaluate_customer_rules(
    raw_customers: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the validation results for rules C1 to C4."""
    return customer_rules(policy).verdicts(replace_missing_with_null(raw_customers))


def evaluate_transaction_rules(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the validation results for rules T1 to T5."""
    customer_ids_df = materialize_if_large(
        build_customer_registry(raw_customers, policy).select("customer_id")
    )
    transactions_df = mark_known_customers(
        replace_missing_with_null(raw_transactions), customer_ids_df
    )
    return transaction_rules().verdicts(transactions_df)
