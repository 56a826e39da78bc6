"""Queries for the rows that pass or fail each of the nine data quality rules."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.reshape import union_with_label
from tallyhouse.operators import cleaning, constraints
from tallyhouse.operators.rules import RuleSet
from tallyhouse.plans import tables
from tallyhouse.queries.folder import InputFolderSource, write_and_read_back


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers after C1, which drops exact duplicates but keeps rows sharing only an id."""
    return cleaning.clean_customers(
        InputFolderSource(spark, data_dir).raw_customers, through="C1"
    )


def valid_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers after C2, which requires an age from 18 to 100."""
    return cleaning.clean_customers(
        InputFolderSource(spark, data_dir).raw_customers, through="C2"
    )


def fill_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers after C3, which fills missing cities with ``Unknown``."""
    return cleaning.clean_customers(
        InputFolderSource(spark, data_dir).raw_customers, through="C3"
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers after all four rules, the last of which validates the credit score."""
    return cleaning.clean_customers(InputFolderSource(spark, data_dir).raw_customers)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions after T1, which drops exact duplicates, including those with nulls."""
    return cleaning.get_well_formed_transactions(
        InputFolderSource(spark, data_dir).raw_transactions, "T1"
    )


def amount_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions after T2, which requires a non-null, finite amount."""
    return cleaning.get_well_formed_transactions(
        InputFolderSource(spark, data_dir).raw_transactions, "T2"
    )


def amount_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions after T3, which requires a positive amount."""
    return cleaning.get_well_formed_transactions(
        InputFolderSource(spark, data_dir).raw_transactions, "T3"
    )


def valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions after T4, which requires a valid date in year-month-day format."""
    return cleaning.get_well_formed_transactions(
        InputFolderSource(spark, data_dir).raw_transactions, "T4"
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions after all five rules, the last of which drops orphan records."""
    return cleaning.clean_transactions(*InputFolderSource(spark, data_dir).extracts)


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, removed or repaired, and output row counts for each of the nine rules."""
    customer_counts, transaction_counts = (
        rules.funnel(outcomes)
        for rules, outcomes in _validate_extracts(spark, data_dir).values()
    )
    return customer_counts.union(transaction_counts)


def pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, clean and rejected row counts and the pass percentage for each extract."""
    results = _validate_extracts(spark, data_dir)
    summaries = {
        name: rules.summary(outcomes) for name, (rules, outcomes) in results.items()
    }
    return union_with_label(summaries, "table_name").select(
        "table_name", "row_count", "clean_rows", "rejected_rows", "pass_rate"
    )


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarantined customer rows with their rejection reasons."""
    outcomes = constraints.evaluate_customer_constraints(
        InputFolderSource(spark, data_dir).raw_customers
    )
    return write_and_read_back(
        tables.REJECTED_CUSTOMERS, cleaning.customer_rules().rejected(outcomes)
    )


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of transactions: every received row that is not loaded, with the reason."""
    outcomes = constraints.evaluate_transaction_constraints(
        *InputFolderSource(spark, data_dir).extracts
    )
    return write_and_read_back(
        tables.REJECTED_TRANSACTIONS, cleaning.transaction_rules().rejected(outcomes)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys whose clean rows violate a warehouse constraint, with the conflicting columns."""
    customers, transactions = InputFolderSource(spark, data_dir).extracts
    customer_outcomes = constraints.evaluate_customer_constraints(customers)
    transaction_outcomes = constraints.evaluate_transaction_constraints(
        customers, transactions
    )
    return constraints.find_violations(
        constraints.held_back(cleaning.customer_rules(), customer_outcomes),
        constraints.held_back(cleaning.transaction_rules(), transaction_outcomes),
    )


def _validate_extracts(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[RuleSet, DataFrame]]:
    customers, transactions = InputFolderSource(spark, data_dir).extracts
    return {
        "raw_customers": (
            cleaning.customer_rules(),
            cleaning.evaluate_customer_rules(customers),
        ),
        "raw_transactions": (
            cleaning.transaction_rules(),
            cleaning.evaluate_transaction_rules(customers, transactions),
        ),
    }
