"""Data profiling and data quality diagnostics for the raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.reshape import union_with_label
from tallyhouse.operators import cleaning, constraints, profiling, quality, sampling
from tallyhouse.queries.folder import InputFolderSource
from tallyhouse.sources.inputs import read_input

EXTRACTS = ("raw_customers", "raw_transactions")


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, missing values and duplicate rows in each extract before cleaning."""
    profiles = {
        name: profiling.profile_table(read_input(spark, data_dir, name))
        for name in EXTRACTS
    }
    return union_with_label(profiles, "table_name")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and range of every column in the extracts."""
    profiles = {
        name: profiling.profile_columns(read_input(spark, data_dir, name))
        for name in EXTRACTS
    }
    return union_with_label(profiles, "table_name")


def date_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid dates in each format sent by the legacy system."""
    return profiling.profile_date_formats(
        InputFolderSource(spark, data_dir).raw_transactions, "transaction_date"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values above 1% frequency in a transaction column, such as placeholders and hot keys."""
    return profiling.find_frequent_values(
        InputFolderSource(spark, data_dir).raw_transactions
    )


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable random sample of exactly 4% of the raw transactions, for inspection."""
    return sampling.exact_sample(
        InputFolderSource(spark, data_dir).raw_transactions, 0.04, seed=4
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicate charges caused by retries for each customer."""
    return quality.double_charges(InputFolderSource(spark, data_dir).raw_transactions)


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing or rejected customer records behind the orphaned transactions."""
    customers, transactions = InputFolderSource(spark, data_dir).extracts
    return quality.orphan_causes(
        cleaning.evaluate_transaction_rules(customers, transactions), customers
    )


def remediation_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected row count and amount that each date or customer ID fix would recover."""
    customers, transactions = InputFolderSource(spark, data_dir).extracts
    rule_results = cleaning.evaluate_transaction_rules(customers, transactions)
    return quality.remediation_yield(
        rule_results, cleaning.build_customer_registry(customers)
    )


def quality_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which branches send the dirtiest transactions: rule counts and a pass rate for each."""
    rule_results = cleaning.evaluate_transaction_rules(
        *InputFolderSource(spark, data_dir).extracts
    )
    return quality.quality_by_branch(rule_results)


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals that reconcile all raw rows and amounts as loaded or rejected."""
    constraint_results = constraints.evaluate_transaction_constraints(
        *InputFolderSource(spark, data_dir).extracts
    )
    return quality.amount_reconciliation(constraint_results)
