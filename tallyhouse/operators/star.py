"""The star schema: a fact table of transactions between a customer and a date dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, lit, month, monthname, quarter, year

from tallyhouse import schemas
from tallyhouse.functions.dates import weekday_name
from tallyhouse.functions.missing import replace_missing_with_null
from tallyhouse.operators import cleaning
from tallyhouse.operators.cleaning import DEFAULT_POLICY, CleaningPolicy
from tallyhouse.operators.joins import materialize_if_large, hot_keys, lookup_join
from tallyhouse.operators.keys import (
    split_by_key,
    deduplicate_by_key,
    repartition_and_aggregate,
    split_duplicate_candidates,
)
from tallyhouse.session import estimate_aggregation_tasks
from tallyhouse.sources.scratch import materialize, materialize_sequentially
from tallyhouse.sources.warehouse import COMPACT_PARQUET


def build_customer_dimension(
    raw_customers: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the clean customers that have a name and an id unique among clean customers."""
    return _filter_loadable_customers(
        cleaning.build_customer_registry(raw_customers, policy)
    )


def build_enriched_facts(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build facts from the raw extracts, including the columns added by :func:`with_customer`.

    This is the fast path for callers that don't need rejected rows: one customer lookup and one
    shuffle by transaction id. For large extracts, only rows with potentially duplicate ids are
    deduplicated and materialized up front. That leaves just the lookup, which callers can run in
    batches of customers using :func:`split_by_key`.
    """
    registry = cleaning.build_customer_registry(raw_customers, policy).select(
        *_customer_profile_columns(), "loadable"
    )
    registry = materialize_if_large(registry)
    num_tasks = estimate_aggregation_tasks(raw_transactions)
    if num_tasks is None:
        return _build_loadable_facts(registry, raw_transactions)
    loadable_flags = registry.select("customer_id", "loadable")
    profiles = _filter_loadable_customers(registry)
    candidates, unique_rows = split_duplicate_candidates(
        raw_transactions, "transaction_id", num_tasks
    )
    deduplicated = _build_loadable_facts(
        loadable_flags, materialize(candidates, **COMPACT_PARQUET)
    )
    materialized = materialize_sequentially(
        split_by_key(deduplicated, "transaction_id"), **COMPACT_PARQUET
    )
    facts = materialized.unionByName(_unique_rows_to_facts(unique_rows))
    hot_ids = hot_keys(raw_transactions, "customer_id")["customer_id"]
    joined = lookup_join(facts, profiles, "customer_id", hot=hot_ids)
    return joined.select(*facts.columns, *profiles.drop("customer_id").columns)


def build_facts(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build facts without customer attributes, so most rows can skip the customer join."""
    registry = cleaning.build_customer_registry(raw_customers, policy).select(
        "customer_id", "loadable"
    )
    return _build_loadable_facts(materialize_if_large(registry), raw_transactions)


def build_customers_and_facts(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """Combine :func:`build_customer_dimension` and :func:`build_facts` with one customer shuffle."""
    registry = materialize(
        cleaning.build_customer_registry(raw_customers, policy), **COMPACT_PARQUET
    )
    loadable_flags = registry.select("customer_id", "loadable")
    return _filter_loadable_customers(registry), _build_loadable_facts(
        loadable_flags, raw_transactions
    )


def to_facts(clean_transactions: DataFrame) -> DataFrame:
    """Convert transactions with validated dates to unscored facts, placing extra columns last."""
    extra_cols = [
        name
        for name in clean_transactions.columns
        if name not in schemas.TRANSACTION.names
    ]
    derived_cols = {
        "date_id": col("transaction_date").try_cast("date"),
        "fraud_predicted": lit(schemas.UNSCORED),
    }
    return clean_transactions.withColumns(derived_cols).select(
        *schemas.FACT.names, *extra_cols
    )


def to_extract(facts: DataFrame) -> DataFrame:
    """Convert facts back to the transaction extract schema."""
    transactions = facts.withColumn("transaction_date", col("date_id").cast("string"))
    return transactions.select(*schemas.TRANSACTION.names)


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Build a date dimension with one row per date in ``facts``, rather than a full calendar."""
    date = col("date_id")
    return (
        facts.select(date)
        .distinct()
        .select(
            date,
            date.alias("full_date"),
            dayofmonth(date).alias("day"),
            month(date).alias("month"),
            monthname(date).alias("month_name"),
            quarter(date).alias("quarter"),
            year(date).alias("year"),
            weekday_name(date).alias("day_of_week"),
        )
    )


def select_customer_profiles(customers: DataFrame) -> DataFrame:
    """What analyses of transactions need to know of a customer."""
    return customers.select(*_customer_profile_columns())


def with_customer(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's city, account type, account age, credit score and home branch."""
    return lookup_join(facts, select_customer_profiles(customers), "customer_id")


def with_calendar(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the columns of the date dimension."""
    return lookup_join(facts, dates, "date_id")


def _filter_loadable_customers(registry: DataFrame) -> DataFrame:
    return registry.filter("loadable").drop("loadable")


def _build_loadable_facts(
    registry: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    passing = cleaning.get_passing_transactions(raw_transactions, registry)
    key = "transaction_id"
    num_tasks = estimate_aggregation_tasks(raw_transactions)
    if num_tasks is None:
        return _to_loadable_facts(passing)
    hot_ids = [value for value in hot_keys(raw_transactions, key)[key] if value]
    return repartition_and_aggregate(
        passing, key, _to_loadable_facts, num_tasks, hot_ids
    )


def _to_loadable_facts(passing: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_key(
        passing, "transaction_id", schemas.TRANSACTION.names
    )
    loadable_rows = deduplicated.filter(~col("contested") & col("loadable"))
    return to_facts(loadable_rows.drop("contested", "loadable"))


def _unique_rows_to_facts(unique_rows: DataFrame) -> DataFrame:
    """Convert valid rows with unique ids to facts. The caller must still validate customer ids."""
    valid_rows = replace_missing_with_null(
        unique_rows.filter(cleaning.transaction_rules().through("T4").passes())
    )
    return to_facts(valid_rows.filter(col("transaction_id").isNotNull()))


def _customer_profile_columns() -> list[Column | str]:
    home_branch = col("branch_id").alias("home_branch_id")
    return [
        "customer_id",
        "city",
        "account_type",
        "account_age_days",
        "credit_score",
        home_branch,
    ]
