"""Tests for the nine cleaning rules and the constraints, using hand-computed expected results."""

import pytest
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.operators import cleaning, constraints, reports, star
from tallyhouse.operators.rules import ValidationRule, FillNullRule, RuleSet
from tallyhouse.session import create_local_dataframe
from tests import bank
from tests.bank import NAN, customer, transaction
from tests.support import collect_sorted_rows

CUSTOMERS = [
    customer("E01", age=18, credit_score=300),
    customer("E01", age=18, credit_score=300),
    customer("E02", age=100, city=None, credit_score=900),
    customer("E03", age=17, city=None),
    customer("E04", age=101, credit_score=299),
    customer("E05", age=None),
    customer("E06", city="", credit_score=901),
    customer("E07", credit_score=None),
    customer("E08", city=" ", credit_score=499),
]

TRANSACTIONS = [
    transaction(
        key,
        customer_id=customer_id,
        transaction_date=tx_date,
        transaction_type=tx_type,
        amount=amount,
    )
    for key, customer_id, tx_date, tx_type, amount in [
        ("N01", "E01", "2024-02-29", "Deposit", 100.0),
        ("N02", "E01", "2024-01-05", "Deposit", None),
        ("N02", "E01", "2024-01-05", "Deposit", NAN),
        ("N03", "E01", "00/00/0000", "Deposit", NAN),
        ("N04", "E01", "2024-01-05", "Deposit", 0.0),
        ("N05", "E99", "2024-01-05", "Deposit", -5.0),
        ("N06", "E01", "2023-02-29", "Deposit", 10.0),
        ("N07", "E01", None, "Deposit", 10.0),
        ("N08", "E02", "2024-1-5", "Withdrawal", 0.01),
        ("N09", "E03", "2024-01-05", "Deposit", 10.0),
        ("N10", "E99", "2024-01-05", "Deposit", 10.0),
        ("N11", "E08", "2024-03-01", "Transfer", 100_000.0),
    ]
]


@pytest.fixture
def extracts(spark):
    return bank.extracts(spark, CUSTOMERS, TRANSACTIONS)


def test_rejected_customer_is_attributed_to_first_failed_rule(extracts):
    funnel = cleaning.customer_rules().funnel(
        cleaning.evaluate_customer_rules(extracts[0])
    )
    assert collect_sorted_rows(funnel) == [
        ("C1", "deduplicate", 9, 1, 8),
        ("C2", "reject", 8, 3, 5),
        ("C3", "repair", 5, 2, 5),
        ("C4", "reject", 5, 2, 3),
    ]


def test_rejected_transaction_is_attributed_to_first_failed_rule(extracts):
    rejected = cleaning.transaction_rules().rejected(
        cleaning.evaluate_transaction_rules(*extracts)
    )
    assert collect_sorted_rows(rejected, "transaction_id", "rule_id") == [
        ("N02", "T1"),
        ("N02", "T2"),
        ("N03", "T2"),
        ("N04", "T3"),
        ("N05", "T3"),
        ("N06", "T4"),
        ("N07", "T4"),
        ("N09", "T5"),
        ("N10", "T5"),
    ]


def test_only_missing_city_is_filled_with_default(extracts):
    cleaned_df = cleaning.clean_customers(extracts[0])
    expected = [("E01", "Pune"), ("E02", "Unknown"), ("E08", " ")]
    assert collect_sorted_rows(cleaned_df, "customer_id", "city") == expected


def test_cleaning_is_idempotent(extracts):
    customers = cleaning.clean_customers(extracts[0])
    transactions = cleaning.clean_transactions(*extracts)
    assert collect_sorted_rows(
        cleaning.clean_customers(customers)
    ) == collect_sorted_rows(customers)
    assert collect_sorted_rows(
        cleaning.clean_transactions(customers, transactions)
    ) == collect_sorted_rows(transactions)


def test_monthly_volume_includes_unpadded_dates_and_reports_zero_for_other_types(
    extracts,
):
    months = reports.monthly_volume(star.build_enriched_facts(*extracts)).collect()
    assert months == [("2024-01", 0, 0.01), ("2024-02", 100, 0), ("2024-03", 0, 0)]


def test_unscored_facts_produce_no_fraud_metrics(extracts):
    facts = star.build_enriched_facts(*extracts)
    assert collect_sorted_rows(reports.fraud_stats(facts)) == [(None, None, 0, None)]
    assert collect_sorted_rows(reports.fraud_by_type(facts)) == []


def test_custom_cleaning_policy_propagates_to_transactions(extracts):
    policy = cleaning.CleaningPolicy(ages=(16, 17), default_city="?")
    facts = star.build_enriched_facts(*extracts, policy)
    assert collect_sorted_rows(facts, "transaction_id", "city") == [("N09", "?")]


def test_key_conflicts_exclude_all_versions_but_ignore_rejected_rows(spark):
    customers = [
        customer("A"),
        customer("A", age=999),
        customer("B", city=None),
        customer("B", city="Unknown"),
        customer("C", name=""),
    ]
    transactions = [
        transaction("1", customer_id="A"),
        transaction("1", customer_id="A", amount=-1.0),
        transaction("2", customer_id="A", branch_id=None),
        transaction("2", customer_id="B"),
        transaction("3", customer_id="C"),
        transaction("", customer_id="A"),
    ]
    raw_dfs = bank.extracts(spark, customers, transactions)
    assert collect_sorted_rows(
        star.build_customer_dimension(raw_dfs[0]), "customer_id"
    ) == [("A",)]
    assert collect_sorted_rows(
        star.build_enriched_facts(*raw_dfs), "transaction_id"
    ) == [("1",)]
    cleaned_dfs = cleaning.clean_customers(raw_dfs[0]), cleaning.clean_transactions(
        *raw_dfs
    )
    assert collect_sorted_rows(constraints.find_violations(*cleaned_dfs)) == [
        ("dim_customer", "null_name", "C", 1, None),
        ("dim_customer", "repeated_key", "B", 2, ""),
        ("fact_transactions", "null_key", None, 1, None),
        ("fact_transactions", "repeated_key", "2", 2, "branch_id,customer_id"),
    ]


def test_rule_set_supports_arbitrary_schema(spark):
    rate_schema = schemas.schema(code=schemas.TEXT, rate=schemas.DOUBLE)
    df = create_local_dataframe(
        spark, [("INR", 1.0)] * 3 + [(None, 2.0), ("EUR", None)], rate_schema
    )
    rules = RuleSet(
        rate_schema.names,
        "R1",
        [ValidationRule("R2", col("rate") > 0), FillNullRule("R3", "code", "?")],
    )
    rule_results = rules.verdicts(df)
    assert (
        collect_sorted_rows(rules.accepted(rule_results))
        == collect_sorted_rows(rules.clean(df))
        == [("?", 2), ("INR", 1)]
    )
    assert (
        collect_sorted_rows(rules.rejected(rule_results))
        == [("EUR", None, "R2")] + [("INR", 1, "R1")] * 2
    )
