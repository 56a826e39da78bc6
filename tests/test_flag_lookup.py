"""Tests that customer validity flags are looked up without shuffling most transactions by customer."""

import pytest

from tallyhouse.operators import cleaning, quality
from tallyhouse.operators.joins import lookup_join_flags
from tallyhouse.queries.folder import InputFolderSource
from tests import bank
from tests.plans import count_shuffled_rows
from tests.support import final_plan, collect_sorted_rows, settings


@pytest.mark.parametrize(
    "threshold", ["-1", "100k"], ids=["filtered", "exceptions broadcast"]
)
def test_flag_lookup_matches_left_join_without_shuffling_most_rows(spark, threshold):
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "CASE id % 8 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 31 WHEN 3 THEN -1 ELSE id END key",
        "id AS amount",
    )
    lookup_df = spark.range(39_500).selectExpr(
        "id AS key", "id % 31 > 0 AS sound", "if(id % 97 > 0, true, NULL) AS named"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        flagged_df = lookup_join_flags(df, lookup_df, "key")
        assert collect_sorted_rows(flagged_df) == collect_sorted_rows(
            df.join(lookup_df, "key", "left")
        )
        assert count_shuffled_rows(flagged_df, "key", "amount") < 3_000


def test_remediation_yield_evaluates_transaction_rules_once(
    spark, tmp_path, no_broadcast
):
    rows = [bank.transaction(f"T{n}", customer_id=" c1") for n in range(3_000)]
    rows += [bank.transaction(f"U{n}", customer_id=f"C{n}") for n in range(500)]
    customers = [bank.customer(f"C{n}") for n in range(500)]
    input_dir = bank.write_inputs(
        tmp_path, raw_customers=customers, raw_transactions=rows
    )
    extracts = InputFolderSource(spark, input_dir).extracts
    rule_results = cleaning.evaluate_transaction_rules(*extracts)
    assert count_shuffled_rows(rule_results, "customer_id", "amount") <= 600
    remediation_df = quality.remediation_yield(
        rule_results, cleaning.build_customer_registry(extracts[0])
    )
    assert "raw_transactions.parquet" not in final_plan(remediation_df)
    assert collect_sorted_rows(remediation_df, "customer_fix", "tx_count") == [
        ("trim_and_upper", 3_000)
    ]
