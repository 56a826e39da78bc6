"""Tests for shuffle behavior on large extracts. Results must match the small-extract plans."""

import re

import pytest

from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.folder import InputFolderSource
from tallyhouse.session import (
    GROUPED_BYTES_SETTING,
    estimate_size_bytes,
    get_parallelism,
)
from tests import bank, plans
from tests.support import assert_tables_equal, final_plan, settings

SIZE = 4_000


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    # Synthetic data: mostly distinct rows, one heavily duplicated row, key conflicts and edge cases.
    customers = [bank.customer(f"C{n}") for n in (0, 0, 1, 2, 3)]
    customers += [
        bank.customer("C3", age=77),
        bank.customer("C4", name=None),
        bank.customer(None),
    ]
    rows = [bank.transaction(f"T{n}", customer_id=f"C{n % 6}") for n in range(SIZE)]
    rows += rows[:40] + rows[:1] * 3_000
    amounts = (0.0, -0.0, None, float("nan"), float("inf"))
    rows += [
        bank.transaction(key, amount=amount)
        for key in ("T", "", None)
        for amount in amounts
    ]
    rows += [bank.transaction("only negative zero", amount=-0.0)]
    # The hash skips nulls, so these two distinct rows produce a hash collision.
    rows += [
        bank.transaction("X", customer_id=None),
        bank.transaction(None, customer_id="X"),
    ]
    scores = [bank.score(f"T{n // 2}", n % 3, n % 11 / 10) for n in range(SIZE)]
    scores += [bank.score("T0", n, n % 7 / 7) for n in range(3_000)]
    root = tmp_path_factory.mktemp("extracts")
    return bank.write_inputs(
        root, raw_customers=customers, raw_transactions=rows, score_feed=scores
    )


@pytest.fixture
def as_large(spark, folder, monkeypatch):
    """Return a function that runs a query as if ``table`` were large.

    The function returns the DataFrames the query wrote, followed by its result.
    """

    def run_query(name: str, table: str = "raw_transactions") -> list:
        expected = QUERIES[name](spark, folder).toArrow()
        bytes_per_task = estimate_size_bytes(
            InputFolderSource(spark, folder).read(table)
        ) // (2 * get_parallelism(spark))
        written_dfs = plans.record_writes(monkeypatch)
        with settings(spark, {GROUPED_BYTES_SETTING: str(bytes_per_task)}):
            result_df = QUERIES[name](spark, folder)
        assert_tables_equal(result_df.toArrow(), expected)
        return [*written_dfs, result_df]

    return run_query


def get_max_task_count(dfs: list, key: str) -> int:
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#\d+, (\d+)\)", "".join(map(final_plan, dfs))
    )
    return max(map(int, partition_counts))


def test_feature_table_task_count_scales_with_extract_size(spark, as_large):
    assert get_max_task_count(
        as_large("feature_table"), "transaction_id"
    ) >= 2 * get_parallelism(spark)


def count_table_readers(dfs: list, table: str) -> int:
    return sum(any(table in file for file in df.inputFiles()) for df in dfs)


def test_governance_run_validates_customers_once(as_large):
    assert count_table_readers(as_large("governance_run"), "raw_customers") == 1


def test_inject_defects_shuffles_only_duplicate_candidates(as_large):
    result_df = as_large("inject_defects")[-1]
    assert (
        0
        < plans.count_shuffled_rows(result_df, "_lot", carrying="amount")
        < result_df.count() / 5
    )


def test_feature_join_cleans_customers_once(as_large):
    assert count_table_readers(as_large("feature_join"), "raw_customers") == 1


def test_amount_positive_avoids_shuffling_unique_rows(as_large):
    assert (
        plans.count_shuffled_rows(as_large("amount_positive")[-1], "_lot", "amount")
        < SIZE / 10
    )


def test_amount_present_avoids_shuffling_unique_rows_and_normalizes_negative_zero(
    as_large,
):
    result_df = as_large("amount_present")[-1]
    assert plans.count_shuffled_rows(result_df, "_lot", "amount") < SIZE / 10
    assert {str(row.amount) for row in result_df.collect() if row.amount == 0} == {
        "0.0"
    }


def test_valid_date_avoids_shuffling_unique_rows(as_large):
    assert (
        plans.count_shuffled_rows(as_large("valid_date")[-1], "_lot", "amount")
        < SIZE / 10
    )
