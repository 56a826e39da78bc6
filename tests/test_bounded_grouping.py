"""Test that large tables are aggregated in size-bounded partitions and match a plain groupBy."""

import re

import pytest

from tallyhouse.operators import profiling
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.folder import InputFolderSource
from tallyhouse.session import (
    GROUPED_BYTES_SETTING,
    estimate_size_bytes,
    get_parallelism,
)
from tests import bank
from tests.plans import record_writes
from tests.support import assert_tables_equal, final_plan, settings

GROUPING_QUERIES = [
    "dedup_transactions",
    "seeded_sample",
    "amount_positive",
    "amount_present",
    "profile_extracts",
    "column_profile",
    "valid_date",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    # Synthetic data: one heavily duplicated row, duplicate pairs, and edge-case amounts.
    amounts = (0.0, -0.0, None, float("nan"), float("inf"), -1.0)
    rows = [bank.transaction("copied")] * 3_000
    rows += [bank.transaction(f"T{n // 2}", amount=n // 4 + 1.0) for n in range(3_000)]
    rows += [
        bank.transaction(key, amount=amount)
        for key in ("T", "", None)
        for amount in amounts
    ]
    return bank.write_inputs(tmp_path_factory.mktemp("grouped"), raw_transactions=rows)


@pytest.mark.parametrize("name", GROUPING_QUERIES)
def test_grouping_partition_count_scales_with_table_size(
    spark, folder, monkeypatch, name
):
    monkeypatch.setattr(profiling, "FEW_VALUES", 100)
    expected = QUERIES[name](spark, folder).toArrow()
    partition_bytes = estimate_size_bytes(
        InputFolderSource(spark, folder).raw_transactions
    ) // (2 * get_parallelism(spark))
    written_dfs = record_writes(monkeypatch)
    with settings(spark, {GROUPED_BYTES_SETTING: str(partition_bytes)}):
        result_df = QUERIES[name](spark, folder)
    plans = "".join(map(final_plan, [*written_dfs, result_df]))
    partition_counts = re.findall(r"hashpartitioning\(_lot#\d+, (\d+)\)", plans)
    assert partition_counts and min(map(int, partition_counts)) >= 2 * get_parallelism(
        spark
    )
    assert_tables_equal(result_df.toArrow(), expected)
