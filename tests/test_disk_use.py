"""Tests that a job releases each step's disk space before starting the next step."""

import time
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col

from tallyhouse.model import features
from tallyhouse.operators import star
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.folder import InputFolderSource
from tallyhouse.session import (
    GROUPED_BYTES_SETTING,
    SHUFFLE_CLEANUP,
    estimate_size_bytes,
    get_parallelism,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table
from tests import bank, plans
from tests.support import assert_tables_equal, collect_sorted_rows, settings

SIZE = 400


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    # Synthetic data: large amounts are fraud. Includes duplicates, key conflicts, orphans and null keys.
    customers = [bank.customer(f"C{n}", credit_score=500 + n) for n in (0, 0, 1, 2, 3)]
    customers += [
        bank.customer("C3", age=77),
        bank.customer("C4", name=None),
        bank.customer(None),
    ]
    rows = [
        bank.transaction(
            f"T{n}", customer_id=f"C{n % 3}", amount=n + 1.0, fraud_label=int(n > 300)
        )
        for n in range(SIZE)
    ]
    rows += rows[:20] + [
        bank.transaction(key, customer_id="C0") for key in ("T1", "", None)
    ]
    rows += [
        bank.transaction(f"of {key}", customer_id=key)
        for key in ("C3", "C4", "C5", "", None)
    ]
    feed = [
        bank.make_delivery(n, n, bank.transaction(f"N{n}", customer_id="C0"))
        for n in range(5)
    ]
    root = tmp_path_factory.mktemp("disk")
    return bank.write_inputs(
        root, raw_customers=customers, raw_transactions=rows, transaction_feed=feed
    )


@pytest.fixture(scope="module")
def facts(spark):
    # Synthetic data: large amounts are fraud.
    rows = [
        bank.make_fact(f"T{n}", amount=n + 1.0, fraud_label=int(n > 300))
        for n in range(SIZE)
    ]
    return bank.facts(spark, rows)


@pytest.fixture
def shuffle_files_left(spark):
    """Return a function that lists the test's remaining shuffle files, waiting up to 5s for cleanup."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files(min_bytes: int = 0) -> set[Path]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return {file for file, size in sizes.items() if size >= min_bytes}

    def list_remaining_files(min_bytes: int = 0) -> set[Path]:
        deadline = time.monotonic() + 5
        while (
            list_shuffle_files(min_bytes) - existing_files
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        return list_shuffle_files(min_bytes) - existing_files

    existing_files = list_shuffle_files()
    return list_remaining_files


@pytest.fixture
def two_cores(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)


def simulate_large_inputs(inputs: InputFolderSource):
    bytes_per_task = estimate_size_bytes(inputs.raw_transactions) // 8
    return settings(inputs.spark, {GROUPED_BYTES_SETTING: str(bytes_per_task)})


def test_table_writes_clean_up_shuffle_files(spark, warehouse, shuffle_files_left):
    counts_df = spark.range(30).groupBy((col("id") % 2).alias("key")).count()
    tables = [Table(name, counts_df.schema) for name in ("one", "another")]
    materialized_df = materialize(counts_df)
    warehouse.publish(replace=dict.fromkeys(tables, counts_df))
    assert not shuffle_files_left()
    for df in (counts_df, materialized_df, *map(warehouse.read, tables)):
        assert collect_sorted_rows(df) == [(0, 15), (1, 15)]


@pytest.mark.parametrize("choice", [None, "true", "false"])
def test_write_preserves_session_shuffle_cleanup_setting(spark, choice):
    with settings(spark, {SHUFFLE_CLEANUP: choice} if choice else {}):
        materialize(spark.range(1))
        assert spark.conf.get(SHUFFLE_CLEANUP, None) == choice


def test_no_step_shuffles_most_of_a_large_extract_twice(
    spark, folder, no_broadcast, monkeypatch
):
    inputs = InputFolderSource(spark, folder)
    expected = inputs.facts(with_customer=True).toArrow()
    bytes_per_task = estimate_size_bytes(inputs.raw_transactions) // (
        2 * get_parallelism(spark)
    )
    written_dfs = plans.record_writes(monkeypatch)
    with settings(spark, {GROUPED_BYTES_SETTING: str(bytes_per_task)}):
        result_df = inputs.facts(with_customer=True)
    assert_tables_equal(result_df.toArrow(), expected)
    for step_df in (*written_dfs, result_df):
        shuffled_counts = (
            plans.count_shuffled_rows(step_df, key, "amount")
            for key in ("customer_id", "transaction_id")
        )
        assert min(shuffled_counts) < SIZE / 10


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("tables", ["folder", "awkward_dir"])
def test_large_and_small_extract_plans_produce_same_facts(
    spark, request, two_cores, tables, threshold
):
    inputs = InputFolderSource(spark, request.getfixturevalue(tables))
    expected = star.build_enriched_facts(*inputs.extracts).toArrow()
    with simulate_large_inputs(inputs), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        assert_tables_equal(
            star.build_enriched_facts(*inputs.extracts).toArrow(), expected
        )
