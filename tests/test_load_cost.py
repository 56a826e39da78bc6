"""Tests that a full load validates rows in tasks of bounded size and compresses the results."""

from tallyhouse.plans import governance
from tallyhouse.queries.folder import InputFolderSource
from tallyhouse.session import (
    GROUPED_BYTES_SETTING,
    estimate_size_bytes,
    get_parallelism,
)
from tests import bank
from tests.support import settings


def test_validation_task_count_scales_with_extract_size(spark, tmp_path):
    rows = [bank.transaction(f"T{n // 2}") for n in range(2_000)]
    input_dir = bank.write_inputs(
        tmp_path, raw_customers=[bank.customer()], raw_transactions=rows
    )
    customers, transactions = InputFolderSource(spark, input_dir).extracts
    bytes_per_task = estimate_size_bytes(transactions) // (2 * get_parallelism(spark))
    with settings(spark, {GROUPED_BYTES_SETTING: str(bytes_per_task)}):
        assessment = governance.assess_quality(customers, transactions).transactions
    files = assessment.outcomes.inputFiles()
    assert len(files) > get_parallelism(spark) and all(
        ".zstd." in file for file in files
    )
    assert (assessment.counts.accepted_rows, assessment.counts.duplicate_rows) == (
        1_000,
        1_000,
    )
