"""Tests that fact loads and merges avoid shuffling rows unnecessarily."""

from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.operators import deliveries, star
from tallyhouse.queries.folder import InputFolderSource
from tallyhouse.session import (
    GROUPED_BYTES_SETTING,
    estimate_size_bytes,
    get_parallelism,
)
from tests import bank
from tests.plans import count_shuffled_rows
from tests.support import collect_sorted_rows, settings


def test_merge_shuffles_only_candidate_rows(spark, no_broadcast):
    target_df = spark.range(10_000).withColumn("amount", col("id") % 2)
    changes_df = spark.range(9_800, 10_100).withColumn("amount", lit(1).cast("long"))
    merged_df = deliveries.merge(target_df, changes_df, "id")
    action_counts = dict(collect_sorted_rows(merged_df.groupBy("action").count()))
    assert action_counts == {"inserted": 100, "updated": 100, "unchanged": 9_900}
    assert count_shuffled_rows(merged_df, "id", "id") < 3_000


def test_build_facts_matches_enriched_facts_without_shuffling_by_customer(
    spark, tmp_path, no_broadcast
):
    customers = [bank.customer(f"C{n}") for n in range(1, 990)] + [
        bank.customer("C0", name=None)
    ]
    rows = [
        bank.transaction(f"T{n}", customer_id=f"C{n % 1_000}") for n in range(3_000)
    ]
    rows += [
        bank.transaction(key, customer_id="C1") for key in ("copied", None, "")
    ] * 3_000
    rows += [
        bank.transaction("shared", customer_id="C1", amount=n + 1.0)
        for n in range(3_000)
    ]
    input_dir = bank.write_inputs(
        tmp_path, raw_customers=customers, raw_transactions=rows
    )
    extracts = InputFolderSource(spark, input_dir).extracts
    bytes_per_task = estimate_size_bytes(extracts[1]) // (2 * get_parallelism(spark))
    with settings(spark, {GROUPED_BYTES_SETTING: str(bytes_per_task)}):
        facts = star.build_facts(*extracts)
    assert collect_sorted_rows(facts) == collect_sorted_rows(
        star.build_enriched_facts(*extracts), *schemas.FACT.names
    )
    assert count_shuffled_rows(facts, "customer_id", "amount") < 500
