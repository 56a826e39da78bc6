"""Test that skew-aware operators return correct results and spread work across partitions."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tallyhouse.operators import constraints
from tallyhouse.operators.cleaning import transaction_rules
from tallyhouse.operators.joins import filter_new_keys, lookup_join
from tallyhouse.operators.keys import earliest_per_key, latest_per_key, repeat_rows
from tallyhouse.operators.ordered import compute_exact_medians, add_running_totals
from tallyhouse.schemas import DOUBLE, LONG, TEXT, schema
from tallyhouse.session import create_local_dataframe
from tests.bank import customer, extracts, transaction
from tests.support import final_plan, collect_sorted_rows, settings


def largest_partition_share(df: DataFrame) -> float:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return skewed data (1/3 one hot key, 1/3 null keys) and a lookup table missing some keys."""
    bucket = col("id") % 3
    df = spark.range(0, 24_000, 1, 24).select(
        when(bucket == 0, 7).when(bucket == 1, col("id") % 500).alias("key")
    )
    return df, spark.range(400).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_plain_join(skewed, no_broadcast, how):
    df, lookup_df = skewed
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_handles_null_as_only_hot_key(skewed, no_broadcast):
    df = skewed[0].filter("key IS DISTINCT FROM 7")
    lookup_df = skewed[1]
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", "left")
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))


def test_lookup_join_avoids_partition_skew_from_hot_and_null_keys(skewed, no_broadcast):
    df, lookup_df = skewed
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(df, lookup_df, "key", "left")) < 1 / 4


def test_lookup_join_respects_broadcast_threshold(spark, skewed):
    lookup_df = skewed[1]
    uniform_df = lookup_df.select("key")
    assert "BroadcastHashJoin" in final_plan(lookup_join(uniform_df, lookup_df, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in final_plan(lookup_join(uniform_df, lookup_df, "key"))


def test_filter_new_keys_matches_with_and_without_broadcast(spark):
    incoming_df = spark.range(95, 103)
    existing_df = spark.range(100)
    assert collect_sorted_rows(filter_new_keys(incoming_df, existing_df, "id")) == [
        (100,),
        (101,),
        (102,),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(filter_new_keys(incoming_df, existing_df, "id")) == [
            (100,),
            (101,),
            (102,),
        ]


def test_constraints_handle_hot_transaction_ids_without_partition_skew(spark):
    rows = [transaction("copied")] * 3_000 + [transaction("copied", amount=-1.0)]
    for key in ("shared", None, ""):
        rows += [transaction(key, amount=n + 1.0) for n in range(3_000)]
    rows += [transaction(f"T{n}") for n in range(3_000)] + [
        transaction("T0", amount=1.0)
    ]
    outcomes_df = constraints.evaluate_transaction_constraints(
        *extracts(spark, [customer()], rows)
    )
    rule_counts_df = (
        transaction_rules().charges(outcomes_df).groupBy("rule_id").sum("rows")
    )
    assert collect_sorted_rows(rule_counts_df) == [
        (None, 3_000),
        ("KEY", 6_002),
        ("T1", 5_999),
        ("T3", 1),
    ]
    assert largest_partition_share(outcomes_df) < 1 / 8


def test_latest_and_earliest_per_key_preserve_nulls(spark):
    versions = [("a", 1, "old"), ("a", 2, None), ("b", 5, None), ("b", 6, "new")]
    df = create_local_dataframe(
        spark, versions, schema(key=TEXT, time=LONG, value=TEXT)
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["time"])) == [
        versions[1],
        versions[3],
    ]
    assert collect_sorted_rows(earliest_per_key(df, ["key"], ["time"])) == [
        versions[0],
        versions[2],
    ]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = {
        None: 5_001,
        "none": 0,
        "one": 1,
        "one block": 100,
        "one block and one": 101,
    }
    df = create_local_dataframe(spark, counts.items(), schema(name=TEXT, times=LONG))
    repeated_df = repeat_rows(df, col("times"), block=100)
    expected = [(name, i + 1) for name, count in counts.items() for i in range(count)]
    assert collect_sorted_rows(repeated_df, "name", "copy_no") == expected
    assert largest_partition_share(repeated_df) < 1 / 3


@pytest.mark.parametrize(
    "slice_bytes", [1_000, 10**9], ids=["many slices", "one slice"]
)
@pytest.mark.parametrize("groups", [["group"], []], ids=["grouped", "global"])
def test_running_totals_match_python_reference(spark, slice_bytes, groups):
    rng = random.Random(1)
    group_keys = [None, None, "a", "hot", "hot", "hot", "z"]
    data = [
        (rng.choice(group_keys), position, rng.randrange(-5, 9))
        for position in range(2_000)
    ]
    df = create_local_dataframe(spark, data, schema(group=TEXT, place=LONG, value=LONG))
    totals_df = add_running_totals(
        df, groups, desc("place"), {"total": col("value")}, slice_bytes
    )
    running_totals, expected = Counter(), {}
    for group, position, value in reversed(data):
        running_totals[group if groups else "all"] += value
        expected[position] = running_totals[group if groups else "all"]
    assert collect_sorted_rows(totals_df, "place", "total") == sorted(expected.items())


@pytest.mark.parametrize(
    "max_values", [0, 50, 10**6], ids=["all large", "mixed", "all small"]
)
def test_medians_are_exact_regardless_of_group_size(spark, max_values):
    rng = random.Random(2)
    values_by_key = defaultdict(list)
    for size in (1, 2, 3, 4, 50, 51, 600, 601):
        values_by_key[f"{size} distinct"] = [rng.random() for _ in range(size)]
        values_by_key[f"{size} tied"] = [float(rng.randrange(3)) for _ in range(size)]
    values_by_key["tie ends at the middle"] = [1.0] * 40 + [3.0] * 40
    data = [(key, value) for key, group in values_by_key.items() for value in group]
    df = create_local_dataframe(spark, data, schema(key=TEXT, value=DOUBLE))
    expected = sorted(
        (key, statistics.median(group)) for key, group in values_by_key.items()
    )
    assert (
        collect_sorted_rows(compute_exact_medians(df, "key", "value", max_values))
        == expected
    )
