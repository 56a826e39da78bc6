from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, rand

from tallyhouse import schemas
from tallyhouse.model import features
from tallyhouse.operators import fraud_rules, sampling
from tallyhouse.operators.defects import CUSTOMER_DEFECTS, Overwrite, plant_defects
from tallyhouse.queries import exchange, fraud, modelling, quality
from tallyhouse.sources.inputs import read_input
from tests import bank
from tests.support import query_expected_rows, collect_sorted_rows, is_within_six_sigma


@pytest.mark.parametrize(
    ("size", "fraction", "drawn"),
    [
        (0, 0.5, 0),
        (10, 0, 0),
        (10, 1, 10),
        (25, 0.02, 0),
        (75, 0.02, 2),
        (150, 0.03, 4),
    ],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, size, fraction, drawn):
    df = spark.range(size)
    assert (
        df.filter(sampling.exact_sample_mask(df, ["id"], fraction, seed=1)).count()
        == drawn
    )


def test_multi_pass_sampling_matches_sort_and_limit(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_SORTED_TICKETS", 2)
    df = spark.range(100_000)
    expected_df = df.orderBy(sampling.ticket(["id"], 3)).limit(700)
    assert collect_sorted_rows(
        df.filter(sampling.exact_sample_mask(df, ["id"], 0.007, 3))
    ) == collect_sorted_rows(expected_df)


def test_sample_mask_rejects_non_unique_key(spark):
    df = spark.range(20_000).select(lit(1).alias("id"))
    with pytest.raises(ValueError, match="unique"):
        sampling.exact_sample_mask(df, ["id"], 0.5, seed=1)


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, awkward_dir):
    df = read_input(spark, awkward_dir, "raw_transactions")
    sample = repr(collect_sorted_rows(sampling.exact_sample(df, 0.04, seed=4)))
    shuffled_df = df.orderBy(rand(1)).repartition(5)
    assert (
        repr(collect_sorted_rows(sampling.exact_sample(shuffled_df, 0.04, seed=4)))
        == sample
    )
    assert repr(collect_sorted_rows(sampling.exact_sample(df, 0.04, seed=5))) != sample


def test_undersized_candidate_set_yields_same_sample(spark, monkeypatch):
    sample = collect_sorted_rows(sampling.exact_sample(spark.range(2_000), 0.1, seed=4))
    monkeypatch.setattr(sampling, "SHORTLIST_DEVIATIONS", -6)
    assert (
        collect_sorted_rows(sampling.exact_sample(spark.range(2_000), 0.1, seed=4))
        == sample
    )


def test_duplicate_rows_are_sampled_individually(spark):
    null_row = dict.fromkeys(schemas.TRANSACTION.names)
    data = [null_row] * 12_000 + [bank.transaction(f"T{n}") for n in range(12_000)]
    sample_df = sampling.exact_sample(
        bank.to_dataframe(spark, data, schemas.TRANSACTION), 0.1, seed=4
    )
    ids = [row.transaction_id for row in sample_df.collect()]
    assert len(ids) == 2_400
    assert is_within_six_sigma(ids.count(None), 1_200)


def test_seeded_sample_is_representative_subset_of_extract(spark, data_dir):
    population = collect_sorted_rows(read_input(spark, data_dir, "raw_transactions"))
    sample = collect_sorted_rows(quality.seeded_sample(spark, data_dir))
    assert len(sample) == round(0.04 * len(population))
    assert Counter(map(repr, sample)) <= Counter(map(repr, population))
    for column in ("transaction_date", "transaction_type", "branch_id"):
        column_index = schemas.TRANSACTION.names.index(column)
        sample_counts = Counter(row[column_index] for row in sample)
        for value, count in Counter(row[column_index] for row in population).items():
            assert is_within_six_sigma(sample_counts[value], 0.04 * count)


def test_injected_defects_have_exact_rates_and_are_independent(spark, data_dir):
    facts = {
        row["transaction_id"]: row
        for row in query_expected_rows(data_dir, "FROM facts")
    }
    corrupted_rows = exchange.inject_defects(spark, data_dir).collect()
    assert sorted(row.transaction_id for row in corrupted_rows) == sorted(facts)
    for row in corrupted_rows:
        fact = facts[row.transaction_id]
        assert row.amount in (None, fact["amount"])
        assert row.transaction_date in ("00/00/0000", fact["date_id"].isoformat())
        for column in ("customer_id", "transaction_type", "branch_id", "fraud_label"):
            assert row[column] == fact[column]
    defects_by_rate = {
        0.04: {row for row in corrupted_rows if row.amount is None},
        0.03: {row for row in corrupted_rows if row.transaction_date == "00/00/0000"},
        0.02: {row for row in corrupted_rows if row.copies == 2},
    }
    assert [len(rows) for rows in defects_by_rate.values()] == [
        round(rate * len(facts)) for rate in defects_by_rate
    ]
    for a, b in combinations(defects_by_rate, 2):
        assert is_within_six_sigma(
            len(defects_by_rate[a] & defects_by_rate[b]), a * b * len(facts)
        )


def test_injected_duplicates_are_exact_regardless_of_defect_order(spark):
    df = bank.to_dataframe(
        spark, (bank.customer(f"C{n}") for n in range(500)), schemas.CUSTOMER
    )
    corrupted_df = plant_defects(df, "customer_id", CUSTOMER_DEFECTS)
    assert collect_sorted_rows(
        plant_defects(df, "customer_id", CUSTOMER_DEFECTS[::-1])
    ) == collect_sorted_rows(corrupted_df)
    distinct_rows = corrupted_df.distinct().collect()
    assert (corrupted_df.count(), len(distinct_rows)) == (510, 500)
    assert sum(row.city == "" for row in distinct_rows) == 25
    assert sum(row.age == 999 for row in distinct_rows) == 15


def test_defect_injection_rejects_overwriting_key_column(spark):
    with pytest.raises(ValueError, match="identifies"):
        plant_defects(spark.range(5), "id", [Overwrite("id", 0, fraction=0.5, seed=1)])


def test_split_sizes_and_class_weights_match_worked_example(spark):
    df = spark.range(4_529).select(
        col("id").alias("transaction_id"),
        (col("id") < 535).cast("int").alias("fraud_label"),
    )
    assert collect_sorted_rows(features.label_balance(features.with_split(df))) == [
        ("all", 4_529, 535, 11.81, None, None),
        ("test", 906, 107, 11.81, None, None),
        ("train", 3_623, 428, 11.81, 3_623 / (2 * 3_195), 3_623 / (2 * 428)),
    ]
    split_rows = collect_sorted_rows(features.with_split(df))
    assert collect_sorted_rows(features.with_split(df.repartition(3))) == split_rows
    assert collect_sorted_rows(features.with_split(df, seed=43)) != split_rows


def test_split_covers_all_examples_and_is_balanced_across_months(spark, data_dir):
    examples = query_expected_rows(data_dir, "FROM examples")
    split_by_id = dict(
        collect_sorted_rows(
            modelling.stratified_split(spark, data_dir), "transaction_id", "split"
        )
    )
    assert sorted(split_by_id) == sorted(row["transaction_id"] for row in examples)
    monthly_counts = Counter(
        (f"{row['date_id']:%Y-%m}", split_by_id[row["transaction_id"]])
        for row in examples
    )
    for month, _ in monthly_counts:
        test_count = monthly_counts[month, "test"]
        assert is_within_six_sigma(
            test_count, (test_count + monthly_counts[month, "train"]) / 5
        )


def test_labels_are_rule_hits_plus_three_percent_noise(spark, data_dir):
    rule_hits = {
        r["transaction_id"]: r["any_rule"]
        for r in query_expected_rows(data_dir, "FROM wide_facts")
    }
    labelled_rows = collect_sorted_rows(fraud.fraud_labelling(spark, data_dir))
    assert [(key, hit) for key, hit, _ in labelled_rows] == sorted(rule_hits.items())
    assert all(label == 1 for _, hit, label in labelled_rows if hit)
    unflagged_labels = [label for _, hit, label in labelled_rows if not hit]
    assert is_within_six_sigma(sum(unflagged_labels), 0.03 * len(unflagged_labels))


@pytest.mark.parametrize(("noise", "label"), [(0.0, 0), (1.0, 1)])
def test_label_noise_at_boundary_rates(spark, noise, label):
    facts_df = bank.facts(spark, (bank.make_fact(f"T{n}") for n in range(300)))
    assert set(
        collect_sorted_rows(fraud_rules.label_by_rules(facts_df, noise), "new_label")
    ) == {(label,)}
