"""Tests for the random forest's holdout performance and the invariants of any fitted model."""

import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.model import evaluation
from tallyhouse.model.features import FEATURES, in_split
from tallyhouse.queries.catalog import QUERIES
from tests import bank
from tests.bank import make_fact
from tests.support import query_expected_rows

FITTED_QUERIES = (
    "forest_depth_tuning",
    "daily_refresh",
    "model_comparison",
    "fraud_detection_run",
    "model_report",
    "score_new_transactions",
    "stream_model_scoring",
    "explain_flags",
    "forest_evaluation",
    "feature_importance",
    "out_of_time_backtest",
)


def answers(spark, data_dir: str):
    def run_query(name: str) -> list:
        return QUERIES[name](spark, data_dir).collect()

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in FITTED_QUERIES}
    return lambda name: futures[name].result()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    return bank.write_inputs(
        tmp_path_factory.mktemp("learnable"), **bank.generate_training_tables()
    )


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    """Return a result lookup for the model-fitting queries, which run concurrently to save time."""
    return answers(spark, data_dir)


@pytest.fixture(scope="module")
def examples(data_dir) -> dict[str, dict]:
    return {
        row["transaction_id"]: row
        for row in query_expected_rows(data_dir, "FROM examples")
    }


def compute_f1(pairs) -> float:
    """Return the F1 score of (label, prediction) pairs as a percentage."""
    confusion = Counter((label, int(prediction)) for label, prediction in pairs)
    return (
        200
        * confusion[1, 1]
        / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    )


def compute_rule_f1(rows) -> float:
    return compute_f1((row["fraud_label"], row["any_rule"]) for row in rows)


def test_forest_holdout_f1_is_close_to_rule_baseline(fitted, examples):
    (report,) = fitted("forest_evaluation")
    assert report.train_rows + report.test_rows == len(examples)
    assert report.tn + report.fp + report.fn + report.tp == report.test_rows
    assert report.test_rows == math.ceil(len(examples) / 5)
    assert report.rule_f1_pct == pytest.approx(
        compute_rule_f1(examples.values()), abs=0.005
    )
    assert report.f1_pct >= 0.9 * report.rule_f1_pct


def test_transaction_and_account_type_have_highest_feature_importance(fitted):
    ranking = fitted("feature_importance")
    assert [row.position for row in ranking] == list(range(1, 9))
    assert {row.feature for row in ranking[:2]} == {"tx_type_enc", "acct_type_enc"}
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_fraud_detection_scores_all_examples_and_no_other_rows(
    fitted, examples, data_dir
):
    stored_facts = fitted("fraud_detection_run")
    expected_facts = query_expected_rows(
        data_dir, "SELECT * EXCLUDE (fraud_predicted) FROM facts"
    )
    assert Counter(row[:7] for row in stored_facts) == Counter(
        tuple(row.values()) for row in expected_facts
    )
    for row in stored_facts:
        is_example = row.transaction_id in examples
        assert (
            (row.fraud_predicted in (0, 1))
            == (row.split in ("train", "test"))
            == is_example
        )


def test_forest_training_is_deterministic(fitted):
    stored_facts = fitted("fraud_detection_run")
    (report,), (summary,) = fitted("forest_evaluation"), fitted("daily_refresh")
    confusion = Counter(
        (r.fraud_label, r.fraud_predicted) for r in stored_facts if r.split == "test"
    )
    assert (confusion[1, 1], confusion[0, 1]) == (report.tp, report.fp)
    assert summary.predicted_fraud == sum(
        row.fraud_predicted == 1 for row in stored_facts
    )
    assert summary.actual_fraud == sum(
        row.fraud_label for row in stored_facts if row.split
    )
    assert summary.total_transactions == report.train_rows + report.test_rows


def test_model_report_matches_scoring_model(fitted, examples, data_dir):
    (report,), (holdout,) = fitted("model_report"), fitted("forest_evaluation")
    (last_run,) = query_expected_rows(
        data_dir, "SELECT max(run_id) AS run_id FROM governance_audit"
    )
    fraud_count = sum(row["fraud_label"] for row in examples.values())
    assert report.run_id == last_run["run_id"] + 1
    assert report.row_count == report.predictions_written == len(examples)
    assert report.train_frauds + report.test_frauds == fraud_count
    assert report.fraud_rate_pct == pytest.approx(
        100 * fraud_count / len(examples), abs=0.005
    )
    assert all(
        report[name] == holdout[name]
        for name in (*evaluation.CONFUSION_MATRIX_CELLS, *evaluation.METRICS)
    )
    assert report.features == [row.feature for row in fitted("feature_importance")]


@pytest.mark.parametrize(
    ("name", "key", "source"),
    [
        (
            "score_new_transactions",
            "transaction_id",
            "FROM current_deliveries ANTI JOIN facts USING (transaction_id)",
        ),
        ("stream_model_scoring", "delivery_id", "FROM valid_deliveries"),
    ],
)
def test_saved_forest_generalizes_to_transaction_feed(
    fitted, examples, data_dir, name, key, source
):
    feed_by_key = {row[key]: row for row in query_expected_rows(data_dir, source)}
    assert sorted(row[key] for row in fitted(name)) == sorted(feed_by_key)
    categories = {
        c: {row[c] for row in examples.values()}
        for c in ("transaction_type", "account_type")
    }
    for row in fitted(name):
        record = feed_by_key[row[key]]
        has_known_categories = all(
            record[column] in categories[column] for column in categories
        )
        assert row.scorable == (
            has_known_categories and record["account_age_days"] is not None
        )
        assert row.fraud_predicted == (
            row.fraud_probability > 0.5 if row.scorable else -1
        )
    scored = [
        (feed_by_key[row[key]], row.fraud_predicted)
        for row in fitted(name)
        if row.scorable
    ]
    forest_f1 = compute_f1(
        (record["fraud_label"], prediction) for record, prediction in scored
    )
    assert forest_f1 >= 0.8 * compute_rule_f1(record for record, _ in scored)


def test_every_model_outperforms_baseline(fitted):
    models = {row.model: row for row in fitted("model_comparison")}
    baseline = models.pop("never_fraud")
    assert (baseline.tp, baseline.fp, baseline.f1_pct, baseline.roc_auc) == (
        0,
        0,
        0,
        0.5,
    )
    assert len(models) == 3
    assert all(
        row.roc_auc > 0.7 and row[1:3] == baseline[1:3] for row in models.values()
    )
    assert models["random_forest"].f1_pct == fitted("forest_evaluation")[0].f1_pct


def test_cross_validation_predicts_each_training_row_once(fitted):
    cv_results, (report,) = fitted("forest_depth_tuning"), fitted("forest_evaluation")
    assert sorted(row[:2] for row in cv_results) == [
        (depth, report.train_rows) for depth in (4, 6, 8)
    ]
    best = min(cv_results, key=lambda row: (-row.f1_pct, row.max_depth))
    assert [row for row in cv_results if row.chosen] == [best]
    assert best.f1_pct >= 0.8 * report.rule_f1_pct


def test_backtest_covers_months_after_training_cutoff(fitted, examples):
    backtest_rows = [
        row for row in examples.values() if row["date_id"] >= date(2024, 4, 1)
    ]
    months = fitted("out_of_time_backtest")
    assert dict(row[:2] for row in months) == Counter(
        f"{row['date_id']:%Y-%m}" for row in backtest_rows
    )

    def compute_pooled_f1(tp_col: str, fp_col: str) -> float:
        return (
            200
            * sum(m[tp_col] for m in months)
            / sum(m[tp_col] + m[fp_col] + m.fraud_count for m in months)
        )

    assert compute_pooled_f1("rule_tp", "rule_fp") == pytest.approx(
        compute_rule_f1(backtest_rows)
    )
    assert compute_pooled_f1("tp", "fp") >= 0.8 * compute_rule_f1(backtest_rows)


def test_base_rate_and_feature_contributions_sum_to_fraud_probability(fitted, examples):
    explanations = defaultdict(list)
    for row in sorted(fitted("explain_flags"), key=lambda row: row.position):
        explanations[row.transaction_id].append(row)
    flagged_ids = {
        r.transaction_id
        for r in fitted("fraud_detection_run")
        if r.fraud_predicted == 1
    }
    assert set(explanations) == flagged_ids
    top_feature_matches = Counter()
    for transaction_id, rows in explanations.items():
        contributions = [row.contribution for row in rows]
        assert sorted(row.feature for row in rows) == sorted(FEATURES)
        assert contributions == sorted(contributions, reverse=True)
        assert rows[0].base_rate + sum(contributions) == pytest.approx(
            rows[0].fraud_probability
        )
        if examples[transaction_id]["loan_withdrawal"]:
            top_feature_matches[
                {row.value for row in rows[:2]} == {"Withdrawal", "Loan"}
            ] += 1
    assert top_feature_matches[True] > 0.9 * top_feature_matches.total()


def test_empty_extracts_produce_empty_or_zero_results(spark, empty_dir):
    get_result = answers(spark, empty_dir)
    row_counts = {
        name: len(get_result(name)) for name in FITTED_QUERIES if get_result(name)
    }
    assert row_counts == {
        "forest_depth_tuning": 3,
        "daily_refresh": 1,
        "model_comparison": 4,
        "model_report": 1,
        "forest_evaluation": 1,
        "feature_importance": 8,
    }
    assert get_result("daily_refresh") == [(0, 0, None, 0, None, None, None)]
    assert set(get_result("forest_evaluation")[0]) == {0}
