"""Check analyses with no exact SQL equivalent against brute-force results on the same rows."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from tallyhouse.model import evaluation
from tallyhouse.operators import amounts, fraud_patterns, profiling, reports
from tallyhouse.queries import fraud, quality, reporting, reporting_sql
from tests import bank
from tests.bank import make_fact
from tests.support import query_duckdb, query_expected_rows, collect_sorted_rows


def test_frequent_values_are_within_error_bounds(spark, data_dir):
    extract = query_duckdb(
        data_dir, "SELECT * EXCLUDE (amount, fraud_label) FROM raw_transactions"
    )
    columns = extract.to_pydict()
    exact = Counter(
        (column, value) for column in columns for value in columns[column] if value
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(quality.approx_frequent_values(spark, data_dir))
    }
    assert {key for key, count in exact.items() if count > 0.01 * len(extract)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * len(extract) >= abs(estimate - exact[key])


def test_frequent_values_are_retained_when_merging_many_full_sketches(spark):
    key_expr = """
        CASE WHEN id % 97 = 0 THEN 'common' WHEN id % 211 = 0 THEN 'rare'
             WHEN id % 2 = 0 THEN string(id) END"""
    df = spark.range(0, 200_000, 1, 20).selectExpr(
        f"{key_expr} AS key", "string(NULL) AS blank"
    )
    expected_row = ("key", "common", pytest.approx(2062, abs=500))
    assert collect_sorted_rows(profiling.find_frequent_values(df)) == [expected_row]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in query_expected_rows(data_dir, "FROM wide_facts ORDER BY amount"):
        groups[row["transaction_type"], row["account_type"]].append(row["amount"])
    actual = fraud.approx_amount_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == {
        (*g, p): 1 for g in groups for p in (50, 90, 99)
    }
    for *group, percentile, size, amount in actual:
        sorted_amounts = groups[tuple(group)]
        assert size == len(sorted_amounts) and amount in sorted_amounts
        assert (
            bisect_left(sorted_amounts, amount) <= (percentile / 100 + 0.001) * size + 1
        )
        assert (
            bisect_right(sorted_amounts, amount)
            >= (percentile / 100 - 0.001) * size - 1
        )


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    exact = query_duckdb(data_dir, reporting_sql.EXACT_ACTIVE_CUSTOMERS).to_pylist()
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            reporting.approx_active_customers(spark, data_dir)
        )
    }
    assert len(estimates) == len(exact)
    for *group, exact_count in (row.values() for row in exact):
        assert abs(estimates[tuple(group)] - exact_count) <= max(0.05 * exact_count, 2)


def clip(log_amounts: list[float]) -> tuple:
    log_amounts, passes, low_outliers, high_outliers = sorted(log_amounts), 0, 0, 0
    while True:
        mean, three_sigma = statistics.fmean(log_amounts), 3 * statistics.pstdev(
            log_amounts
        )
        inliers = [
            value for value in log_amounts if abs(value - mean) <= three_sigma + 1e-12
        ]
        if len(inliers) == len(log_amounts):
            return (
                passes,
                len(inliers),
                low_outliers,
                high_outliers,
                pytest.approx(math.exp(mean + three_sigma), rel=1e-9),
            )
        low_outliers += log_amounts.index(inliers[0])
        high_outliers += len(log_amounts) - len(inliers) - log_amounts.index(inliers[0])
        passes, log_amounts = passes + 1, inliers


def test_outlier_limits_match_iterative_sigma_clipping(spark, data_dir):
    log_amounts = defaultdict(list)
    for row in query_expected_rows(data_dir, "FROM facts"):
        log_amounts[row["transaction_type"]].append(math.log(row["amount"]))
    actual = {
        row[0]: row[1:]
        for row in fraud.amount_outlier_limits(spark, data_dir).collect()
    }
    assert actual == {
        txn_type: clip(values) for txn_type, values in log_amounts.items()
    }


def test_sigma_clipping_edge_cases(spark, no_broadcast):
    cases = {
        None: [0.1] * 3_000,
        "exactly three deviations": [3.0] * 9 + [70.0],
        "leaves only equals": [3.0] * 10 + [1e9],
        **{
            f"leaves a narrow rest {n}": [1e9, 1e9 + 0.01] * n + [0.01]
            for n in (10, 11, 12)
        },
        "one": [5.0],
        "peeled one by one": [1.0] * 200 + [math.exp(700 / 6**n) for n in range(8)],
    }
    rows = (
        make_fact(transaction_type=txn_type, amount=a)
        for txn_type, values in cases.items()
        for a in values
    )
    actual = {
        row[0]: row[1:]
        for row in amounts.outlier_limits(bank.facts(spark, rows)).collect()
    }
    assert actual == {
        txn_type: clip([math.log(a) for a in values])
        for txn_type, values in cases.items()
    }
    assert (actual["exactly three deviations"][0], actual["peeled one by one"][0]) == (
        0,
        8,
    )


def get_matched_conditions(row: dict) -> set[str]:
    known_types = (
        "Deposit",
        "Withdrawal",
        "Transfer",
        "Bill Payment",
        "Savings",
        "Current",
        "Loan",
    )
    matched_types = {row["transaction_type"], row["account_type"]}.intersection(
        known_types
    )
    flags = {
        "new_account": row["account_age_days"] < 60,
        "poor_credit": row["credit_score"] < 500,
        "weekend": row["date_id"].isoweekday() > 5,
        **{
            f"over_{limit}": row["amount"] > limit
            for limit in (100_000, 150_000, 200_000)
        },
    }
    return {name.lower().replace(" ", "_") for name in matched_types} | set(
        filter(flags.get, flags)
    )


def test_mined_rules_match_brute_force_sequential_covering(spark, data_dir):
    examples = query_expected_rows(data_dir, "FROM examples")
    rows = [(get_matched_conditions(row), row["fraud_label"]) for row in examples]
    expected = []
    while len(expected) < 10:
        gains = Counter()
        for conditions, label in rows:
            for length in (1, 2, 3):
                for rule in combinations(sorted(conditions), length):
                    gains[rule] += 1 if label else -1
        if not +gains:
            break
        best_rule = min(
            gains, key=lambda rule: (-gains[rule], len(rule), "&".join(rule))
        )
        labels = [
            label for conditions, label in rows if conditions.issuperset(best_rule)
        ]
        expected.append(
            (len(expected) + 1, "&".join(best_rule), len(labels), sum(labels))
        )
        rows = [
            (conditions, label)
            for conditions, label in rows
            if not conditions.issuperset(best_rule)
        ]
    assert collect_sorted_rows(fraud.fraud_rule_mining(spark, data_dir)) == expected


def test_burst_allows_gap_of_seven_days_but_not_eight(spark):
    transactions = [
        ("2024-01-01", 180_000.0, "B1"),
        ("2024-01-01", 200_000.0, None),
        ("2024-01-04", 200_000.01, "B3"),
        ("2024-01-08", 190_000.0, "B2"),
        ("2024-01-12", 179_999.99, "B1"),
        ("2024-01-16", 190_000.0, "B1"),
        ("2024-01-17", 190_000.0, "B1"),
    ]
    facts_df = bank.facts(
        spark, (make_fact(day=d, amount=a, branch_id=b) for d, a, b in transactions)
    )
    expected_burst = ("C1", date(2024, 1, 1), date(2024, 1, 8), 3, 2, 570_000)
    assert collect_sorted_rows(fraud_patterns.find_near_threshold_bursts(facts_df)) == [
        expected_burst
    ]


def test_top_branches_breaks_ties_by_id_with_nulls_first(spark):
    volumes = [("B", 5.004), ("Z", 9.0), ("A", 5.0), (None, 4.996)]
    facts_df = bank.facts(
        spark, (make_fact(branch_id=b, amount=amount) for b, amount in volumes)
    )
    assert [row.branch_id for row in reports.top_branches(facts_df, 3).collect()] == [
        "Z",
        None,
        "A",
    ]


@pytest.mark.parametrize(
    ("cells", "metrics"),
    [
        (
            {(0, 0): 799, (1, 0): 34, (1, 1): 73, (1, -1): 5, (None, 1): 5},
            (96.25, 100, 68.22, 81.11),
        ),
        ({(0, 0): 3, (1, 0): 1}, (75, 0, 0, 0)),
    ],
)
def test_metrics_for_known_confusion_matrices(spark, cells, metrics):
    rows = (
        make_fact(fraud_label=label, fraud_predicted=p)
        for label, p in Counter(cells).elements()
    )
    assert collect_sorted_rows(evaluation.overall_metrics(bank.facts(spark, rows))) == [
        metrics
    ]


def test_chosen_threshold_requires_recall_strictly_above_target(spark):
    facts_df = bank.facts(
        spark, (make_fact(fraud_label=1, risk_score=n / 10) for n in range(10))
    )
    curve_df = evaluation.precision_recall_curve(facts_df, "risk_score")
    assert collect_sorted_rows(
        curve_df.filter("chosen"), "threshold", "recall_pct"
    ) == [(0.1, 90)]


def test_roc_auc_matches_pairwise_comparison(spark):
    positive_scores = [0.9, 0.5, 0.5, 0.2]
    negative_scores = [0.5, 0.2, 0.2, 0.1, 0.95]
    rows = [make_fact(fraud_label=1, risk_score=score) for score in positive_scores]
    rows += [make_fact(fraud_label=0, risk_score=score) for score in negative_scores]
    facts_df = bank.facts(spark, rows)
    concordance = [
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    ]
    assert collect_sorted_rows(evaluation.roc_auc(facts_df, "risk_score")) == [
        (statistics.fmean(concordance),)
    ]
    assert collect_sorted_rows(
        evaluation.roc_auc(facts_df.filter("fraud_label = 0"), "risk_score")
    ) == [(None,)]
