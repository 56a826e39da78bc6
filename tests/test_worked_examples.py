"""Test each query's edge cases on small inputs with hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from tallyhouse import schemas
from tallyhouse.queries.catalog import QUERIES
from tests import bank
from tests.bank import (
    INF,
    BASE_TIMESTAMP,
    NAN,
    customer,
    make_delivery,
    score,
    transaction,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner that builds one transaction per override dict, with IDs from T0."""

    def run_query(
        name: str, *overrides: dict, customers=(customer(),), **feeds
    ) -> list[tuple]:
        rows = [transaction(f"T{n}") | override for n, override in enumerate(overrides)]
        bank.write_inputs(
            tmp_path, raw_customers=customers, raw_transactions=rows, **feeds
        )
        return collect_sorted_rows(QUERIES[name](spark, str(tmp_path)))

    return run_query


def on(day: str, **values) -> dict:
    return {"transaction_date": day, **values}


def test_column_profile(ask):
    values = [(2.0, "😀😀😀"), (2.0, "b"), (-1.0, "B"), (NAN, ""), (None, " ")]
    rows = ask(
        "column_profile",
        *({"amount": a, "branch_id": b} for a, b in values),
        customers=[],
    )
    assert len(rows) == 15
    assert ("raw_transactions", "amount", 2, 2, 2, -1, 2, None) in rows
    assert ("raw_transactions", "branch_id", 1, 4, 1, None, None, 3) in rows
    assert ("raw_customers", "age", 0, 0, 0, None, None, None) in rows


def test_date_shape_profile(ask):
    raw_dates = [
        "2024-02-29",
        "2024-02-29",
        "2024-01-31",
        "2023-02-29",
        "5 Mär",
        "",
        None,
    ]
    assert ask("date_shape_profile", *map(on, raw_dates)) == [
        (None, False, 2, 0, None),
        ("9 AäA", False, 1, 1, "5 Mär"),
        ("9999-99-99", False, 1, 1, "2023-02-29"),
        ("9999-99-99", True, 3, 2, "2024-01-31"),
    ]


def test_double_charges(ask):
    rows = [transaction("a", amount=10.5)] * 3 + [
        transaction("b", transaction_date="bad")
    ] * 2
    rows += [transaction("a", amount=7.0), *[transaction("c", amount=0.0)] * 2]
    rows += [transaction("d", customer_id=None), transaction("d", customer_id="")]
    assert ask("double_charges", *rows) == [(None, 1, 1, 2, 100), ("C1", 2, 3, 3, 121)]


def test_orphan_causes(ask):
    customers = [customer(), customer("young", age=17)]
    customers += [customer("both", age=101), customer("both", credit_score=299)]
    customer_ids = [None, "", "c1", "young", "both", "both", "C1"]
    rows = ({"customer_id": customer_id} for customer_id in customer_ids)
    assert ask("orphan_causes", *rows, customers=customers) == [
        (None, "missing_id", 2, 200),
        ("both", "bad_credit_score", 2, 200),
        ("c1", "unknown_customer", 1, 100),
        ("young", "bad_age", 1, 100),
    ]


def test_remediation_yield(ask):
    unrecoverable_rows = (
        on("30/02/2024"),
        on("20240105", amount=0.0),
        on("20240105", customer_id="C9"),
    )
    rows = (
        on("29/02/2024"),
        on("20240105", customer_id=" c1"),
        {"customer_id": "c1"},
        {},
    )
    assert ask("remediation_yield", *rows, *unrecoverable_rows) == [
        ("add_hyphens", "trim_and_upper", 1, 100),
        ("day_first", "none", 1, 100),
        ("none", "trim_and_upper", 1, 100),
    ]


def test_quality_by_branch(ask):
    invalid_row = transaction(
        "x", amount=None, transaction_date="bad", customer_id="C9"
    )
    missing_branch_rows = (
        {"branch_id": None},
        {"branch_id": ""},
        {"branch_id": "", "amount": 0.0},
    )
    rows = (
        invalid_row,
        invalid_row,
        on("bad", customer_id="C9"),
        {"customer_id": "C9"},
        {},
        *missing_branch_rows,
    )
    assert ask("quality_by_branch", *rows) == [
        (None, 3, 0, 0, 1, 0, 0, 2, 66.67),
        ("B1", 5, 1, 1, 0, 1, 1, 1, 20),
    ]


def test_amount_reconciliation(ask):
    key_conflicts = transaction("x"), transaction("x", amount=1.0)
    rows = (
        {},
        transaction("T0"),
        {"amount": -0.005},
        {"amount": INF},
        on("bad"),
        *key_conflicts,
    )
    assert ask("amount_reconciliation", *rows) == [
        (None, "T4", 1, 100),
        ("2024-01", "KEY", 2, 101),
        ("2024-01", "LOADED", 1, 100),
        ("2024-01", "T1", 1, 100),
        ("2024-01", "T2", 1, 0),
        ("2024-01", "T3", 1, -0.01),
    ]


def test_quarterly_deposits(ask):
    q1_rows = on("2024-01-01", amount=99_900.0), on("2024-03-31", branch_id=None)
    q2_rows = on("2024-04-01", amount=1e7), on("2024-04-01", transaction_type="deposit")
    assert ask("quarterly_deposits", *q1_rows, *q2_rows) == [
        ("all", 2024, 1, None, 2, 100_000, "₹1.00L"),
        ("all", 2024, 2, None, 1, 1e7, "₹1.00Cr"),
        ("branch", 2024, 1, None, 1, 100, "₹100"),
        ("branch", 2024, 1, "B1", 1, 99_900, "₹99,900"),
        ("branch", 2024, 2, "B1", 1, 1e7, "₹1.00Cr"),
    ]


def test_monthly_growth_with_missing_month(ask):
    volumes = {
        "2023-01": 100.0,
        "2023-03": 0.001,
        "2023-04": 7.0,
        "2023-12": 50.0,
        "2024-01": 25.0,
    }
    assert ask(
        "monthly_growth", *(on(f"{m}-15", amount=v) for m, v in volumes.items())
    ) == [
        ("B1", "2023-01", 100, None, None),
        ("B1", "2023-03", 0, None, None),
        ("B1", "2023-04", 7, None, None),
        ("B1", "2023-12", 50, None, None),
        ("B1", "2024-01", 25, 0.5, 0.25),
    ]


def test_branch_peak_load(ask):
    rows = (on(f"2024-01-{day}", branch_id="B2") for day in (1, 1, 7, 8, 8))
    assert ask("branch_peak_load", *rows, {"branch_id": None}, {}) == [
        (None, 1, 1, date(2024, 1, 5), 1, 1, 0),
        ("B1", 1, 1, date(2024, 1, 5), 1, 1, 0),
        ("B2", 5, 3, date(2024, 1, 1), 2, 3, 5),
    ]


def test_credit_risk_by_branch(ask):
    customers = [
        customer("C1", credit_score=499),
        customer("C2", credit_score=500),
        customer("C3", branch_id=None),
    ]
    rows = {"branch_id": "B9"}, {"customer_id": "C2", "amount": 7.0}
    assert ask("credit_risk_by_branch", *rows, customers=customers) == [
        ("all", None, 3, 1, 33.33, 107, 100),
        ("branch", None, 1, 0, 0, 0, 0),
        ("branch", "B1", 2, 1, 50, 107, 100),
    ]


def test_fraud_by_calendar(ask):
    weekend_rows = (
        on("2024-01-06", fraud_label=1),
        on("2023-01-08"),
        on("2024-01-06", fraud_label=None),
    )
    assert ask(
        "fraud_by_calendar", on("2024-01-05"), on("2024-02-02"), *weekend_rows
    ) == [
        ("day_kind", "weekday", 2, 0, 0, 0),
        ("day_kind", "weekend", 2, 1, 50, 2),
        ("day_of_week", "Friday", 2, 0, 0, 0),
        ("day_of_week", "Saturday", 1, 1, 100, 4),
        ("day_of_week", "Sunday", 1, 0, 0, 0),
        ("month_name", "Feb", 1, 0, 0, 0),
        ("month_name", "Jan", 3, 1, 33.33, pytest.approx(4 / 3)),
    ]


def test_fraud_by_segment(ask):
    customers = [
        customer("C1", account_age_days=59, credit_score=649),
        customer("C2", account_age_days=60, credit_score=650),
    ]
    overrides = {"amount": 100_000.01, "fraud_label": 1}, {
        "customer_id": "C2",
        "amount": 1e5,
    }
    rows = ask("fraud_by_segment", *overrides, customers=customers)
    assert len(rows) == 15
    assert ("new", "Fair", "high", 1, 1, 100, 100_000.01) in rows
    assert ("established", "Good", "normal", 1, 0, 0, 0) in rows
    assert ("all", "all", "all", 2, 1, 50, 100_000.01) in rows


def test_fraud_rule_flags_at_thresholds(ask):
    customers = [
        customer("59", account_age_days=59),
        customer("60", account_age_days=60, account_type="Loan"),
    ]
    cases = [
        ("59", 150_000.0),
        ("59", 150_000.01),
        ("60", 200_000.0),
        ("?", 200_000.01),
    ]
    overrides = [
        {"customer_id": customer_id, "amount": amount} for customer_id, amount in cases
    ]
    overrides += [
        {"customer_id": "60", "amount": NAN, "transaction_type": "Withdrawal"}
    ]
    assert [
        row[3:] for row in ask("fraud_rule_flags", *overrides, customers=customers)
    ] == [
        (59, "Savings", False, False, False, 0),
        (59, "Savings", True, False, False, 1),
        (60, "Loan", False, False, False, 0),
        (365, None, False, True, False, 1),
        (60, "Loan", False, False, True, 1),
    ]


def test_rules_versus_scores(ask):
    overrides = (
        {"amount": 3e5, "fraud_label": 1},
        {"fraud_label": 1},
        {},
        {"fraud_label": 1},
    )
    scores = [score("T0", 0, 0.5), score("T1", 0, 0.5001), score("T2", 0, 1.0)]
    assert ask("rules_versus_scores", *overrides, score_feed=scores) == [
        ("any_rule", 1, 1, 100, 50, 100),
        ("loan_withdrawal", 0, 0, 0, 0, 300_100),
        ("new_account_large", 0, 0, 0, 0, 300_100),
        ("rule_or_score", 3, 2, 66.67, 100, 0),
        ("score", 2, 1, 50, 50, 300_000),
        ("very_large", 1, 1, 100, 50, 100),
    ]


def test_review_queue_with_tie_at_rank_twenty(ask):
    scores = [score(f"T{n}", 0, 0.75) for n in range(21)]
    rows = ask("review_queue", {"amount": 4e5}, *[{}] * 20, score_feed=scores)
    assert len(rows) == 20
    assert rows[0] == ("B1", 1, "T0", "C1", 4e5, 0.75, 3e5, "very_large")
    assert rows[-1] == ("B1", 20, "T8", "C1", 100, 0.75, 75, "score_only")


def test_feature_table(ask):
    excluded_rows = {"transaction_type": "A", "fraud_label": None}, {
        "transaction_type": ""
    }
    monday_row = on("2024-12-02", transaction_type="deposit", amount=100_000.01)
    friday_row = on("2024-01-05", transaction_type="Transfer", amount=1e5)
    assert ask("feature_table", friday_row, monday_row, *excluded_rows) == [
        ("T0", 1e5, 400, 700, 0, 0, 0, 1, 0, 0),
        ("T1", 100_000.01, 400, 700, 1, 0, 1, 12, 1, 0),
    ]


def test_feature_drift_with_value_on_bin_edge(ask):
    feed = [
        make_delivery(1, 0, transaction("new", amount=1000.0)),
        make_delivery(2, 0, transaction("T0")),
    ]
    rows = ask(
        "feature_drift", {"amount": 999.0}, {"amount": 1000.01}, transaction_feed=feed
    )
    expected_psi = 0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert [row[1:3] for row in rows] == [(2, 1)] * 5
    assert {row[0]: row[3] for row in rows if row[3]} == {
        "amount": pytest.approx(expected_psi)
    }


def test_kpi_summary(ask):
    runs = [(2, BASE_TIMESTAMP, 1, 1, 2000, 1777, 100.0, 88.85)]
    runs += [(1, BASE_TIMESTAMP + timedelta(1), 1, 1, 1, 1, 1.0, 1.0)]
    audit_rows = [dict(zip(schemas.AUDIT.names, run, strict=True)) for run in runs]
    scores = [score("T0", 0, 0.9), score("T1", 0, 0.9), score("T2", 0, 0.5)]
    overrides = {"fraud_label": 1}, {}, {}, {"fraud_label": 1}
    assert ask(
        "kpi_summary", *overrides, score_feed=scores, governance_audit=audit_rows
    ) == [(2000, 1777, 88.9, BASE_TIMESTAMP, 1, 2, 33.33, 88.9, 11.1)]


def test_orphan_release_window_is_one_week_inclusive(ask):
    arrivals = enumerate([-0.001, 0, 200])
    feed = [
        make_delivery(n, hours, transaction(customer_id="C2")) for n, hours in arrivals
    ]
    customers = [
        make_delivery(1, 0, customer("C2", age=17)),
        make_delivery(2, 168, customer("C2")),
    ]
    rows = ask("stream_orphan_release", transaction_feed=feed, customer_feed=customers)
    assert [row[3:] for row in rows] == [
        ("orphan", None),
        ("released", BASE_TIMESTAMP + timedelta(hours=168)),
        ("released", BASE_TIMESTAMP + timedelta(hours=200)),
    ]


CUSTOMER_FEED = [
    make_delivery(1, 1, customer()),
    make_delivery(2, 2, customer(credit_score=400)),
    make_delivery(3, 2, customer(credit_score=500)),
    make_delivery(4, 3, customer(age=17)),
    make_delivery(5, 4, customer()),
    make_delivery(6, 4, customer("C2")),
]


def test_customer_history(ask):
    hour_2 = BASE_TIMESTAMP + timedelta(hours=2)
    hour_4 = BASE_TIMESTAMP + timedelta(hours=4)
    rows = ask("customer_history", customer_feed=CUSTOMER_FEED)
    assert sorted((row[0], *row[8:], row[6]) for row in rows) == [
        ("C1", 1, None, hour_2, 700),
        ("C1", 2, hour_2, hour_4, 500),
        ("C1", 3, hour_4, None, 700),
        ("C2", 1, hour_4, None, 700),
    ]


def test_customer_as_of(ask):
    arrivals = [("C1", 1.999), ("C1", 2), ("C1", 4), ("C2", 3.999), ("C3", 9), ("", 9)]
    feed = [
        make_delivery(n, hours, transaction(customer_id=customer_id))
        for n, (customer_id, hours) in enumerate(arrivals)
    ]
    rows = ask("customer_as_of", customer_feed=CUSTOMER_FEED, transaction_feed=feed)
    assert [(row[3], *row[6:]) for row in rows] == [
        (1, 700, "superseded"),
        (2, 500, "superseded"),
        (3, 700, "current"),
        (None, None, "not_yet_known"),
        (None, None, "unknown"),
        (None, None, "unknown"),
    ]


def test_behaviour_features(ask):
    january_rows = (
        on("2024-01-01"),
        on("2024-01-01", amount=300.0),
        on("2024-01-31", amount=50.0),
    )
    later_rows = on("2024-02-01", branch_id="B2"), on("2024-06-01", branch_id=None)
    assert [
        row[2:] for row in ask("behaviour_features", *january_rows, *later_rows)
    ] == [
        (0, None, None, 2, True),
        (0, None, None, 2, True),
        (2, 0.25, 30, 1, False),
        (1, 2, 1, 1, True),
        (0, None, 121, 1, None),
    ]
