"""Tests for the storage use and number of data passes of random forest training."""

import random
import time
from dataclasses import replace

import pytest

from tallyhouse.model import features, selection
from tests import bank


@pytest.fixture(scope="module")
def examples(spark):
    # Synthetic data: fraud probability increases with the amount.
    rng = random.Random(3)
    rows = [
        bank.make_fact(
            f"T{n}",
            amount=n + 1.0,
            credit_score=rng.randrange(300, 900),
            account_age_days=rng.randrange(2_000),
            transaction_type=rng.choice(["Deposit", "Withdrawal"]),
            fraud_label=int(rng.random() < n / 900),
        )
        for n in range(600)
    ]
    return features.build_encoded_examples(bank.facts(spark, rows))[0]


def test_compare_models_fits_models_sequentially(examples, monkeypatch):
    events = []

    def fake_fit(training, settings=None):
        events.append("begin")
        time.sleep(0.3)
        events.append("end")

    for function_name in (
        "fit_forest",
        "_fit_logistic_regression",
        "_fit_boosted_trees",
    ):
        monkeypatch.setattr(selection, function_name, fake_fit)
    selection.compare_models(features.with_split(examples))
    assert events == ["begin", "end"] * 3
