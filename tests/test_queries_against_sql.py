"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyhouse.plans.refresh import RefreshPipeline
from tallyhouse.queries import loading_sql
from tallyhouse.queries.catalog import QUERIES
from tests.support import assert_tables_equal, query_duckdb

REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
} | {"warehouse_sql": loading_sql.QUARTER_DEPOSITS_BY_CITY}

ORDERED_QUERIES = {
    "monthly_volume",
    "account_distribution",
    "top_branches",
    "fraud_by_type",
    "credit_distribution",
    "stream_monthly_volume",
}

# Simulate a caller's session that differs as much as possible from the library's. Broadcast joins are disabled.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir", "sample_dir"])
def answers(request, spark):
    """Map each selected query to a future holding its Spark and DuckDB results.

    On tables this small, job scheduling overhead dominates, so queries run concurrently. The
    sample tables are read in a session configured with ``NON_DEFAULT_SESSION_CONF``.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "sample_dir":
        for key, value in NON_DEFAULT_SESSION_CONF.items():
            session.conf.set(key, value)
    items = request.session.items
    cases = (item.callspec.params for item in items if "answers" in item.fixturenames)
    selected_queries = [
        case["name"] for case in cases if case["answers"] == request.param
    ]

    def run_query_and_reference(name: str):
        return QUERIES[name](session, data_dir).toArrow(), query_duckdb(
            data_dir, REFERENCE_SQL[name]
        )

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_query_and_reference, name) for name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(answers, name):
    assert_tables_equal(*answers[name].result(), ordered=name in ORDERED_QUERIES)


@pytest.fixture(scope="module")
def gold_layer(spark, awkward_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("layers"))
    pipeline = RefreshPipeline(spark, awkward_dir, root, "today", use_score_feed=True)
    pipeline.run()
    return pipeline.layer("gold").root


@pytest.mark.parametrize(
    "name", ["fraud_stats", "customer_activity", "rules_versus_scores", "feature_table"]
)
def test_query_on_gold_layer_matches_reference_sql(
    spark, gold_layer, awkward_dir, name
):
    assert_tables_equal(
        QUERIES[name](spark, gold_layer).toArrow(),
        query_duckdb(awkward_dir, REFERENCE_SQL[name]),
    )
