"""Test that customer history features need one shuffle and are unchanged by hot key handling."""

from pyspark.sql.functions import substring

from tallyhouse.operators import history
from tests.support import assert_tables_equal, final_plan


def facts(spark):
    return spark.range(3_000).selectExpr(
        "string(id) AS transaction_id",
        "string(id % 100) AS customer_id",
        "date_from_unix_date(pmod(hash(id), 400)) AS date_id",
        "string(nullif(pmod(hash(id, 1), 9), 0)) AS branch_id",
        "id + 0.5D AS amount",
    )


def test_features_use_one_shuffle_without_skew(spark, no_broadcast):
    assert final_plan(history.behaviour_features(facts(spark))).count("Exchange") == 1


def test_hot_key_handling_produces_same_features(spark, monkeypatch):
    facts_df = facts(spark).withColumn("customer_id", substring("customer_id", 1, 1))
    results = []
    for hot_keys in ([], ["1", "2", "3"]):
        monkeypatch.setattr(
            history, "hot_keys", lambda _, key, hot_keys=hot_keys: {key: hot_keys}
        )
        results.append(history.behaviour_features(facts_df).toArrow())
    assert_tables_equal(*results)
    assert results[0].num_rows == 3_000
