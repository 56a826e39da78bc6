import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.frames import join_lookup_prefiltered
from tallyhouse.llm.key_filter import MAX_WORDS, filter_likely_matches
from tests.llm.corpus import table
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("max_words", [1, 100, MAX_WORDS])
def test_no_false_negatives_at_any_filter_size(spark, max_words):
    lookup = spark.range(-50_000, 50_000, 10)
    candidates = filter_likely_matches(
        spark.range(-50_000, 50_000), lookup, "id", max_words
    )
    assert collect_sorted_rows(candidates.filter("id % 10 = 0")) == collect_sorted_rows(
        lookup
    )


@pytest.mark.parametrize(("max_words", "one_in"), [(MAX_WORDS, 700), (2_000, 80)])
def test_false_positive_rate_is_bounded(spark, max_words, one_in):
    absent_keys = spark.range(10_000, 1_010_000)
    assert (
        filter_likely_matches(absent_keys, spark.range(10_000), "id", max_words).count()
        < 10**6 / one_in
    )


def test_null_keys_duplicate_rows_and_empty_tables(spark):
    df = table(spark, [(None, 1), ("a", 2), ("a", 2)], "key string, n long")
    assert collect_sorted_rows(
        filter_likely_matches(df, df, "key")
    ) == collect_sorted_rows(df)
    assert filter_likely_matches(df, df.limit(0), "key").isEmpty()
    assert filter_likely_matches(df.limit(0), df, "key").isEmpty()


def test_prefiltered_join_is_exact_despite_false_positives(spark, either_plan):
    lookup = spark.range(0, 200_000, 100).withColumn("value", -col("id"))
    assert collect_sorted_rows(
        join_lookup_prefiltered(spark.range(200_000), lookup, "id")
    ) == collect_sorted_rows(lookup)
