from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, encode, floor, when

from tallyhouse.llm import exact_dedup, queries, queries_sql
from tests.llm.corpus import (
    documents,
    query_duckdb,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_sorted_rows

LONG_TEXT = generate_text(200_000, 1)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (3, "a"),
    (4, "A"),
    (5, "a "),
    (None, "a"),
    (None, "alone"),
    (6, LONG_TEXT),
    (7, LONG_TEXT),
    (8, LONG_TEXT + "."),
    (9, "é"),
]


def test_matches_sql(spark, larger_dir):
    actual = queries.exact_duplicate_groups(spark, larger_dir).toArrow()
    assert_tables_equal(
        actual, query_duckdb(larger_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
    )


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_edge_case_results_are_independent_of_heavy_hitter_count(spark, counters):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    groups = exact_dedup.find_exact_duplicates(docs, counters=counters)
    assert collect_sorted_rows(groups, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 3, True),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]
    assert (
        groups.filter("doc_id = 9").first().text_sha256
        == sha256("é".encode()).hexdigest()
    )

    deduplicated = exact_dedup.drop_exact_duplicates(docs, counters=counters)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "digest") == [
        (doc_id, "own digest") for doc_id in (None, 2, 3, 4, 5, 7, 8, 9)
    ]


def test_finds_only_verified_heavy_hitters(spark):
    group_key = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 4))
    digests = spark.range(0, 30_000, 1, 7).withColumn(
        "digest", encode(group_key, "UTF-8")
    )
    assert collect_sorted_rows(exact_dedup.find_heavy_hitters(digests, 20)) == [
        (b"-1", 29_997, 10_000)
    ]


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=8), st.integers(1, 6)
)
def test_misra_gries_stays_within_error_bound(chunks, counters):
    arrays = [
        pa.array([bytes([value]) for value in chunk], pa.binary()) for chunk in chunks
    ]
    values, weights = exact_dedup.misra_gries(arrays, counters)
    summary = dict(zip(values.to_pylist(), weights, strict=True))
    exact_counts = Counter(bytes([value]) for chunk in chunks for value in chunk)
    assert len(summary) <= counters
    for value, count in exact_counts.items():
        assert (
            0 <= count - summary.get(value, 0) <= exact_counts.total() / (counters + 1)
        )


def test_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).isEmpty()
