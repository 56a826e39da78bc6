import gzip
import random
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, spark_partition_id

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.warc_records import encode_record
from tallyhouse.llm.warc_source import read_warc, write_warc
from tallyhouse.llm.web_archive import read_archive_inventory, archive_pages
from tests.llm.corpus import (
    query_duckdb,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, final_plan, collect_sorted_rows, settings

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "record_type string, target_uri string, payload binary"
RECORDS = [
    ("metadata", None, b""),
    ("resource", "http://a.test/é", b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    ("response", "http://b.test/", bytes(range(256)) * 999),
]

# Handwritten to mimic third-party output: a folded header, mixed-case header names, an HTTP block.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://c.test/\r\n"
    b"Content-Type: application/http\r\ncontent-length: 21\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
)


def test_matches_sql_in_separate_thread_and_session(spark, larger_dir):
    with ThreadPoolExecutor(1) as pool:
        actual = (
            pool.submit(queries.archived_pages, spark.newSession(), larger_dir)
            .result()
            .toArrow()
        )
    assert_tables_equal(actual, query_duckdb(larger_dir, queries_sql.ARCHIVED_PAGES))


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip(spark, tmp_path, compress):
    write_warc(
        table(spark, RECORDS, RECORD_SCHEMA).coalesce(1), str(tmp_path), compress
    )
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path), RECORD_SCHEMA)) == RECORDS
    )
    (file,) = tmp_path.iterdir()
    uncompressed = gzip.decompress(file.read_bytes()) if compress else file.read_bytes()
    first_record = (
        b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    assert uncompressed.startswith(first_record + b"WARC")


def test_reads_and_partitions_third_party_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC * 2)
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC) * 2)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC * 2))
    (tmp_path / "_part-of-a-lost-task.warc").write_bytes(THIRD_PARTY_WARC[:30])
    for max_bytes, num_partitions in (("1", 3), ("1m", 1)):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": max_bytes}):
            records_df = read_warc(spark, str(tmp_path)).withColumn(
                "task", spark_partition_id()
            )
            rows = collect_sorted_rows(
                records_df, "task", "target_uri", "http_head", "payload"
            )
        assert [row[1:] for row in rows] == [
            ("http://c.test/", "HTTP/1.1 200 OK", b"hi")
        ] * 6
        assert len({row[0] for row in rows}) == num_partitions


def test_filter_pushdown_matches_spark_semantics(spark, tmp_path):
    source_df = table(spark, RECORDS, RECORD_SCHEMA).withColumn(
        "content_length", length("payload")
    )
    write_warc(source_df, str(tmp_path))
    for condition in (
        "record_type IN ('response', 'resource') AND content_length < 1000",
        "target_uri != 'http://b.test/'",
        "target_uri IS NULL",
        "target_uri LIKE 'http://b%' AND target_uri LIKE '%test%'",
    ):
        result_df = read_warc(spark, str(tmp_path), where=condition).select(
            *source_df.columns
        )
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            source_df.filter(condition)
        )
        assert "Filter " not in final_plan(result_df)


def test_dataframe_is_reusable_with_different_filters(spark, tmp_path):
    write_warc(table(spark, RECORDS, RECORD_SCHEMA), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path), RECORD_SCHEMA)
    metadata_df, response_df = (
        records_df.filter(col("record_type") == kind)
        for kind in ("metadata", "response")
    )
    assert collect_sorted_rows(metadata_df.union(response_df)) == RECORDS[::2]
    assert collect_sorted_rows(records_df) == RECORDS


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    # Deliberately corrupt the end of the first record so that decompressing it fails.
    corrupt_record = encode_record(
        {"WARC-Type": "resource"}, random.Random(1).randbytes(50_000), True
    )
    valid_record = encode_record({"WARC-Type": "response"}, b"fine", True)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record[:-99] + bytes(99) + valid_record
    )
    response_df = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert collect_sorted_rows(response_df, "payload") == [(b"fine",)]
    assert read_warc(spark, str(tmp_path), "record_type string").count() == 2
    with pytest.raises(PySparkException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_truncated_file_raises_error(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC[:-10])
    with pytest.raises(PySparkException, match="ends within"):
        read_warc(spark, str(tmp_path), "record_type string").collect()


def test_edge_case_pages(spark, tmp_path, either_plan):
    below_threshold = "x" * 99
    at_threshold = "é" * 50
    long_text = generate_text(300_000, 1)
    cases = [
        (None, at_threshold, None),
        (1, None, None),
        (2, "", None),
        (3, below_threshold, None),
        (4, below_threshold, None),
        *[(5, at_threshold, None)] * 2,
        *[(6, at_threshold, 5)] * 2,
        (7, long_text, None),
        (8, long_text, 7),
    ]
    rows = [
        (n, "http://a.test/\r\nWARC-Type: x" if n == 3 else None, html)
        for n, html, _ in cases
    ]
    archive_pages(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)), str(tmp_path)
    )
    expected = [
        (
            n,
            len(body),
            sha256(body).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
            True,
        )
        for n, html, original_id in cases
        for body in [(html or "").encode()]
    ]
    assert (
        collect_sorted_rows(read_archive_inventory(spark, str(tmp_path)).drop("url"))
        == expected
    )


def test_empty_input(spark, tmp_path):
    archive_pages(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/new")
    assert read_archive_inventory(spark, f"{tmp_path}/new").isEmpty()
