"""Helpers for comparing query results and inspecting query plans."""

import math
from collections.abc import Mapping
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.shared_sql import WAREHOUSE_CTES
from tallyhouse.sources.inputs import INPUT_SCHEMAS


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` on an in-process DuckDB with the input tables registered as views."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_expected_rows(data_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` against the warehouse's reference CTEs and return the rows."""
    return query_duckdb(data_dir, f"WITH {WAREHOUSE_CTES} {sql}").to_pylist()


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return _sort_rows(
        _to_tuples((frame.select(*columns) if columns else frame).toArrow())
    )


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, allowing for rounding error in doubles."""
    assert _get_column_types(actual) == _get_column_types(expected)
    normalize = list if ordered else _sort_rows
    actual_rows = normalize(_to_tuples(actual))
    expected_rows = normalize(_to_tuples(expected))
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def final_plan(frame: DataFrame) -> str:
    """Execute ``frame`` and return its final physical plan."""
    with settings(frame.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        frame.collect()
        plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def is_within_six_sigma(count: int, expected: float) -> bool:
    """Return whether a random count is within six standard deviations of its expected value."""
    return abs(count - expected) <= 6 * math.sqrt(expected) + 5


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(value):
        if value is None:
            return (0, 0)
        return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-13, abs_tol=1e-13) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
