"""Helpers for inspecting the query plans of a job's intermediate writes."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter


def record_writes(monkeypatch) -> list[DataFrame]:
    """Return a list that records the DataFrame of every writer created after this call."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


def collect_shuffle_stats(df: DataFrame, key: str) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the columns and row count of each shuffle on ``key``."""
    df.collect()
    single_key_pattern = re.compile(rf"hashpartitioning\({key}#\w+, \d+\)")
    return [
        (
            list(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
        and single_key_pattern.fullmatch(node.outputPartitioning().toString())
    ]


def count_shuffled_rows(df: DataFrame, key: str, carrying: str) -> int:
    """Execute ``df`` and count the rows shuffled on ``key`` that include column ``carrying``."""
    return sum(
        row_count
        for columns, row_count in collect_shuffle_stats(df, key)
        if carrying in columns
    )


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    children = node.children()
    for index in range(children.size()):
        yield from _walk_plan(children.apply(index))
