"""Test Parquet compression of warehouse tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.plans import tables
from tests import bank
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("table", [tables.PENDING_SCORES, tables.SCORES.table])
def test_parquet_tables_are_compressed_with_zstandard(spark, warehouse, table):
    scores_df = bank.to_dataframe(spark, [bank.score("T1", 0, 0.9)], schemas.SCORE)
    warehouse.publish(replace={table: scores_df})
    footers = map(pq.read_metadata, Path(*warehouse.folders(table)).glob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(scores_df)
