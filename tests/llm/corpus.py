"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.session import create_local_dataframe

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id digest keep_id group_size kept place page host key lines dropped seed start words hit "
    "component block bucket guess score tree rank salt size first payload drop a.b"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**9)}" for _ in range(num_words)]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
