"""Key-sorted Parquet folders that support file skipping for selective key lookups.

Each folder stores a small index with the minimum and maximum key of every data file.
"""

from collections.abc import Sequence
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct

from tallyhouse.functions.reshape import stack, union_all
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.schemas import TEXT, schema

FILE_ROWS_SETTING = "spark.tallyhouse.keyRangeRows"
FILE_ROWS = 500_000

_KEY_RANGES_PATH = "_keys/ranges"


def write_in_order(
    rows: DataFrame, order: Sequence[str], path: str, **options: str
) -> None:
    """Write a new sorted folder indexed on ``order[0]``. Other sort columns spread hot keys."""
    spark, key = rows.sparkSession, order[0]
    max_rows_per_file = spark.conf.get(FILE_ROWS_SETTING, str(FILE_ROWS))
    rows.sort(*order).write.options(
        maxRecordsPerFile=max_rows_per_file, **options
    ).parquet(path)
    relative_path = concat(lit(f"{basename(path)}/"), "_metadata.file_name").alias(
        "file"
    )
    by_file = spark.read.schema(rows.schema).parquet(path).groupBy(relative_path)
    ranges_df = by_file.agg(F.min(key).alias("low"), F.max(key).alias("high"))
    ranges_df.write.parquet(f"{path}/{_KEY_RANGES_PATH}")


def find_files_for_keys(folders: Sequence[str], keys: DataFrame) -> list[str]:
    """Return the files in sibling ``folders`` whose key range contains a value from ``keys``.

    ``keys`` must have a single column. Lookup keys and range bounds are sorted together, and a file
    matches if the running key count increases between its lower and upper bounds.
    """
    key_type = keys.schema[0].dataType
    reader = keys.sparkSession.read.schema(
        schema(file=TEXT, low=key_type, high=key_type)
    )
    ranges_df = reader.parquet(*(f"{folder}/{_KEY_RANGES_PATH}" for folder in folders))
    bounds = stack([{"key": col("low"), "side": -1}, {"key": col("high"), "side": 1}])
    lookup_keys_df = keys.toDF("key").distinct().withColumn("side", lit(0))
    running_counts_df = add_running_totals(
        union_all([ranges_df.select("file", bounds), lookup_keys_df]),
        [],
        struct("key", "side"),
        {"passed": (col("side") == 0).cast("long")},
    )
    match_counts_df = running_counts_df.groupBy("file").agg(
        F.sum(col("side") * col("passed")).alias("hits")
    )
    return [
        f"{dirname(folders[0])}/{row.file}"
        for row in match_counts_df.filter("hits > 0").collect()
    ]
