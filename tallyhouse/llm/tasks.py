"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import shared_root

MAX_CHUNK_BYTES = 2 * 2**20

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc not in _SHIPPED_CONTEXTS:
            temp_dir, _ = shared_root(spark).create_temporary("tallyhouse-code")
            Folder(spark, temp_dir).create_file(
                "tallyhouse-workers.zip", _zip_library()
            )
            sc.addPyFile(f"{temp_dir}/tallyhouse-workers.zip")
            _SHIPPED_CONTEXTS.add(sc)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column dicts matching ``schema``."""
    ship_library(rows.sparkSession)
    output_schema = arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(cols, output_schema) for cols in function(batches)
        ),
        schema,
    )


def map_texts(
    rows: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``function`` to each chunk of ``rows`` produced by :func:`iter_text_chunks`."""
    return map_batches(
        rows, lambda batches: map(function, iter_text_chunks(batches)), schema
    )


def map_groups(
    rows: DataFrame, keys: list[str], function: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``function`` to each group. The caller must ensure that group sizes are bounded."""
    ship_library(rows.sparkSession)
    output_schema = arrow_schema(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(function(group), output_schema), schema
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` in ``column``, plus up to one extra row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        for start, end in pairwise([*find_run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, end - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_non_empty]
    return words.filter(is_non_empty), np.bincount(text_indices, minlength=len(texts))


def _zip_library() -> bytes:
    package_dir = Path(tallyhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
