"""Spark ``warc`` data source for ``.warc`` and ``.warc.gz`` files on any PyArrow filesystem.

Filters on header columns are pushed down: the reader evaluates them against each record's headers
and skips the content blocks of non-matching records. All blocks are skipped if the schema has no
block columns.
"""

import operator
import posixpath
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from gzip import BadGzipFile
from io import BufferedReader
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.tasks import ship_library
from tallyhouse.llm.warc_records import (
    Headers,
    MalformedWarcError,
    encode_record,
    scan_records,
)

SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, refers_to string, "
    "payload_digest string, content_type string, content_length long, "
    "http_head string, payload binary, file string"
)

PARTITION_BYTES = 128 * 2**20
FILE_BYTES = 128 * 2**20
_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 4096

_BLOCK_COLUMNS = ("http_head", "payload")
_FILTER_OPERATORS: dict[type, Callable] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, options: value in options
    or (None if None in options else False),
}


def read_warc(
    spark: SparkSession, path: str, schema: str = SCHEMA, where: Column | str = "true"
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file, or recursively from a directory.

    HTTP blocks are split into ``http_head`` and ``payload``; other blocks go entirely into
    ``payload``. All other columns except ``file`` map to string or integer headers (for example,
    ``target_uri`` to ``WARC-Target-URI``) and are null if the header is missing. Include only the
    columns you need in ``schema``, since Spark does not prune columns for Python data sources.
    Corrupt files raise an error.
    """
    _register_data_source(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    records = spark.read.load(
        path, "warc", schema, partitionBytes=partition_bytes
    ).where(where)
    # Spark 4.1 caches one set of pushed filters per load, so filters would leak between DataFrames
    # derived from this one. observe() acts as a barrier to any further filter pushdown.
    return records.observe(f"warc-{uuid4().hex}", count("*").alias("records"))


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Append rows with the :func:`read_warc` schema to a directory, one WARC record per row.

    Files become visible only after the whole job succeeds, and only one attempt per task is
    committed. Null headers are omitted, and null payloads are written as empty.
    """
    _register_data_source(records.sparkSession)
    records.write.save(path, "warc", "append", compress=compress)


def column_to_header(column: str) -> str:
    """Convert a column name to its WARC header name."""
    field = "type" if column == "record_type" else column
    name = "-".join(
        w.upper() if w in ("id", "uri", "ip") else w.title() for w in field.split("_")
    )
    return name if name.startswith("Content-") else f"WARC-{name}"


class WarcDataSource(ds.DataSource):
    """WARC data source. Options: ``partitionBytes`` (read); ``compress``, ``fileBytes`` (write)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only appended to; write to a new folder instead"
            )
        return WarcWriter(self.options)


@dataclass
class FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """File paths for one task, used as an input partition or a writer commit message."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._location = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._schema = to_arrow_schema(schema)
        self._headers = {
            field.name: (
                column_to_header(field.name).lower(),
                pa.types.is_integer(field.type),
            )
            for field in self._schema
            if field.name not in (*_BLOCK_COLUMNS, "file")
        }
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            condition for condition in filters if self._can_test(condition)
        ]
        return [condition for condition in filters if not self._can_test(condition)]

    def partitions(self) -> Sequence[FileGroup]:
        """Pack small files into shared partitions.

        Files are never split, since payload bytes could be mistaken for a record boundary.
        """
        file_groups, group_bytes = [FileGroup([])], 0
        for file in _list_archives(self._location):
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                file_groups.append(FileGroup([]))
                group_bytes = 0
            file_groups[-1].paths.append(file.path)
            group_bytes += file.size
        return file_groups

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.paths)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _read_file(self, path: str) -> Iterator[dict]:
        needs_block = any(name in self._schema.names for name in _BLOCK_COLUMNS)
        filesystem, _ = _resolve_filesystem(self._location)
        with filesystem.open_input_file(path) as file:
            try:
                for headers, read_block in scan_records(BufferedReader(file, 2**16)):
                    row = self._header_columns(headers)
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        block = (
                            _split_block(headers, read_block()) if needs_block else {}
                        )
                        yield {**row, **block, "file": path}
            except (MalformedWarcError, BadGzipFile, EOFError, zlib.error) as error:
                raise MalformedWarcError(f"{path}: {error}") from error

    def _header_columns(self, headers: Headers) -> dict:
        return {
            column: (
                int(headers[name])
                if is_integer and name in headers
                else headers.get(name)
            )
            for column, (name, is_integer) in self._headers.items()
        }

    def _can_test(self, condition: ds.Filter) -> bool:
        if isinstance(condition, ds.Not):
            return self._can_test(condition.child)
        is_supported = type(condition) in (*_FILTER_OPERATORS, ds.IsNull, ds.IsNotNull)
        return is_supported and condition.attribute[0] in self._headers


class WarcWriter(ds.DataSourceArrowWriter):
    """Writer that stages files with an underscore prefix and removes the prefix on commit."""

    def __init__(self, options: Mapping[str, str]):
        self._location = options["path"]
        self._compress = options.get("compress", "true").lower() == "true"
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        records = chain.from_iterable(map(self._encode, iterator))
        staged_paths = []
        for first_record in records:
            staged_paths.append(
                f"{output_dir}/_part-{uuid4().hex}.warc{'.gz' if self._compress else ''}"
            )
            with filesystem.open_output_stream(
                staged_paths[-1], compression=None, buffer_size=2**20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return FileGroup(staged_paths)

    def commit(self, messages: list[FileGroup]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        for staged_path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(
                staged_path,
                f"{output_dir}/{posixpath.basename(staged_path).removeprefix('_')}",
            )

    def _encode(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        excluded_cols = (*_BLOCK_COLUMNS, "file", "content_length")
        header_names = {
            col: column_to_header(col)
            for col in batch.schema.names
            if col not in excluded_cols
        }
        for row in batch.to_pylist():
            headers = {
                name: row[col]
                for col, name in header_names.items()
                if row[col] is not None
            }
            http_head = f"{row['http_head']}\r\n\r\n" if row.get("http_head") else ""
            block = http_head.encode("latin-1", "replace") + (row.get("payload") or b"")
            yield encode_record(headers, block, self._compress)


def _register_data_source(spark: SparkSession) -> None:
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources in the thread's active session, not the DataFrame's.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(condition)](value, condition.value)
    )


def _split_block(headers: Headers, block: bytes) -> dict:
    if not headers.get("content-type", "").startswith("application/http"):
        return {"payload": block}
    http_head, _, payload = block.partition(b"\r\n\r\n")
    return {"http_head": http_head.decode("latin-1"), "payload": payload}


def _list_archives(location: str) -> list[fs.FileInfo]:
    filesystem, path = _resolve_filesystem(location)
    if (entry := filesystem.get_file_info(path)).is_file:
        return [entry]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    files = [
        e
        for e in entries
        if e.is_file and re.fullmatch(r"[^_.].*\.warc(\.gz)?", e.base_name)
    ]
    return sorted(files, key=lambda entry: entry.path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to a PyArrow filesystem and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    if "://" not in location:
        return fs.LocalFileSystem(), posixpath.abspath(location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
