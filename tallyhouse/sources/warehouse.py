"""File-based table storage with atomic multi-table commits.

Spark writes every change to new folders. A change is committed by creating a versioned manifest
that lists each table's folders. As a result, failed jobs expose no partial writes, a job can
overwrite a table it is reading, and readers get snapshot isolation. Stored files are never modified
or deleted; :meth:`Warehouse.unlisted_folders` lists cleanup candidates for a retention policy.
"""

import json
import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.functions.reshape import union_all
from tallyhouse.session import (
    map_concurrently,
    create_local_dataframe,
    transient_shuffles,
)
from tallyhouse.sources import key_ranges
from tallyhouse.sources.folders import Folder

# Zstd compresses IDs and amounts, which make up most of a table, much better than Snappy.
COMPACT_PARQUET = {"compression": "zstd"}

_COMMIT_LOCK = threading.Lock()

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    ``resolve`` merges all appended rows on read, for example by keeping the latest row per key.
    This lets a frequent writer append its changes instead of rewriting the table.
    ``partition_by`` is the column by which an individual write may be partitioned.
    ``range_by`` lists the sort columns of every write, enabling :meth:`Warehouse.read_near`.
    """

    name: str
    schema: StructType
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    resolve: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    range_by: Sequence[str] = ()


@dataclass(frozen=True, eq=False)
class StagedWrite:
    """An uncommitted folder and its rows, not part of any version until published.

    When appended, it replaces all existing rows in the partitions listed in ``supersedes``.
    """

    folder: str
    rows: DataFrame | None = None
    supersedes: Sequence[str] = ()


class MissingTable(LookupError):
    """Raised when a job requires a table that has not been published."""


class WriteConflict(RuntimeError):
    """Raised when another writer changed the table first. Nothing was published; retry the job."""


class Warehouse:
    """A snapshot of the latest version under ``root`` when opened, plus this handle's commits.

    ``stamp`` holds metadata added to the notes of every commit from this handle. This lets a
    refresh or a stream commit its progress atomically with the data.
    """

    def __init__(
        self, spark: SparkSession, root: str, stamp: Mapping[str, object] | None = None
    ):
        self.spark = spark
        self.root = str(root)
        self.version = 0
        self.notes: dict[str, object] = {}
        self._tables: dict[str, list[str]] = {}
        self._superseded: dict[str, list[str]] = {}
        self._stamp = dict(stamp or {})
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self.refresh()

    def refresh(self) -> "Warehouse":
        """Load the latest version to pick up commits from other writers.

        Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        """
        latest_version, step = self.version, 1
        while step:
            if self._manifests.exists(_manifest_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self.version:
            self._adopt(
                json.loads(self._manifests.read_text(_manifest_name(latest_version)))
            )
        return self

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders, or an empty list if it was never published."""
        return [f"{self.root}/{folder}" for folder in self._tables.get(table.name, [])]

    def has(self, table: Table) -> bool:
        return bool(self.folders(table))

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read a table. With ``missing_ok``, return an empty DataFrame if it is unpublished."""
        if not (missing_ok or self.has(table)):
            raise MissingTable(f"{self.root} holds no table {table.name}")
        df = self.read_appended(table)
        return (
            table.resolve(df) if table.resolve and len(self.folders(table)) > 1 else df
        )

    def read_appended(self, table: Table) -> DataFrame:
        """Read all stored rows of a table without applying ``resolve``."""
        return self._load(table, self.folders(table))

    def read_near(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Like :meth:`read_appended`, but skip files that cannot contain a key in ``lookup_df``."""
        folders = self.folders(table)
        keys_df = lookup_df.select(table.range_by[0])
        return self._load(
            table, folders and key_ranges.find_files_for_keys(folders, keys_df)
        )

    def stage(
        self, table: Table, df: DataFrame, partitioned: bool = False
    ) -> StagedWrite:
        """Write ``df`` in the table's schema without committing, matching columns by name.

        If the table defines ``resolve``, the rows within ``df`` must already be resolved.
        """
        typed_df = df.to(table.schema)
        writer = typed_df.write
        if partitioned:
            # Rebalance to write few files per partition while still splitting skewed partitions.
            rebalanced_df = typed_df.hint("rebalance", table.partition_by)
            writer = rebalanced_df.write.partitionBy(table.partition_by)
        options = {
            **(COMPACT_PARQUET if table.format == "parquet" else {}),
            **table.options,
        }
        write_fn = writer.format(table.format).options(**options).save
        if table.range_by:
            write_fn = partial(
                key_ranges.write_in_order, typed_df, table.range_by, **options
            )
        with transient_shuffles(df.sparkSession):
            staged = self.stage_files(table, write_fn)
        return StagedWrite(
            staged.folder, self._load(table, [f"{self.root}/{staged.folder}"])
        )

    def stage_files(self, table: Table, write_fn: Callable[[str], None]) -> StagedWrite:
        """Stage arbitrary files, such as a model, by calling ``write_fn`` with a new path."""
        folder = f"{table.name}/write-{uuid4().hex}"
        write_fn(f"{self.root}/{folder}")
        return StagedWrite(folder)

    def stage_all(
        self, writes: Mapping[Table, DataFrame | StagedWrite]
    ) -> dict[Table, StagedWrite]:
        """Stage all DataFrames concurrently, passing through writes that are already staged."""

        def ensure_staged(table: Table) -> StagedWrite:
            data = writes[table]
            return data if isinstance(data, StagedWrite) else self.stage(table, data)

        # The writes share a session, so the first to finish must not reset the config for the rest.
        with transient_shuffles(self.spark):
            return map_concurrently(self.spark, ensure_staged, writes)

    def publish(
        self,
        replace: Mapping[Table, DataFrame | StagedWrite | None] | None = None,
        append: Mapping[Table, DataFrame | StagedWrite] | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Commit changes to multiple tables atomically. Replacing one with ``None`` drops it."""
        replace, append = dict(replace or {}), dict(append or {})
        table_folders = {table.name: [] for table in replace}
        table_folders |= {
            table.name: list(self._tables.get(table.name, [])) for table in append
        }
        writes = {
            table: data
            for table, data in (replace | append).items()
            if data is not None
        }
        superseded = {}
        for table, staged in self.stage_all(writes).items():
            for folder in table_folders[table.name] if staged.supersedes else ():
                superseded[folder] = sorted(
                    {*self._superseded.get(folder, ()), *staged.supersedes}
                )
            table_folders[table.name].append(staged.folder)
        self._commit(table_folders, superseded, notes or {})

    def compact(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact a table's latest appends into one folder, applying ``filter_fn`` if given.

        A folder much larger than all later ones combined is left unchanged, so write
        amplification grows only logarithmically with the table's size.
        """
        paths = self.folders(table)
        sizes = [Folder(self.spark, path).size_bytes() for path in paths]
        start = max(len(paths) - 2, 0)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        df = self._load(table, paths[start:])
        df = filter_fn(df) if filter_fn else df
        compacted = self.stage(table, table.resolve(df) if table.resolve else df)
        self._commit(
            {table.name: [*self._tables[table.name][:start], compacted.folder]}, {}, {}
        )

    def unlisted_folders(self) -> list[str]:
        """List table folders unreferenced by this version: superseded, abandoned or in progress."""
        return [
            f"{self.root}/{name}/{folder}"
            for name, active_folders in self._tables.items()
            for folder in Folder(self.spark, f"{self.root}/{name}").names("write-*")
            if f"{name}/{folder}" not in active_folders
        ]

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], table.schema)
        reader = (
            self.spark.read.format(table.format)
            .schema(table.schema)
            .options(**table.options)
        )
        if not table.partition_by:
            return reader.load(paths)

        def read_active_partitions(path: str) -> DataFrame:
            df = reader.load(path).to(table.schema)
            partition_col = col(table.partition_by)
            superseded = self._superseded.get(path.removeprefix(f"{self.root}/"))
            return (
                df.filter(~partition_col.cast("string").isin(superseded))
                if superseded
                else df
            )

        return union_all(map(read_active_partitions, paths))

    def _commit(
        self, table_folders: dict, superseded: dict, notes: Mapping[str, object]
    ) -> None:
        base_tables = self._tables
        with _COMMIT_LOCK:
            while True:
                self.refresh()
                conflicts = [
                    name
                    for name in table_folders
                    if self._tables.get(name) != base_tables.get(name)
                ]
                if conflicts:
                    raise WriteConflict(
                        f"{self.root}: another writer changed {conflicts}"
                    )
                tables, superseded_partitions = (
                    self._tables | table_folders,
                    self._superseded | superseded,
                )
                active_folders = [
                    folder for folders in tables.values() for folder in folders
                ]
                manifest = {
                    "version": self.version + 1,
                    "tables": tables,
                    "superseded": {
                        f: superseded_partitions[f]
                        for f in active_folders
                        if f in superseded_partitions
                    },
                    "notes": {**self.notes, **self._stamp, **notes},
                }
                manifest_json = json.dumps(manifest, indent=1)
                if self._manifests.create_text(
                    _manifest_name(manifest["version"]), manifest_json
                ):
                    break
        self._adopt(manifest)
        log.info(
            "published version %d of %s: %s",
            self.version,
            self.root,
            sorted(table_folders),
        )

    def _adopt(self, manifest: dict) -> None:
        self.version = manifest["version"]
        self._tables, self.notes = manifest["tables"], manifest["notes"]
        self._superseded = manifest.get("superseded", {})


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
