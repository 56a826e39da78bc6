"""Publish outputs to fixed paths for downstream consumers that simply list a folder.

Each output has a subfolder named after it, containing ``tallyhouse-00000000.<format>`` and so on.
Republishing archives those files under ``_superseded`` and leaves all other files untouched.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import map_concurrently, create_local_dataframe
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.warehouse import Table

_VERSION_PREFIX = "tallyhouse-"
_VERSION_DIGITS = 8


class Outbox:
    """A caller-provided output folder. Only one job may publish to it at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def address(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Read all files in the table's folder, or return an empty DataFrame if it is missing."""
        if not Folder(self.spark, self.root).exists(table.name):
            return create_local_dataframe(self.spark, [], table.schema)
        reader = self.spark.read.options(**table.options)
        return reader.load(self.address(table), table.format, table.schema)

    def publish(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Replace the outputs. No published files change until every output is fully staged."""
        staging_path, cleanup_staging = Folder(self.spark, self.root).create_temporary(
            "_drafts"
        )

        def stage_output(table: Table) -> None:
            writer = outputs[table].to(table.schema).write.options(**table.options)
            writer.save(f"{staging_path}/{table.name}", table.format)

        try:
            map_concurrently(self.spark, stage_output, outputs)
            archive_path = (
                f"{self.root}/_superseded/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
            for table in outputs:
                self._exchange(
                    table,
                    f"{staging_path}/{table.name}",
                    f"{archive_path}/{table.name}",
                )
        finally:
            cleanup_staging()

    def _exchange(self, table: Table, staging_path: str, archive_path: str) -> None:
        output_path = self.address(table)
        staging_folder = Folder(self.spark, staging_path)
        output_folder = Folder(self.spark, output_path)
        for name in output_folder.names(
            f"{_VERSION_PREFIX}{'[0-9]' * _VERSION_DIGITS}.{table.format}"
        ):
            output_folder.move(name, f"{archive_path}/{name}")
        for index, name in enumerate(staging_folder.names("part-*")):
            staging_folder.move(
                name,
                f"{output_path}/{_VERSION_PREFIX}{index:0{_VERSION_DIGITS}}.{table.format}",
            )
