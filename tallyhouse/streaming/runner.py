"""Exactly-once streaming writes to a warehouse.

Retries and corrections can arrive arbitrarily late, so no watermark could safely evict state. Jobs
therefore keep their state in warehouse tables instead of the state store. Each micro-batch reads
only the affected key ranges and appends only its changes. The batch ID is committed with those
changes, so a batch that Spark replays after a crash is skipped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.reshape import union_with_label
from tallyhouse.session import COALESCE_CACHED
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import BATCH_BYTES, stream_input
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Table, Warehouse

MAX_APPENDS = 32


class StreamJob(ABC):
    """Base class for streaming jobs that write to a single warehouse.

    ``feeds`` lists the job's inputs, and ``logs`` the tables it appends to. A log's most recent
    appends are compacted whenever its append count exceeds ``max_appends``.
    """

    name: str
    feeds: Sequence[str] = ("transaction_feed",)
    logs: Sequence[Table] = ()

    def __init__(self, warehouse: Warehouse, max_appends: int = MAX_APPENDS):
        self.warehouse = warehouse
        self.max_appends = max_appends
        self._note = f"stream {self.name}"

    @abstractmethod
    def apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        """Publish a batch's changes in a single call. The ``feed`` column holds each row's source."""

    @abstractmethod
    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the job's result from its warehouse tables."""

    def compact(self, warehouse: Warehouse, table: Table) -> None:
        """Compact one of the ``logs`` without changing the result of :meth:`read`."""
        warehouse.compact(table)

    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return self.read(self.warehouse.refresh())

    def start(
        self, input_dir: str, every: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps polling for new
        files. Otherwise it processes the available files and stops.
        """
        spark = self.warehouse.spark
        checkpoint = f"{self.warehouse.root}/_streams/{self.name}"
        if (
            self._note in self.warehouse.refresh().notes
            and not Folder(spark, checkpoint).names()
        ):
            raise RuntimeError(
                f"{checkpoint} is gone, so nothing tells which files were applied"
            )
        streams = {
            feed: stream_input(spark, input_dir, feed, batch_bytes)
            for feed in self.feeds
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            union_with_label(streams, "feed")
            .writeStream.foreachBatch(self.commit)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Process all available files and return :meth:`result`."""
        self.start(input_dir, batch_bytes=batch_bytes).awaitTermination()
        return self.result()

    @scratch_scope()
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently, skipping it if it is already committed to the warehouse."""
        warehouse = Warehouse(
            batch_df.sparkSession, self.warehouse.root, stamp={self._note: batch_id}
        )
        if batch_id <= warehouse.notes.get(self._note, -1):
            return
        # The stream has its own session. Without this setting, a small cached batch would be
        # written as one file per shuffle partition.
        batch_df.sparkSession.conf.set(COALESCE_CACHED, "true")
        self.apply(warehouse, batch_df)
        for table in self.logs:
            if len(warehouse.folders(table)) > self.max_appends:
                self.compact(warehouse, table)
