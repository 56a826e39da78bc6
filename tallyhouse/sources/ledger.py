"""Persistent job state that tracks the current record for each key."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import hot_keys, prefilter_by_changed_keys
from tallyhouse.operators.keys import (
    earliest_per_key,
    latest_per_key,
    repartition_and_aggregate,
)
from tallyhouse.session import cached, estimate_aggregation_tasks, get_parallelism
from tallyhouse.sources.warehouse import Table, Warehouse


class Ledger:
    """An append-only ``table`` deduplicated to the latest or earliest row per key by ``order``.

    Precedence depends only on column values, so the result is independent of arrival order.
    """

    def __init__(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        latest_wins: bool = True,
    ):
        self.keys = list(keys)
        self.order = order
        self.latest_wins = latest_wins
        deduplicate = latest_per_key if latest_wins else earliest_per_key
        resolve = partial(deduplicate, keys=keys, order=order)
        self.table = Table(name, schema, resolve=resolve, range_by=self.keys)

    @contextmanager
    def winners(
        self,
        warehouse: Warehouse,
        incoming_df: DataFrame,
        include_replays: bool = False,
    ) -> Iterator[DataFrame]:
        """Yield the incoming rows to upsert, with the previously stored row in ``replaced``.

        A row qualifies if it takes precedence over all other incoming and stored rows for its key.
        With ``include_replays``, a redelivery of the current row also qualifies. Only files whose
        key range contains an incoming key are read. The result is cached until the context exits.
        """
        schema = self.table.schema
        with cached(self._best(incoming_df.select(*schema.names))) as deduplicated_df:
            if not warehouse.has(self.table):
                yield deduplicated_df.withColumn("replaced", lit(None).cast(schema))
                return
            affected_df = prefilter_by_changed_keys(
                warehouse.read_near(self.table, deduplicated_df),
                deduplicated_df,
                self.keys[0],
            )
            current_df = self.table.resolve(affected_df).select(
                *self.keys, struct(*schema.names).alias("replaced")
            )
            new_order = struct(*self.order)
            old_order = struct(*(f"replaced.{c}" for c in self.order))
            should_upsert = col("replaced").isNull() | (
                new_order > old_order if self.latest_wins else new_order < old_order
            )
            if include_replays:
                should_upsert |= new_order == old_order
            with cached(
                deduplicated_df.join(current_df, self.keys, "left").filter(
                    should_upsert
                )
            ) as upserts_df:
                yield upserts_df

    def _best(self, incoming_df: DataFrame) -> DataFrame:
        """Deduplicate incoming rows by key, repartitioning large inputs first to avoid spills."""
        key = self.keys[0]
        num_tasks = estimate_aggregation_tasks(incoming_df)
        if num_tasks is None:
            return self.table.resolve(incoming_df)
        num_tasks = max(num_tasks, get_parallelism(incoming_df.sparkSession))
        skewed_keys = hot_keys(incoming_df, key)[key]
        return repartition_and_aggregate(
            incoming_df, key, self.table.resolve, num_tasks, skewed_keys
        )
