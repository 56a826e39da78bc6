"""Handle orphan transactions that arrive before their customer record."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, unix_micros, when

from tallyhouse import schemas
from tallyhouse.functions.reshape import union_all
from tallyhouse.operators import deliveries
from tallyhouse.operators.cleaning import ORPHAN_RULE
from tallyhouse.operators.joins import filter_new_keys, lookup_join
from tallyhouse.operators.keys import earliest_per_key
from tallyhouse.plans.tables import DIM_CUSTOMER
from tallyhouse.schemas import TEXT, TIMESTAMP, schema
from tallyhouse.sources.inputs import INPUT_SCHEMAS
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.runner import StreamJob

GRACE_PERIOD_HOURS = 168
MICROSECONDS_PER_HOUR = 3_600_000_000

HELD_DELIVERIES = Table(
    "held_deliveries",
    schemas.TRANSACTION_DELIVERY,
    range_by=["customer_id", "delivery_id"],
)
CUSTOMER_FIRST_SEEN = Ledger(
    "customer_introductions",
    schema(customer_id=TEXT, known_at=TIMESTAMP),
    keys=["customer_id"],
    order=["known_at"],
    latest_wins=False,
)
RELEASED_DELIVERIES = Table(
    "released_deliveries",
    schema(schemas.TRANSACTION_DELIVERY, released_at=TIMESTAMP),
    resolve=partial(earliest_per_key, keys=["delivery_id"], order=["released_at"]),
    range_by=HELD_DELIVERIES.range_by,
)


class OrphanRelease(StreamJob):
    """Holds deliveries for unknown customers, releasing them if the customer arrives within a week.

    New data can only move a customer's first-seen time earlier, so a release may be backdated but
    is never reverted. A batch therefore only looks up the deliveries of customers whose first-seen
    time it sets, and the customers of its own orphans. Rows released immediately are stored only as
    released; other released rows are removed from the held table during compaction.
    """

    name = "orphan_release"
    feeds = ("transaction_feed", "customer_feed")
    logs = (HELD_DELIVERIES, CUSTOMER_FIRST_SEEN.table, RELEASED_DELIVERIES)

    def apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        transactions_df, customers_df = (
            batch_df.filter(col("feed") == feed).select(*INPUT_SCHEMAS[feed].names)
            for feed in self.feeds
        )
        checked_df = deliveries.check_transactions(
            transactions_df, warehouse.read(DIM_CUSTOMER)
        )
        orphans_df = checked_df.filter(col("rule_id") == ORPHAN_RULE).dropna(
            subset="customer_id"
        )
        valid_customers_df = deliveries.passed(deliveries.check_customers(customers_df))
        seen_customers_df = valid_customers_df.withColumnRenamed("sent_at", "known_at")

        held_df = materialize(orphans_df.to(HELD_DELIVERIES.schema))
        stored_first_seen_df = CUSTOMER_FIRST_SEEN.table.resolve(
            warehouse.read_near(CUSTOMER_FIRST_SEEN.table, held_df)
        )
        with CUSTOMER_FIRST_SEEN.winners(
            warehouse, seen_customers_df
        ) as new_first_seen_df:
            backdated_customers_df = new_first_seen_df.filter(
                col("replaced").isNotNull()
            )
            prior_releases_df = warehouse.read_near(
                RELEASED_DELIVERIES, backdated_customers_df
            ).to(HELD_DELIVERIES.schema)
            affected_df = union_all(
                [
                    warehouse.read_near(HELD_DELIVERIES, new_first_seen_df),
                    prior_releases_df,
                    held_df,
                ]
            )
            matched_df = _release_orphans(affected_df, new_first_seen_df).union(
                _release_orphans(held_df, stored_first_seen_df)
            )
            released_df = materialize(RELEASED_DELIVERIES.resolve(matched_df))
            appends = {
                HELD_DELIVERIES: filter_new_keys(held_df, released_df, "delivery_id"),
                RELEASED_DELIVERIES: released_df,
            }
            warehouse.publish(
                append=appends | {CUSTOMER_FIRST_SEEN.table: new_first_seen_df}
            )

    def compact(self, warehouse: Warehouse, table: Table) -> None:
        def exclude_released(df: DataFrame) -> DataFrame:
            return filter_new_keys(
                df, warehouse.read_near(RELEASED_DELIVERIES, df), "delivery_id"
            )

        warehouse.compact(table, exclude_released if table is HELD_DELIVERIES else None)

    def read(self, warehouse: Warehouse) -> DataFrame:
        key_columns = ("delivery_id", "transaction_id", "customer_id")
        status = when(col("released_at").isNull(), "orphan").otherwise("released")
        return (
            union_all(
                map(warehouse.read_appended, (HELD_DELIVERIES, RELEASED_DELIVERIES))
            )
            .groupBy(*key_columns)
            .agg(F.min("released_at").alias("released_at"))
            .select(*key_columns, status.alias("status"), "released_at")
        )


def _release_orphans(held_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    delay_micros = unix_micros("known_at") - unix_micros("sent_at")
    return (
        lookup_join(
            held_df, first_seen_df.select("customer_id", "known_at"), "customer_id"
        )
        .filter(delay_micros <= GRACE_PERIOD_HOURS * MICROSECONDS_PER_HOUR)
        .withColumn("released_at", greatest("sent_at", "known_at"))
        .drop("known_at")
    )
