"""Monthly deposit and withdrawal totals for the streaming transaction feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.functions import money
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.reshape import stack, union_all
from tallyhouse.operators.deliveries import DELIVERY_PRECEDENCE, get_valid_transactions
from tallyhouse.plans.tables import DIM_CUSTOMER
from tallyhouse.schemas import DATE, DOUBLE, LONG, TEXT, schema
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.runner import StreamJob

BOOKING_SCHEMA = schema(
    transaction_id=TEXT, date_id=DATE, transaction_type=TEXT, amount=DOUBLE
)
BOOKINGS = Ledger(
    "feed_bookings",
    schema(schemas.DELIVERY, BOOKING_SCHEMA),
    ["transaction_id"],
    DELIVERY_PRECEDENCE,
)

MONTHLY_VOLUME_SCHEMA = schema(
    month_label=TEXT, tx_count=LONG, deposits=DOUBLE, withdrawals=DOUBLE
)

# Store the unrounded sums alongside the report columns so rounding errors don't accumulate.
MONTHLY_VOLUME = Table(
    "feed_monthly_volume",
    schema(
        MONTHLY_VOLUME_SCHEMA,
        paid_in=money.SUBTOTAL_SCHEMA,
        paid_out=money.SUBTOTAL_SCHEMA,
    ),
)


class MonthlyVolume(StreamJob):
    """Aggregates monthly volume, counting only the current version of each transaction.

    A correction retracts the version it replaces, even if that falls in another month, so the
    report is updated incrementally and never fully recomputed.
    """

    name = "monthly_volume"
    logs = (BOOKINGS.table,)

    def apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        valid_df = get_valid_transactions(batch_df, warehouse.read(DIM_CUSTOMER))
        with BOOKINGS.winners(warehouse, valid_df) as bookings:
            totals = _apply_monthly_deltas(
                warehouse.read(MONTHLY_VOLUME, missing_ok=True),
                _compute_monthly_deltas(bookings),
            )
            warehouse.publish(
                replace={MONTHLY_VOLUME: totals}, append={BOOKINGS.table: bookings}
            )

    def read(self, warehouse: Warehouse) -> DataFrame:
        totals = warehouse.read(MONTHLY_VOLUME, missing_ok=True)
        return totals.select(*MONTHLY_VOLUME_SCHEMA.names).orderBy("month_label")


def _compute_monthly_deltas(bookings: DataFrame) -> DataFrame:
    addition = {"sign": 1, **{name: col(name) for name in BOOKING_SCHEMA.names}}
    retraction = {
        "sign": -1,
        **{name: col("replaced")[name] for name in BOOKING_SCHEMA.names},
    }
    return (
        bookings.select(stack([addition, retraction]))
        .filter(col("date_id").isNotNull())
        .groupBy(month_label(col("date_id")).alias("month_label"))
        .agg(
            F.sum("sign").alias("tx_count"),
            money.subtotal(col("sign") * money.amount_for_type("Deposit")).alias(
                "paid_in"
            ),
            money.subtotal(col("sign") * money.amount_for_type("Withdrawal")).alias(
                "paid_out"
            ),
        )
    )


def _apply_monthly_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    return (
        union_all([totals, deltas])
        .groupBy("month_label")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            money.sum_subtotals(col("paid_in")).alias("paid_in"),
            money.sum_subtotals(col("paid_out")).alias("paid_out"),
        )
        .filter(col("tx_count") > 0)
        .withColumn("deposits", money.subtotal_to_rupees(col("paid_in")))
        .withColumn("withdrawals", money.subtotal_to_rupees(col("paid_out")))
    )
