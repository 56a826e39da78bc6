"""CSV exports for downstream systems, as is or with injected defects to test their validation."""

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions.missing import replace_missing_with_null
from tallyhouse.operators import star
from tallyhouse.operators.defects import (
    CUSTOMER_DEFECTS,
    TRANSACTION_DEFECTS,
    plant_defects,
)
from tallyhouse.plans import dashboard, tables
from tallyhouse.sources.csv_files import csv_table
from tallyhouse.sources.outbox import Outbox
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Table, Warehouse

CUSTOMER_CSV = csv_table("raw_customers", schemas.CUSTOMER)
TRANSACTION_CSV = csv_table("raw_transactions", schemas.TRANSACTION)


def export_csv(target: Outbox, customers: DataFrame, transactions: DataFrame) -> None:
    """Overwrite both CSV extracts in ``target``, writing missing values as empty fields."""
    target.publish(_to_csv_tables(customers, transactions))


@scratch_scope()
def publish_outputs(
    target: Outbox, warehouse: Warehouse, customers: DataFrame, transactions: DataFrame
) -> list[Table]:
    """Publish both extracts together with the reports and return the nine output tables."""
    outputs = _to_csv_tables(customers, transactions) | dashboard.compute_reports(
        warehouse
    )
    target.publish(outputs)
    return list(outputs)


def build_dirty_extracts(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Convert the stored customers and facts back to extracts and inject typical defects."""
    customers = warehouse.read(tables.DIM_CUSTOMER)
    transactions = star.to_extract(warehouse.read(tables.FACTS))
    return (
        plant_defects(customers, "customer_id", CUSTOMER_DEFECTS),
        plant_defects(transactions, "transaction_id", TRANSACTION_DEFECTS),
    )


def _to_csv_tables(
    customers: DataFrame, transactions: DataFrame
) -> dict[Table, DataFrame]:
    extracts = {CUSTOMER_CSV: customers, TRANSACTION_CSV: transactions}
    return {table: replace_missing_with_null(df) for table, df in extracts.items()}
