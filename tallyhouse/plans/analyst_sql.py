"""Ad hoc SQL queries over the warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.plans import fraud_detection, tables
from tallyhouse.sources.warehouse import Table, Warehouse

BATCH_TABLES = (
    tables.DIM_CUSTOMER,
    tables.DIM_DATE,
    tables.FACTS,
    tables.CUSTOMER_HISTORY,
    tables.AUDIT,
    tables.RUN_LOG,
    tables.REJECTED_CUSTOMERS,
    tables.REJECTED_TRANSACTIONS,
    tables.MALFORMED_LINES,
    tables.REJECTED_FILES,
    tables.REJECTED_CUSTOMER_DELIVERIES,
    tables.REJECTED_TRANSACTION_DELIVERIES,
    tables.PENDING_DELIVERIES,
    fraud_detection.CATEGORY_CODES,
    fraud_detection.MODEL_REPORT,
    fraud_detection.NEW_PREDICTIONS,
    fraud_detection.FLAG_EXPLANATIONS,
)


def register_views(
    warehouse: Warehouse, view_tables: Sequence[Table] = BATCH_TABLES
) -> list[str]:
    """Register a temporary view for each table that exists and return the view names."""
    existing_tables = [table for table in view_tables if warehouse.has(table)]
    for table in existing_tables:
        df = (
            tables.read_facts(warehouse)
            if table is tables.FACTS
            else warehouse.read(table)
        )
        df.createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]


def run_sql(
    warehouse: Warehouse,
    sql: str,
    parameters: Sequence = (),
    view_tables: Sequence[Table] = BATCH_TABLES,
) -> DataFrame:
    """Run Spark SQL with ``?`` placeholders. Parameters are bound as values, never parsed as SQL.

    The temporary views are dropped once the query is analyzed, so a later query against another
    warehouse in the same session cannot resolve to a stale view.
    """
    views = register_views(warehouse, view_tables)
    try:
        return warehouse.spark.sql(sql, args=list(parameters))
    finally:
        for view in views:
            warehouse.spark.catalog.dropTempView(view)
