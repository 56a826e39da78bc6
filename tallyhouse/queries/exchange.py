"""CSV import and export queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.keys import count_duplicates_by_hash
from tallyhouse.plans import exchange, governance, tables
from tallyhouse.queries.folder import (
    RUN_TIMESTAMP,
    InputFolderSource,
    create_scratch_outbox,
    create_scratch_warehouse,
)
from tallyhouse.sources import csv_files
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.warehouse import COMPACT_PARQUET


def csv_scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer CSV files into typed rows, retaining malformed lines."""
    return csv_files.scan_csv(
        spark, _land(spark, data_dir, "customer_csv"), schemas.CUSTOMER
    ).rows


def csv_scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the transaction CSV files into typed rows, retaining malformed lines."""
    csv_source = _land(spark, data_dir, "transaction_csv")
    return csv_files.scan_csv(spark, csv_source, schemas.TRANSACTION).rows


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the governance job on the CSV files and return the stored fact table."""
    warehouse = create_scratch_warehouse(spark)
    csv_sources = (
        _land(spark, data_dir, archive)
        for archive in ("customer_csv", "transaction_csv")
    )
    governance.govern_csv(warehouse, *csv_sources, run_timestamp=RUN_TIMESTAMP)
    return warehouse.read(tables.FACTS)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both extracts to CSV losslessly and read the customers back."""
    outbox = create_scratch_outbox(spark)
    exchange.export_csv(outbox, *InputFolderSource(spark, data_dir).extracts)
    return outbox.read(exchange.CUSTOMER_CSV)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean data with injected defects and return each distinct transaction's row count."""
    outbox = create_scratch_outbox(spark)
    dirty_extracts = exchange.build_dirty_extracts(
        InputFolderSource(spark, data_dir).star_warehouse()
    )
    exchange.export_csv(outbox, *dirty_extracts)
    parsed = materialize(outbox.read(exchange.TRANSACTION_CSV), **COMPACT_PARQUET)
    row_counts = count_duplicates_by_hash(parsed)
    return row_counts.withColumn("copies", row_counts.copies.cast("int"))


def _land(spark: SparkSession, data_dir: str, archive: str) -> csv_files.CsvSource:
    folder = f"{create_scratch_folder(spark, 'landing')}/{archive}"
    return csv_files.restore_csv_files(read_input(spark, data_dir, archive), folder)
