"""Read the Parquet tables from the bank's source systems using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.sources.folders import Folder

INPUT_SCHEMAS = {
    "raw_customers": schemas.CUSTOMER,
    "raw_transactions": schemas.TRANSACTION,
    "customer_csv": schemas.CSV_LINE,
    "transaction_csv": schemas.CSV_LINE,
    "customer_feed": schemas.CUSTOMER_DELIVERY,
    "transaction_feed": schemas.TRANSACTION_DELIVERY,
    "score_feed": schemas.SCORE,
    "governance_audit": schemas.AUDIT,
}

BATCH_BYTES = 32 * 2**30


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def conform_to_schema(
    df: DataFrame, expected_schema: StructType, name: str
) -> DataFrame:
    """Validate ``df`` and select the expected columns in schema order, dropping any extras."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")
    return df.to(expected_schema)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or folder) without validating its schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_validated_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and validate an input. Raise on missing columns, which :func:`read_input` nulls."""
    return conform_to_schema(
        spark.read.parquet(f"{folder}/{name}.parquet"), INPUT_SCHEMAS[name], name
    )


def read_extracts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw customer and transaction extracts and validate their schemas."""
    customers_df = read_validated_input(spark, folder, "raw_customers")
    return customers_df, read_validated_input(spark, folder, "raw_transactions")


def stream_input(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a feed as a file stream, processing any backlog in micro-batches of ``batch_bytes``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob so the path can match either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def read_audit_history(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read a legacy system's audit records, or return None if the folder has none."""
    has_history = Folder(spark, folder).exists("governance_audit.parquet")
    return read_input(spark, folder, "governance_audit") if has_history else None
