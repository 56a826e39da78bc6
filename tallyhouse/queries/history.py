"""Customer history (SCD Type 2) and point-in-time transaction features."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import history
from tallyhouse.plans import tables
from tallyhouse.queries.folder import (
    InputFolderSource,
    open_source,
    write_and_read_back,
)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each customer with its validity period."""
    inputs = InputFolderSource(spark, data_dir)
    versions = history.build_customer_history(
        inputs.customers, inputs.read("customer_feed")
    )
    return write_and_read_back(tables.CUSTOMER_HISTORY, versions)


def customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed transaction to its customer's features as of the time it was sent."""
    feed = InputFolderSource(spark, data_dir).read("transaction_feed")
    return history.customer_as_of(feed, customer_history(spark, data_dir))


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-fact velocity, amount ratio, recency and new-branch flag from customer history."""
    return history.behaviour_features(open_source(spark, data_dir).facts())
