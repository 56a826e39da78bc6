"""Data sources and scratch storage helpers shared by the queries."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators import scores, star
from tallyhouse.plans import tables
from tallyhouse.plans.governance import load_star_only
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.outbox import Outbox
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.warehouse import Table, Warehouse

# Scheduled time of the nightly run after the extracts' last business day.
RUN_TIMESTAMP = datetime(2024, 7, 1, 2, tzinfo=UTC)


class StarSchemaSource(Protocol):
    """Read interface for analytical queries, independent of the underlying storage."""

    @property
    def audit(self) -> DataFrame:
        """The audit records of all governance runs."""

    @property
    def customers(self) -> DataFrame:
        """The customer dimension."""

    def facts(self, with_customer: bool = False, scored: bool = False) -> DataFrame:
        """Return all facts, optionally with customer attributes and predictions."""


@dataclass
class WarehouseSource:
    """A source backed by stored warehouse tables."""

    warehouse: Warehouse

    @property
    def audit(self) -> DataFrame:
        return self.warehouse.read(tables.AUDIT, missing_ok=True)

    @property
    def customers(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_CUSTOMER)

    def facts(self, with_customer: bool = False, scored: bool = False) -> DataFrame:
        """Read the stored facts with any written-back predictions, regardless of ``scored``."""
        facts = tables.read_facts(self.warehouse)
        return star.with_customer(facts, self.customers) if with_customer else facts


@dataclass
class InputFolderSource:
    """A source that derives the star schema on demand from a folder of input tables."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.path, name)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.read("raw_customers")

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return self.read("raw_transactions")

    @property
    def extracts(self) -> tuple[DataFrame, DataFrame]:
        return self.raw_customers, self.raw_transactions

    @property
    def audit(self) -> DataFrame:
        return self.read("governance_audit")

    @cached_property
    def customers(self) -> DataFrame:
        return star.build_customer_dimension(self.raw_customers)

    def facts(self, with_customer: bool = False, scored: bool = False) -> DataFrame:
        """Build facts from the extracts. Scored facts include their current ``risk_score``."""
        if not (with_customer or scored):
            return star.build_facts(*self.extracts).to(schemas.FACT)
        facts = star.build_enriched_facts(*self.extracts)
        if not with_customer:
            facts = facts.to(schemas.FACT)
        if scored:
            predictions = scores.get_current_predictions(self.read("score_feed"))
            facts = scores.apply_predictions(facts, predictions)
        return facts

    def customer_warehouse(self) -> Warehouse:
        """Create a scratch warehouse containing only the customer dimension."""
        warehouse = create_scratch_warehouse(self.spark)
        warehouse.publish(replace={tables.DIM_CUSTOMER: self.customers})
        return warehouse

    def star_warehouse(self) -> Warehouse:
        """Create a scratch warehouse containing the star schema."""
        warehouse = create_scratch_warehouse(self.spark)
        load_star_only(warehouse, *self.extracts)
        return warehouse


def open_source(spark: SparkSession, path: str) -> StarSchemaSource:
    """Open ``path`` as a warehouse if one exists there, otherwise as an input folder."""
    warehouse = Warehouse(spark, path)
    return (
        WarehouseSource(warehouse)
        if warehouse.version
        else InputFolderSource(spark, path)
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_scratch_outbox(spark: SparkSession) -> Outbox:
    """Create an empty outbox in the shared scratch folder."""
    return Outbox(spark, create_scratch_folder(spark, "outputs"))


def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Write ``df`` to ``table`` in a scratch warehouse and read it back."""
    warehouse = create_scratch_warehouse(df.sparkSession)
    warehouse.publish(replace={table: df})
    return warehouse.read(table)
