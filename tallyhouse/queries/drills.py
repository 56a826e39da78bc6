"""Operational drills that check job idempotency and failure recovery on real extracts."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import NumericType

from tallyhouse.functions import money
from tallyhouse.functions.reshape import combine_single_row_frames, union_with_label
from tallyhouse.plans import exchange, governance, incremental, tables
from tallyhouse.plans.refresh import RefreshPipeline
from tallyhouse.queries.folder import (
    RUN_TIMESTAMP,
    InputFolderSource,
    create_scratch_outbox,
    create_scratch_warehouse,
)
from tallyhouse.sources.outbox import Outbox
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.warehouse import StagedWrite, Table, Warehouse

RERUN_SOURCES = ("transaction_feed", "raw_transactions", "raw_transactions")


class SimulatedOutage(RuntimeError):
    """Raised to simulate an application crash."""


class FailingWarehouse(Warehouse):
    """A warehouse that fails after staging files but before publishing them."""

    def stage(
        self, table: Table, rows: DataFrame, partitioned: bool = False
    ) -> StagedWrite:
        raise SimulatedOutage(
            f"stopped after writing {super().stage(table, rows, partitioned).folder}"
        )


class RefreshFailingInGold(RefreshPipeline):
    """A refresh pipeline that fails while writing the scored facts to the gold layer."""

    def layer(self, stage: str, stamp: Mapping[str, object] | None = None) -> Warehouse:
        layer = super().layer(stage, stamp)
        return (
            FailingWarehouse(self.spark, layer.root, stamp)
            if stage == "gold"
            else layer
        )


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a refresh during scoring, resume it and return which attempt completed each stage."""
    args = (
        spark,
        data_dir,
        create_scratch_folder(spark, "layers"),
        "recovery drill",
        RUN_TIMESTAMP,
    )
    options = {"use_score_feed": True, "report_names": ["fraud_by_type"]}
    with suppress(SimulatedOutage):
        RefreshFailingInGold(*args, **options).run()
    resumed = RefreshPipeline(*args, **options)
    resumed.run()
    return resumed.status()


def warehouse_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from the feed, then twice from the extract, and summarize each load.

    The second load shows that stale rows are removed, and the third that reruns are idempotent.
    """
    inputs = InputFolderSource(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    audit_history = inputs.read("governance_audit")
    run_summaries = {}
    for run_no, source in enumerate(RERUN_SOURCES, start=1):
        assessment = governance.assess_quality(
            inputs.raw_customers, inputs.read(source)
        )
        governance.load(warehouse, assessment, RUN_TIMESTAMP, audit_history)
        audit = warehouse.read(tables.AUDIT)
        facts = warehouse.read(tables.FACTS)
        run_summaries[run_no] = combine_single_row_frames(
            audit.agg(F.max("run_id").alias("run_id")),
            *governance.count_loaded_rows(warehouse),
            audit.agg(count("*").alias("audit_rows")),
            facts.agg(money.total(col("amount")).alias("total_amount")),
        )
    return union_with_label(run_summaries, "run_no")


def publish_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two refreshes to the same folder and summarize the outputs after each."""
    inputs = InputFolderSource(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    outbox = create_scratch_outbox(spark)
    run_summaries = {}
    for run_no, source in enumerate(RERUN_SOURCES[:2], start=1):
        extracts = inputs.raw_customers, inputs.read(source)
        governance.load(
            warehouse, governance.assess_quality(*extracts), RUN_TIMESTAMP, inputs.audit
        )
        scored_warehouse = create_scratch_warehouse(spark)
        incremental.write_back_scores(
            warehouse, inputs.read("score_feed"), scored_warehouse
        )
        outputs = exchange.publish_outputs(outbox, scored_warehouse, *extracts)
        output_summaries = {
            table.name: _summarize_output(outbox, table) for table in outputs
        }
        run_summaries[run_no] = materialize(
            union_with_label(output_summaries, "output")
        )
    return union_with_label(run_summaries, "run_no")


def _summarize_output(outbox: Outbox, table: Table) -> DataFrame:
    """Return an output's path, row count and control total (sum of its last numeric column)."""
    *_, control_column = (
        column.name
        for column in table.schema
        if isinstance(column.dataType, NumericType)
    )
    return outbox.read(table).agg(
        lit(outbox.address(table).removeprefix(f"{outbox.root}/")).alias("address"),
        count("*").alias("records"),
        zeroifnull(F.sum(control_column)).cast("double").alias("control_total"),
    )
