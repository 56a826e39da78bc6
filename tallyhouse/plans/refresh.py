"""Scheduled full refresh of four layers, each stored in its own folder.

=========  =====================================================================
bronze     the two raw extracts, unchanged
silver     the star schema, quarantine tables, audit history and run log
gold       the star schema with predictions, and the fraud model with its report
reports    the dashboard's JSON reports, each in a subfolder named after it
=========  =====================================================================

Each stage reads only the previous stage's stored output. Its checkpoint is committed atomically
with its tables, or after the reports are published, so a restart never treats partial output as
complete.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.reshape import union_all, union_with_label
from tallyhouse.model.forest import DEFAULT_FOREST, ForestSettings
from tallyhouse.operators.cleaning import DEFAULT_POLICY, CleaningPolicy
from tallyhouse.plans import dashboard, fraud_detection, governance, incremental, tables
from tallyhouse.schemas import UNSCORED
from tallyhouse.sources.inputs import read_audit_history, read_extracts, read_input
from tallyhouse.sources.outbox import Outbox
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Warehouse

STAGES = ("bronze", "silver", "gold", "reports")
CHECKPOINT_KEY = "refresh"

log = logging.getLogger(__name__)


@dataclass
class RefreshPipeline:
    """A resumable refresh of the layers under ``root``.

    ``run_key`` identifies the run, for example by business date: reusing a key resumes the run,
    and a new key starts from scratch. The gold stage trains a random forest unless
    ``use_score_feed`` is set, in which case predictions come from the screening system's feed.
    """

    spark: SparkSession
    input_folder: str
    root: str
    run_key: str
    run_timestamp: datetime | None = None
    use_score_feed: bool = False
    report_names: Sequence[str] = tuple(dashboard.REPORTS)
    policy: CleaningPolicy = DEFAULT_POLICY
    forest: ForestSettings = DEFAULT_FOREST

    def run(self, only: str | None = None) -> None:
        """Run all incomplete stages, or just the stage named by ``only``, even if complete."""
        if only not in (None, *STAGES):
            raise ValueError(f"{only} is not one of the stages {STAGES}")
        attempt = self._begin_attempt()
        steps = (self._land, self._govern, self._score, self._report)
        for stage, step in zip(STAGES, steps, strict=True):
            if stage == only or (only is None and self.completed_by(stage) is None):
                log.info(
                    "refresh %s, attempt %d: running %s", self.run_key, attempt, stage
                )
                step(
                    self.layer(
                        stage,
                        {
                            CHECKPOINT_KEY: {
                                "of": self._basis(stage),
                                "attempt": attempt,
                            }
                        },
                    )
                )

    def layer(
        self, stage: str, commit_metadata: Mapping[str, object] | None = None
    ) -> Warehouse:
        """Return the warehouse that stores a stage's output."""
        return Warehouse(self.spark, f"{self.root}/{stage}", commit_metadata)

    def reports(self) -> Outbox:
        """Return the outbox from which consumers read the reports."""
        return Outbox(self.spark, f"{self.root}/reports")

    def completed_by(self, stage: str) -> int | None:
        """Return the attempt that completed a stage for this run and its current input, or None."""
        checkpoint = self.layer(stage).notes.get(CHECKPOINT_KEY)
        return (
            checkpoint["attempt"]
            if checkpoint and checkpoint["of"] == self._basis(stage)
            else None
        )

    def status(self) -> DataFrame:
        """Read each stage's successful attempt, row count and scored row count from storage."""
        stage_tables = {
            "bronze": [tables.RAW_TRANSACTIONS],
            "silver": [tables.FACTS],
            "gold": [tables.FACTS],
            "reports": [dashboard.report_table(name) for name in self.report_names],
        }

        def summarize_stage(stage: str) -> DataFrame:
            read = (
                self.reports().read
                if stage == "reports"
                else self.layer(stage).read_appended
            )
            df = union_all(map(read, stage_tables[stage]))
            scored_count = count_if(col("fraud_predicted") != UNSCORED)
            return df.agg(
                lit(self.completed_by(stage)).cast("int").alias("attempt"),
                count("*").alias("row_count"),
                lit(
                    scored_count if tables.FACTS in stage_tables[stage] else None
                ).alias("scored_rows"),
            )

        return union_with_label(
            {stage: summarize_stage(stage) for stage in STAGES}, "stage"
        )

    def _begin_attempt(self) -> int:
        attempt_store = Warehouse(self.spark, f"{self.root}/_attempts")
        is_resuming = attempt_store.notes.get("run") == self.run_key
        attempt = attempt_store.notes["attempt"] + 1 if is_resuming else 1
        attempt_store.publish(notes={"run": self.run_key, "attempt": attempt})
        return attempt

    def _basis(self, stage: str) -> dict[str, object]:
        """Return the run key and upstream versions. An upstream rerun invalidates the stage."""
        upstream = STAGES[: STAGES.index(stage)]
        return {
            "run": self.run_key,
            **{name: self.layer(name).version for name in upstream},
        }

    def _land(self, bronze: Warehouse) -> None:
        customers, transactions = read_extracts(self.spark, self.input_folder)
        bronze.publish(
            {tables.RAW_CUSTOMERS: customers, tables.RAW_TRANSACTIONS: transactions}
        )

    @scratch_scope()
    def _govern(self, silver: Warehouse) -> None:
        bronze = self.layer("bronze")
        extracts = bronze.read(tables.RAW_CUSTOMERS), bronze.read(
            tables.RAW_TRANSACTIONS
        )
        history = read_audit_history(self.spark, self.input_folder)
        assessment = governance.assess_quality(*extracts, self.policy)
        governance.load(silver, assessment, self.run_timestamp, history)

    def _score(self, gold: Warehouse) -> None:
        silver = self.layer("silver")
        if self.use_score_feed:
            feed = read_input(self.spark, self.input_folder, "score_feed")
            incremental.write_back_scores(silver, feed, gold)
        else:
            fraud_detection.detect_fraud(silver, gold, self.forest, self.run_timestamp)

    def _report(self, checkpoint_store: Warehouse) -> None:
        dashboard.publish_reports(self.layer("gold"), self.reports(), self.report_names)
        checkpoint_store.publish()
