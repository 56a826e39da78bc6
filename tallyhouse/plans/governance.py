"""Governance job: load two raw extracts into a star schema, quarantine tables and an audit trail.

Each load fully overwrites the star schema and the quarantined extract rows, so it is idempotent
except for the append-only audit history and run log.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from tallyhouse import schemas
from tallyhouse.functions.reshape import combine_single_row_frames, union_with_label
from tallyhouse.model.evaluation import overall_metrics
from tallyhouse.operators import cleaning, constraints, scores, star
from tallyhouse.operators.cleaning import DEFAULT_POLICY, CleaningPolicy
from tallyhouse.operators.rules import RuleSet
from tallyhouse.plans import run_log, tables
from tallyhouse.session import map_concurrently, create_local_dataframe
from tallyhouse.sources import csv_files
from tallyhouse.sources.inputs import (
    conform_to_schema,
    read_audit_history,
    read_extracts,
)
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import COMPACT_PARQUET, Table, Warehouse

TABLE_METRICS = (
    "row_count",
    "missing_cells",
    "duplicate_rows",
    "clean_rows",
    "rejected_rows",
    "pass_rate",
)


@dataclass(frozen=True, eq=False)
class Judged:
    """Validation result for one extract: materialized rule and constraint outcomes, and counts."""

    extract: DataFrame
    rules: RuleSet
    outcomes: DataFrame
    counts: Row

    @classmethod
    def of(cls, extract: DataFrame, rules: RuleSet, outcomes: DataFrame) -> "Judged":
        materialized = materialize(outcomes, **COMPACT_PARQUET)
        return cls(extract, rules, materialized, rules.summary(materialized).first())

    def accepted(self) -> DataFrame:
        return self.rules.accepted(self.outcomes)

    def rejected(self) -> DataFrame:
        return self.rules.rejected(self.outcomes)

    def held_back(self) -> DataFrame:
        return constraints.held_back(self.rules, self.outcomes)


@dataclass(frozen=True, eq=False)
class QualityAssessment:
    """Validation results for both extracts, before loading."""

    customers: Judged
    transactions: Judged

    def facts(self) -> DataFrame:
        return star.to_facts(self.transactions.accepted())

    def metrics(self) -> dict[str, dict[str, float | None]]:
        """Return each extract's profile and pass rate, and each rule's affected row count."""
        results = {"customers": self.customers, "transactions": self.transactions}
        metrics_by_stage = {
            stage: {name: result.counts[name] for name in TABLE_METRICS}
            for stage, result in results.items()
        }
        metrics_by_stage["rules"] = {
            rule_id: result.counts[rule_id]
            for result in results.values()
            for rule_id in result.rules.rule_ids
        }
        return metrics_by_stage


def assess_quality(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> QualityAssessment:
    """Check the schemas, then profile and validate every row without accessing a warehouse."""
    customers = conform_to_schema(raw_customers, schemas.CUSTOMER, "customer extract")
    transactions = conform_to_schema(
        raw_transactions, schemas.TRANSACTION, "transaction extract"
    )
    outcomes = constraints.evaluate_customer_constraints(customers, policy)
    customer_result = Judged.of(customers, cleaning.customer_rules(policy), outcomes)
    outcomes = constraints.evaluate_transaction_constraints(
        customers, transactions, policy, customer_result.outcomes
    )
    return QualityAssessment(
        customer_result, Judged.of(transactions, cleaning.transaction_rules(), outcomes)
    )


def load(
    warehouse: Warehouse,
    assessment: QualityAssessment,
    run_timestamp: datetime | None = None,
    history: DataFrame | None = None,
    unreadable: Mapping[Table, DataFrame] | None = None,
) -> int:
    """Publish the star schema, quarantine tables, audit record and run log; return the run id.

    ``history`` holds external audit records that seed the audit table of a new warehouse.
    ``unreadable`` holds the malformed lines and rejected files of an export.
    """
    run_timestamp = run_timestamp or datetime.now(UTC)
    customers = assessment.customers
    transactions = assessment.transactions
    should_seed_audit = history is not None and not warehouse.has(tables.AUDIT)
    previous_runs = (
        history if should_seed_audit else warehouse.read(tables.AUDIT, missing_ok=True)
    )
    run_id = run_log.next_run_id(previous_runs)
    audit_record = build_audit_record(assessment, run_id, run_timestamp)
    facts = tables.stage_facts(warehouse, assessment.facts(), transactions.extract)
    staged = warehouse.stage_all(
        {
            tables.DIM_CUSTOMER: customers.accepted(),
            tables.DIM_DATE: star.build_date_dimension(facts.rows),
            tables.REJECTED_CUSTOMERS: customers.rejected(),
            tables.REJECTED_TRANSACTIONS: transactions.rejected(),
        }
    )
    metrics = assessment.metrics()
    metrics["load"] = {
        "customers_loaded": customers.counts.accepted_rows,
        "dates_loaded": staged[tables.DIM_DATE].rows.count(),
        "facts_loaded": transactions.counts.accepted_rows,
    }
    unreadable = unreadable or dict.fromkeys(
        (tables.MALFORMED_LINES, tables.REJECTED_FILES)
    )
    warehouse.publish(
        replace={
            **tables.prepare_full_reload(warehouse, facts),
            **staged,
            **unreadable,
        },
        append={
            tables.AUDIT: (
                history.unionByName(audit_record) if should_seed_audit else audit_record
            ),
            tables.RUN_LOG: run_log.log_rows(
                warehouse.spark, run_id, run_timestamp, metrics
            ),
        },
    )
    return run_id


def build_audit_record(
    assessment: QualityAssessment, run_id: int, run_timestamp: datetime
) -> DataFrame:
    """Build one audit row with the raw and clean row counts and pass rates of both extracts."""
    customer_counts = assessment.customers.counts
    transaction_counts = assessment.transactions.counts
    record = (
        run_id,
        run_timestamp,
        customer_counts.row_count,
        customer_counts.clean_rows,
        transaction_counts.row_count,
        transaction_counts.clean_rows,
        customer_counts.pass_rate,
        transaction_counts.pass_rate,
    )
    return create_local_dataframe(
        assessment.customers.outcomes.sparkSession, [record], schemas.AUDIT
    )


@scratch_scope()
def govern_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_timestamp: datetime | None = None,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> Warehouse:
    """Validate a folder of Parquet extracts and load the warehouse at ``output_folder``."""
    warehouse = Warehouse(spark, output_folder)
    assessment = assess_quality(*read_extracts(spark, input_folder), policy)
    load(warehouse, assessment, run_timestamp, read_audit_history(spark, input_folder))
    return warehouse


@scratch_scope()
def govern_csv(
    warehouse: Warehouse,
    customer_files: csv_files.CsvSource,
    transaction_files: csv_files.CsvSource,
    run_timestamp: datetime | None = None,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> int:
    """Validate and load two folders of CSV exports, quarantining unreadable lines and files."""
    scans = {
        "customers": csv_files.scan_csv(
            warehouse.spark, customer_files, schemas.CUSTOMER
        ),
        "transactions": csv_files.scan_csv(
            warehouse.spark, transaction_files, schemas.TRANSACTION
        ),
    }
    # CSV parsing is expensive, so materialize once for both the valid and the malformed lines.
    parsed = map_concurrently(
        warehouse.spark, lambda name: materialize(scans[name].rows), scans
    )
    bad_line = col("bad_line")
    assessment = assess_quality(
        *(df.filter(bad_line.isNull()) for df in parsed.values()), policy
    )
    malformed = union_with_label(parsed, "source").filter(bad_line.isNotNull())
    rejected_files = {name: scan.refused_files for name, scan in scans.items()}
    unreadable = {
        tables.MALFORMED_LINES: malformed.withColumn(
            "reason", csv_files.get_malformed_reason(bad_line)
        ),
        tables.REJECTED_FILES: union_with_label(rejected_files, "source"),
    }
    return load(warehouse, assessment, run_timestamp, unreadable=unreadable)


def strict_load(
    warehouse: Warehouse,
    assessment: QualityAssessment,
    run_timestamp: datetime | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Load only if no clean row violates a constraint; otherwise leave the warehouse unchanged.

    Returns the number of bad rows per table and violation, and whether the load was ``published``.
    """
    violation_counts = constraints.count_violations(
        assessment.customers.held_back(), assessment.transactions.held_back()
    )
    count_rows = violation_counts.collect()
    is_valid = not any(row.bad_rows for row in count_rows)
    if is_valid:
        load(warehouse, assessment, run_timestamp, history)
    report_df = create_local_dataframe(
        warehouse.spark, count_rows, violation_counts.schema
    )
    return report_df.withColumn("published", lit(is_valid))


@scratch_scope()
def load_star_only(
    warehouse: Warehouse,
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> None:
    """Publish the star schema without quarantine or audit tables, e.g. for an analyst sandbox."""
    customers, facts = star.build_customers_and_facts(
        raw_customers, raw_transactions, policy
    )
    staged_facts = tables.stage_facts(warehouse, facts, raw_transactions)
    dimensions = {
        tables.DIM_CUSTOMER: customers,
        tables.DIM_DATE: star.build_date_dimension(staged_facts.rows),
    }
    warehouse.publish(
        replace=tables.prepare_full_reload(warehouse, staged_facts) | dimensions
    )


def log_run_metrics(
    warehouse: Warehouse,
    assessment: QualityAssessment,
    score_feed: DataFrame,
    run_id: int,
) -> None:
    """Log data quality and scoring metrics without loading the extracts."""
    scored = scores.apply_predictions(
        assessment.facts(), scores.get_current_predictions(score_feed)
    )
    metrics = assessment.metrics() | {
        "scoring": overall_metrics(scored).first().asDict()
    }
    log_entries = run_log.log_rows(warehouse.spark, run_id, datetime.now(UTC), metrics)
    warehouse.publish(append={tables.RUN_LOG: log_entries})


def count_loaded_rows(warehouse: Warehouse) -> list[DataFrame]:
    """Return the row counts of the three star schema tables as single-row DataFrames."""
    star_tables = {
        "customers_loaded": tables.DIM_CUSTOMER,
        "dates_loaded": tables.DIM_DATE,
        "facts_loaded": tables.FACTS,
    }
    return [
        warehouse.read(table).agg(count("*").alias(name))
        for name, table in star_tables.items()
    ]


def read_last_load_summary(warehouse: Warehouse) -> DataFrame:
    """Read the latest audit record and the star schema row counts from storage as a single row."""
    latest_audit = warehouse.read(tables.AUDIT).orderBy(desc("run_id")).limit(1)
    return combine_single_row_frames(latest_audit, *count_loaded_rows(warehouse))
