"""Reporting job that publishes the seven dashboard reports as JSON records."""

from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import NumericType, StructType

from tallyhouse import schemas
from tallyhouse.functions.reshape import combine_single_row_frames, union_with_label
from tallyhouse.operators import reports
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.plans import tables
from tallyhouse.schemas import DOUBLE, LONG, TEXT, schema
from tallyhouse.sources.outbox import Outbox
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Table, Warehouse

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


class Report(NamedTuple):
    """A report definition: source table, transformation and output schema."""

    source: Table
    compute: Callable[[DataFrame], DataFrame]
    columns: StructType


REPORTS = {
    "monthly_volume": Report(
        tables.FACTS,
        reports.monthly_volume,
        schema(month_label=TEXT, deposits=DOUBLE, withdrawals=DOUBLE),
    ),
    "account_distribution": Report(
        tables.DIM_CUSTOMER,
        reports.account_distribution,
        schema(account_type=TEXT, count=LONG),
    ),
    "top_branches": Report(
        tables.FACTS,
        reports.top_branches,
        schema(branch_id=TEXT, tx_count=LONG, total_volume=DOUBLE, volume_label=TEXT),
    ),
    "fraud_stats": Report(
        tables.FACTS,
        reports.fraud_stats,
        schema(
            actual_fraud=LONG,
            predicted_fraud=LONG,
            total_transactions=LONG,
            fraud_rate_pct=DOUBLE,
        ),
    ),
    "fraud_by_type": Report(
        tables.FACTS,
        reports.fraud_by_type,
        schema(transaction_type=TEXT, predicted_fraud=LONG),
    ),
    "credit_distribution": Report(
        tables.DIM_CUSTOMER,
        reports.credit_distribution,
        schema(score_band=TEXT, customer_count=LONG),
    ),
    "latest_audit": Report(
        tables.AUDIT,
        reports.latest_audit,
        schema(schemas.AUDIT_METRICS, run_timestamp=schemas.TIMESTAMP),
    ),
}


def report_table(name: str) -> Table:
    """Return a report's table definition: JSON Lines in report order, including null fields."""
    return Table(name, REPORTS[name].columns, format="json", options=JSON_OPTIONS)


@scratch_scope()
def publish_reports(
    warehouse: Warehouse, target: Outbox, names: Iterable[str] = tuple(REPORTS)
) -> None:
    """Compute the reports and overwrite them in ``target``."""
    target.publish(compute_reports(warehouse, names))


def compute_reports(
    warehouse: Warehouse, names: Iterable[str] = tuple(REPORTS)
) -> dict[Table, DataFrame]:
    """Compute the reports from one warehouse snapshot, scanning the fact table only once."""

    @cache
    def read_source(table: Table) -> DataFrame:
        if table is tables.FACTS:
            return materialize(reports.summarize(tables.read_facts(warehouse)))
        return warehouse.read(table)

    return {
        report_table(n): REPORTS[n].compute(read_source(REPORTS[n].source))
        for n in names
    }


def read_published_metrics(target: Outbox) -> DataFrame:
    """Unpivot the published reports' numeric fields to (report, position, label, field, value)."""
    records = union_with_label(
        {name: _read_report_records(target, name) for name in REPORTS}, "report"
    )
    numbered = add_running_totals(
        records, ["report"], col("place"), {"position": lit(1)}
    )
    metrics = explode("figures").alias("field", "value")
    return numbered.select("report", col("position").cast("int"), "label", metrics)


def headline(target: Outbox) -> DataFrame:
    """Return one row of data quality and fraud metrics from the published reports."""
    audit, fraud = (
        target.read(report_table(name)) for name in ("latest_audit", "fraud_stats")
    )
    return combine_single_row_frames(
        audit.select("raw_transactions", "clean_transactions", "tx_pass_rate"),
        fraud.select(
            "total_transactions", "actual_fraud", "predicted_fraud", "fraud_rate_pct"
        ),
    )


def _read_report_records(target: Outbox, name: str) -> DataFrame:
    columns = REPORTS[name].columns
    label = (
        col(columns[0].name) if columns[0].dataType == TEXT else lit(None).cast(TEXT)
    )
    numeric_cols = [
        column.name for column in columns if isinstance(column.dataType, NumericType)
    ]
    sort_key = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    metrics = map_from_arrays(
        lit(numeric_cols), array(*(col(c).cast(DOUBLE) for c in numeric_cols))
    )
    return target.read(report_table(name)).select(
        sort_key.alias("place"), label.alias("label"), metrics.alias("figures")
    )
