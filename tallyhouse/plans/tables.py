"""Warehouse table definitions and fact table helpers for the batch jobs."""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DataType

from tallyhouse import schemas
from tallyhouse.operators import deliveries, scores
from tallyhouse.operators.joins import prefilter_by_changed_keys
from tallyhouse.schemas import INT, TEXT, TIMESTAMP, UNSCORED, schema
from tallyhouse.session import estimate_size_bytes
from tallyhouse.sources.csv_files import REJECTED_FILE
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.warehouse import StagedWrite, Table, Warehouse

# Minimum size for partitioning facts by date. Below it, daily partitions produce small files.
PARTITION_SETTING = "spark.tallyhouse.partitionFactsFromBytes"
PARTITION_THRESHOLD_BYTES = 16 * 2**30

# An update that affects more date partitions than this rewrites the whole fact table.
MAX_REWRITE_PARTITIONS = 1_000

RAW_CUSTOMERS = Table("raw_customers", schemas.CUSTOMER)
RAW_TRANSACTIONS = Table("raw_transactions", schemas.TRANSACTION)

DIM_CUSTOMER = Table("dim_customer", schemas.CUSTOMER)
DIM_DATE = Table("dim_date", schemas.CALENDAR)
FACTS = Table("fact_transactions", schemas.FACT, partition_by="date_id")
CUSTOMER_HISTORY = Table(
    "customer_history",
    schema(schemas.CUSTOMER, version_no=INT, valid_from=TIMESTAMP, valid_to=TIMESTAMP),
)

AUDIT = Table("governance_audit", schemas.AUDIT)
RUN_LOG = Table("run_log", schemas.RUN_LOG)

# Quarantine tables: data rejected from the extracts and feeds, with the rejection reason.
REJECTED_CUSTOMERS = Table("rejected_customers", schema(schemas.CUSTOMER, rule_id=TEXT))
REJECTED_TRANSACTIONS = Table(
    "rejected_transactions", schema(schemas.TRANSACTION, rule_id=TEXT)
)
MALFORMED_LINES = Table(
    "malformed_lines", schema(source=TEXT, bad_line=TEXT, reason=TEXT)
)
REJECTED_FILES = Table("refused_files", schema(schema(source=TEXT), REJECTED_FILE))
REJECTED_CUSTOMER_DELIVERIES = Table(
    "rejected_customer_deliveries", schema(schemas.CUSTOMER_DELIVERY, rule_id=TEXT)
)
REJECTED_TRANSACTION_DELIVERIES = Table(
    "rejected_transaction_deliveries",
    schema(schemas.TRANSACTION_DELIVERY, rule_id=TEXT),
)

# Feed state, kept so that a late-arriving older record can't overwrite a newer one.
CUSTOMER_DELIVERIES = Ledger(
    "customer_deliveries",
    schemas.CUSTOMER_DELIVERY,
    keys=["customer_id"],
    order=deliveries.DELIVERY_PRECEDENCE,
)
FACT_VERSIONS = Table(
    "fact_versions",
    deliveries.FACT_VERSION_SCHEMA,
    resolve=deliveries.distinct_versions,
    range_by=["transaction_id", "delivery_id"],
)
SCORES = Ledger(
    "current_scores", schemas.SCORE, ["transaction_id"], scores.SCORE_PRECEDENCE
)

# Valid transaction deliveries waiting for a late-arriving customer.
PENDING_DELIVERIES = Table("waiting_deliveries", schemas.TRANSACTION_DELIVERY)

# Scores that are in effect but not yet merged into the stored facts.
PENDING_SCORES = Table("pending_scores", schemas.SCORE, resolve=scores.current_scores)


class StagedFactUpdate(NamedTuple):
    """A staged fact table update: the writes to publish, and the rewritten and untouched rows."""

    replace: dict
    append: dict
    rewritten: DataFrame
    untouched: DataFrame


def read_facts(warehouse: Warehouse, table: Table = FACTS) -> DataFrame:
    """Read the fact table as exposed to jobs and analysts, merging pending scores on read."""
    facts = warehouse.read(table)
    if not warehouse.has(PENDING_SCORES):
        return facts
    predictions = scores.get_current_predictions(
        warehouse.read_appended(PENDING_SCORES)
    )
    return scores.apply_predictions(facts, predictions).select(*facts.columns)


def stage_facts(
    target: Warehouse, facts: DataFrame, source: DataFrame, table: Table = FACTS
) -> StagedWrite:
    """Stage the facts, partitioned by date if their stored ``source`` table is large.

    Partition pruning then lets a query for one quarter scan only that quarter, even when it
    filters through a join to the date dimension.
    """
    return target.stage(table, facts, partitioned=_should_partition(source))


def prepare_fact_overwrite(facts: StagedWrite) -> dict[Table, StagedWrite | None]:
    """Return the replacements that overwrite the fact table and clear superseded pending scores."""
    return {FACTS: facts, PENDING_SCORES: None}


def prepare_full_reload(warehouse: Warehouse, facts: StagedWrite) -> dict:
    """Return the table replacements needed to publish the facts of a full load.

    A full load resets the delivery state. The scorer does not resend scores, so they are retained,
    except for facts changed by this load or by an earlier correction.
    """
    cleared_tables = dict.fromkeys(
        (CUSTOMER_DELIVERIES.table, FACT_VERSIONS, PENDING_DELIVERIES)
    )
    replacements = prepare_fact_overwrite(facts) | cleared_tables
    if warehouse.has(SCORES.table) and warehouse.has(FACTS):
        key = "transaction_id"
        values = struct(*deliveries.FACT_VALUES_SCHEMA.names)
        joined = read_facts(warehouse).join(
            facts.rows.select(key, values.alias("reloaded")), key
        )
        invalidated = joined.filter(
            (values != col("reloaded")) | (col("fraud_predicted") == UNSCORED)
        )
        replacements[PENDING_SCORES] = warehouse.read(SCORES.table).join(
            invalidated, key, "anti"
        )
    return replacements


def stage_fact_update(
    warehouse: Warehouse,
    changes: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: Table = FACTS,
) -> StagedFactUpdate:
    """Apply ``transform`` to the stored facts and stage the result.

    ``transform`` must affect only the transactions in ``changes``. For a large table, only the
    date partitions that contain a changed id before or after the update are rewritten.
    """
    stored_facts = warehouse.read(FACTS)
    facts = read_facts(warehouse, table)
    dates = (
        _find_affected_dates(stored_facts, changes)
        if _should_partition(stored_facts)
        else None
    )
    if dates is None:
        full_write = stage_facts(warehouse, transform(facts), stored_facts, table)
        return StagedFactUpdate(
            prepare_fact_overwrite(full_write), {}, full_write.rows, facts.limit(0)
        )

    is_affected = col("date_id").cast("string").isin(dates)
    partition_write = replace(
        warehouse.stage(table, transform(facts.filter(is_affected)), True),
        supersedes=dates,
    )
    replacements = {}
    if warehouse.has(PENDING_SCORES):
        pending = warehouse.read(PENDING_SCORES)
        replacements[PENDING_SCORES] = pending.join(
            partition_write.rows, "transaction_id", "anti"
        )
    return StagedFactUpdate(
        replacements,
        {FACTS: partition_write},
        partition_write.rows,
        facts.filter(~is_affected),
    )


def get_related_tables(
    warehouse: Warehouse, target: Warehouse
) -> dict[Table, DataFrame]:
    """Return the dimension and audit tables to copy with the facts to a separate ``target``."""
    if target is warehouse:
        return {}
    return {
        t: warehouse.read(t)
        for t in (DIM_CUSTOMER, DIM_DATE, AUDIT)
        if warehouse.has(t)
    }


def extend_table_schema(table: Table, column: str, data_type: DataType = TEXT) -> Table:
    """Return a definition of the same table with an extra column that other readers don't see.

    Jobs that rewrite a table use this column to record how each row was processed.
    """
    return replace(table, schema=schema(table.schema, **{column: data_type}))


def _should_partition(df: DataFrame) -> bool:
    threshold = df.sparkSession.conf.get(
        PARTITION_SETTING, str(PARTITION_THRESHOLD_BYTES)
    )
    return estimate_size_bytes(df) >= int(threshold)


def _find_affected_dates(facts: DataFrame, changes: DataFrame) -> list[str] | None:
    candidates = prefilter_by_changed_keys(
        facts.select("transaction_id", "date_id"), changes, "transaction_id"
    )
    dates = candidates.join(changes, "transaction_id", "semi").select("date_id")
    if "date_id" in changes.columns:
        dates = dates.union(changes.select("date_id").dropna())
    rows = (
        dates.select(col("date_id").cast("string"))
        .distinct()
        .take(MAX_REWRITE_PARTITIONS + 1)
    )
    return (
        sorted(date_id for (date_id,) in rows)
        if len(rows) <= MAX_REWRITE_PARTITIONS
        else None
    )
