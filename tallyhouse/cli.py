"""Command-line interface: run ``python -m tallyhouse <command> ...`` or spark-submit this file."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import tallyhouse
from tallyhouse.model.forest import ForestSettings
from tallyhouse.plans import (
    analyst_sql,
    dashboard,
    exchange,
    fraud_detection,
    governance,
    incremental,
    tables,
)
from tallyhouse.plans.refresh import STAGES, RefreshPipeline
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.session import build_session, configure_shuffle_partitions
from tallyhouse.sources.csv_files import CsvSource
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import (
    SchemaMismatch,
    read_audit_history,
    read_validated_input,
    read_extracts,
)
from tallyhouse.sources.outbox import Outbox
from tallyhouse.sources.warehouse import MissingTable, Table, Warehouse, WriteConflict
from tallyhouse.streaming.catalog import STREAM_JOBS, STREAM_TABLES

EXIT_FAILED = 1
EXIT_REFUSED = 3

FOLDER_HELP = {
    "input": "folder of input tables, each named <table>.parquet",
    "warehouse": "folder of the warehouse",
    "output": "folder to publish into",
    "customers": "folder of customer CSV files",
    "transactions": "folder of transaction CSV files",
}


def govern(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Clean the Parquet extracts and load the star schema."""
    if not args.strict:
        warehouse = governance.govern_folder(spark, args.input, args.warehouse)
        return _show(governance.read_last_load_summary(warehouse))
    findings = governance.strict_load(
        Warehouse(spark, args.warehouse),
        governance.assess_quality(*read_extracts(spark, args.input)),
        history=read_audit_history(spark, args.input),
    )
    _show(findings)
    return None if findings.first().published else EXIT_REFUSED


def govern_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the customer and transaction CSV exports and load the star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    folders = (args.customers, args.transactions)
    options = {"multiline": args.multiline, "by_header": not args.by_position}
    governance.govern_csv(
        warehouse, *(CsvSource(folder, **options) for folder in folders)
    )
    _show(governance.read_last_load_summary(warehouse))
    if not (rejected_files := warehouse.read(tables.REJECTED_FILES)).isEmpty():
        _show(rejected_files)


def detect_fraud(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the random forest fraud model on a warehouse and write its predictions back."""
    warehouse = Warehouse(spark, args.warehouse)
    fraud_detection.detect_fraud(warehouse, settings=_build_forest_settings(args))
    warehouse.read(fraud_detection.MODEL_REPORT).show(truncate=False, vertical=True)


def explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store per-feature contributions to the fraud probability of each flagged transaction."""
    _show(fraud_detection.explain_stored_flags(Warehouse(spark, args.warehouse)))


def publish_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the seven dashboard reports as JSON."""
    target = Outbox(spark, args.output)
    dashboard.publish_reports(Warehouse(spark, args.warehouse), target)
    _print_table_paths(target, map(dashboard.report_table, dashboard.REPORTS))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the full refresh, from the extracts to the reports."""
    options = {
        "use_score_feed": args.use_score_feed,
        "forest": _build_forest_settings(args),
    }
    job = RefreshPipeline(spark, args.input, args.output, args.run_key, **options)
    job.run(only=args.stage)
    _show(job.status())


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the extracts as CSV together with a warehouse's reports as JSON."""
    target = Outbox(spark, args.output)
    warehouse = Warehouse(spark, args.warehouse)
    extracts = read_extracts(spark, args.input)
    _print_table_paths(target, exchange.publish_outputs(target, warehouse, *extracts))


def apply_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one run's customer, transaction and score feeds together."""
    names = ("customer_feed", "transaction_feed", "score_feed")
    feeds = {name: read_validated_input(spark, args.input, name) for name in names}
    incremental.apply_deliveries(
        Warehouse(spark, args.warehouse), **feeds, run_no=args.run_no
    )


def append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the transaction feed's new transactions to the facts."""
    feed = read_validated_input(spark, args.input, "transaction_feed")
    incremental.append_transactions(Warehouse(spark, args.warehouse), feed)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the transaction feed's new and corrected transactions into the facts."""
    feed = read_validated_input(spark, args.input, "transaction_feed")
    incremental.merge_transactions(Warehouse(spark, args.warehouse), feed)


def upsert_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the customer feed into the customer dimension."""
    feed = read_validated_input(spark, args.input, "customer_feed")
    incremental.upsert_customers(Warehouse(spark, args.warehouse), feed)


def write_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the fact table's predictions from the score feed."""
    feed = read_validated_input(spark, args.input, "score_feed")
    incremental.write_back_scores(Warehouse(spark, args.warehouse), feed)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the saved model's predictions for feed transactions not yet in the fact table."""
    feed = read_validated_input(spark, args.input, "transaction_feed")
    _show(
        fraud_detection.score_new_transactions(Warehouse(spark, args.warehouse), feed)
    )


def replay_orphans(spark: SparkSession, args: argparse.Namespace) -> None:
    """Readmit quarantined transactions whose customer is now known."""
    print(
        f"readmitted {incremental.replay_orphans(Warehouse(spark, args.warehouse)).count()}"
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a loaded warehouse, resuming from its last checkpoint."""
    job = STREAM_JOBS[args.job](Warehouse(spark, args.warehouse))
    job.start(args.input, args.every).awaitTermination()
    _show(job.result())


def export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw extracts as CSV."""
    target = Outbox(spark, args.output)
    exchange.export_csv(target, *read_extracts(spark, args.input))
    _print_table_paths(target, (exchange.CUSTOMER_CSV, exchange.TRANSACTION_CSV))


def plant_defects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a warehouse's data as CSV extracts with defects injected at known rates."""
    target = Outbox(spark, args.output)
    exchange.export_csv(
        target, *exchange.build_dirty_extracts(Warehouse(spark, args.warehouse))
    )
    _print_table_paths(target, (exchange.CUSTOMER_CSV, exchange.TRANSACTION_CSV))


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against a warehouse's tables, binding a value to each ? placeholder."""
    warehouse = Warehouse(spark, args.warehouse)
    exposed_tables = (*analyst_sql.BATCH_TABLES, *STREAM_TABLES)
    _save_or_show(
        analyst_sql.run_sql(warehouse, args.text, args.values, exposed_tables), args
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query. Star schema queries also accept a warehouse as input."""
    _save_or_show(QUERIES[args.name](spark, args.input), args)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the data appended to a warehouse's tables to speed up reads."""
    incremental.compact(Warehouse(spark, args.warehouse))


def list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a warehouse's latest version no longer references."""
    for folder in Warehouse(spark, args.warehouse).unlisted_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=tallyhouse.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for folder in folders:
            sub.add_argument(
                f"--{folder}", required=True, metavar="DIR", help=FOLDER_HELP[folder]
            )
        return sub

    add_command("govern", govern, "input", "warehouse").add_argument(
        "--strict",
        action="store_true",
        help="load nothing if a key or name constraint is broken",
    )

    sub = add_command(
        "govern-csv", govern_csv, "customers", "transactions", "warehouse"
    )
    sub.add_argument(
        "--multiline", action="store_true", help="allow line breaks inside quotes"
    )
    sub.add_argument(
        "--by-position", action="store_true", help="take columns in declared order"
    )

    _add_forest_options(add_command("detect-fraud", detect_fraud, "warehouse"))
    add_command("explain", explain, "warehouse")
    add_command("dashboard", publish_dashboard, "warehouse", "output")
    add_command("publish", publish, "input", "warehouse", "output")

    sub = add_command("refresh", refresh, "input", "output")
    _add_forest_options(sub)
    today = datetime.now(UTC).date().isoformat()
    sub.add_argument(
        "--run-key", default=today, help="the same key resumes a run (default: today)"
    )
    sub.add_argument(
        "--stage", choices=STAGES, help="run only this stage, even if it is complete"
    )
    sub.add_argument(
        "--use-score-feed", action="store_true", help="score without training"
    )

    add_command("apply-feeds", apply_feeds, "input", "warehouse").add_argument(
        "--run-no",
        type=int,
        required=True,
        help="recorded on the facts that this run adds",
    )
    add_command("append", append, "input", "warehouse")
    add_command("merge", merge, "input", "warehouse")
    add_command("upsert-customers", upsert_customers, "input", "warehouse")
    add_command("write-back", write_back, "input", "warehouse")
    add_command("score", score, "input", "warehouse")
    add_command("replay-orphans", replay_orphans, "warehouse")

    sub = add_command("stream", stream, "input", "warehouse")
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )

    add_command("export-csv", export_csv, "input", "output")
    add_command("plant-defects", plant_defects, "warehouse", "output")
    add_command("compact", compact, "warehouse")
    add_command("list-unused", list_unused, "warehouse")

    sql_cmd = add_command("sql", sql, "warehouse")
    sql_cmd.add_argument("text")
    sql_cmd.add_argument(
        "values", nargs="*", type=_value, help="JSON values, or else plain text"
    )

    query_cmd = add_command("query", query, "input")
    query_cmd.add_argument("name", choices=QUERIES, metavar="name")
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name:28} {q.__doc__}" for name, q in QUERIES.items()
    )

    for sub in (sql_cmd, query_cmd):
        sub.add_argument(
            "--save", metavar="DIR", help="write all rows to this new folder"
        )
        sub.add_argument("--format", choices=("parquet", "json"), default="parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session()
    configure_shuffle_partitions(spark, _get_input_bytes(spark, args))
    try:
        return args.run(spark, args) or 0
    except (SchemaMismatch, MissingTable, WriteConflict, AnalysisException) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return EXIT_FAILED


def _add_forest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--trees", type=int, default=ForestSettings.trees)
    parser.add_argument("--depth", type=int, default=ForestSettings.depth)
    parser.add_argument(
        "--max-training-rows",
        type=int,
        default=ForestSettings.max_training_rows,
        help="fit on a stratified draw of at most this many rows (default: %(default)s)",
    )


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        args.trees, args.depth, max_training_rows=args.max_training_rows
    )


def _get_input_bytes(spark: SparkSession, args: argparse.Namespace) -> int:
    """Return a command's input size in bytes. For a warehouse, count only its current facts."""
    paths = [
        path
        for name, path in vars(args).items()
        if name in FOLDER_HELP and name != "output"
    ]
    inputs = (Warehouse(spark, path).folders(tables.FACTS) or [path] for path in paths)
    return sum(
        Folder(spark, folder).size_bytes() for folders in inputs for folder in folders
    )


def _value(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)


def _print_table_paths(target: Outbox, published_tables: Iterable[Table]) -> None:
    for table in published_tables:
        print(table.name, target.address(table), sep="\t")


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.save(args.save, args.format)
    else:
        _show(df)


if __name__ == "__main__":
    sys.exit(main())
