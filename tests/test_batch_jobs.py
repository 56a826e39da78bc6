"""Test the output that batch jobs persist, and that the jobs can be rerun and resumed."""

import json
from datetime import date

import pytest
from tallyhouse.plans import analyst_sql, dashboard, exchange, governance, tables
from tallyhouse.plans.refresh import STAGES, RefreshPipeline
from tallyhouse.queries.drills import SimulatedOutage, RefreshFailingInGold
from tallyhouse.sources.csv_files import CsvSource
from tallyhouse.sources.inputs import SchemaMismatch
from tallyhouse.sources.outbox import Outbox
from tallyhouse.sources.warehouse import MissingTable, Warehouse
from tests import bank
from tests.bank import BASE_TIMESTAMP, customer, make_delivery, score, transaction
from tests.support import collect_sorted_rows

CUSTOMERS = [customer("C1"), customer("C2", age=999)]
TRANSACTIONS = [
    transaction("T1"),
    transaction("T2"),
    transaction("T3", customer_id="C2"),
]


def assess(
    spark, customers=CUSTOMERS, transactions=TRANSACTIONS
) -> governance.QualityAssessment:
    return governance.assess_quality(*bank.extracts(spark, customers, transactions))


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list]:
    existing_tables = (
        table for table in analyst_sql.BATCH_TABLES if warehouse.has(table)
    )
    return {
        table.name: collect_sorted_rows(warehouse.read(table))
        for table in existing_tables
    }


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    governance.load_star_only(warehouse, *bank.extracts(spark, CUSTOMERS, TRANSACTIONS))
    return warehouse


def test_rejects_extract_with_schema_mismatch(spark):
    customers_df, transactions_df = bank.extracts(spark, CUSTOMERS, TRANSACTIONS)
    invalid_df = customers_df.drop("city").withColumn(
        "age", customers_df.age.cast("string")
    )
    with pytest.raises(
        SchemaMismatch, match="age should be int but is string; city .* missing"
    ):
        governance.assess_quality(invalid_df, transactions_df)


def test_load_writes_quarantine_audit_and_log_and_rerun_only_appends_history(
    spark, warehouse
):
    assessment = assess(spark)
    assert governance.load(warehouse, assessment, BASE_TIMESTAMP) == 1
    first_snapshot = snapshot_warehouse(warehouse)
    assert first_snapshot["governance_audit"] == [
        (1, BASE_TIMESTAMP, 2, 1, 3, 2, 50.0, 66.67)
    ]
    assert [row[-1] for row in first_snapshot["rejected_customers"]] == ["C2"]
    assert [row[-1] for row in first_snapshot["rejected_transactions"]] == ["T5"]
    metrics = {
        (stage, metric): value
        for _, stage, metric, value, _ in first_snapshot["run_log"]
    }
    assert metrics["transactions", "row_count"] == 3
    assert metrics["rules", "T5"] == metrics["load", "dates_loaded"] == 1

    assert governance.load(warehouse, assessment, BASE_TIMESTAMP) == 2
    second_snapshot = snapshot_warehouse(warehouse)
    for history_table in ("governance_audit", "run_log"):
        assert len(second_snapshot.pop(history_table)) == 2 * len(
            first_snapshot.pop(history_table)
        )
    assert second_snapshot == first_snapshot


def test_strict_load_publishes_valid_data_and_preserves_it_on_rejection(
    spark, warehouse
):
    accepted_report_df = governance.strict_load(warehouse, assess(spark))
    assert set(collect_sorted_rows(accepted_report_df, "bad_rows", "published")) == {
        (0, True)
    }
    before = snapshot_warehouse(warehouse)
    duplicate_key_rows = [transaction("T9"), transaction("T9", amount=1.0)]
    rejected_report_df = governance.strict_load(
        warehouse, assess(spark, transactions=duplicate_key_rows)
    )
    violation = ("fact_transactions", "repeated_key", 2, False)
    assert collect_sorted_rows(rejected_report_df.filter("bad_rows > 0")) == [violation]
    assert snapshot_warehouse(Warehouse(spark, warehouse.root)) == before


def test_csv_load_deduplicates_after_casting_and_quarantines_malformed_lines(
    warehouse, tmp_path
):
    # Synthetic export lines, two of them deliberately malformed.
    files = {
        "customers/1.csv": "C1,Asha,22,NA,Loan,5,700,B1\nC2,too,short",
        "customers/2.csv": '"C1",Asha,22.0,,Loan,5,7e2,B1',
        "transactions/1.csv": 'T1,C1,2024-1-5,Deposit,1.5,B1,0\n"T2,C1,2024-1-5,Deposit,1,B1,0',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    csv_sources = (
        CsvSource(f"{tmp_path}/{n}", by_header=False)
        for n in ("customers", "transactions")
    )
    governance.govern_csv(warehouse, *csv_sources)
    snapshot = snapshot_warehouse(warehouse)
    (fact,) = snapshot["fact_transactions"]
    assert fact == ("T1", "C1", date(2024, 1, 5), "Deposit", 1.5, "B1", 0, -1)
    assert [row[-1] for row in snapshot["rejected_customers"]] == ["C1"]
    reasons = [(source, reason) for source, _, reason in snapshot["malformed_lines"]]
    assert reasons == [("customers", "field_count"), ("transactions", "quoting")]


def test_quality_rules_detect_exactly_the_injected_defects(spark, warehouse, tmp_path):
    customers = [customer(f"C{n}", name="two\nlines") for n in range(100)]
    transactions = [transaction(f"T{n}", customer_id=f"C{n % 100}") for n in range(500)]
    governance.load_star_only(warehouse, *bank.extracts(spark, customers, transactions))
    dirty_extracts = exchange.build_dirty_extracts(warehouse)
    outbox = Outbox(spark, tmp_path / "export")
    reloaded = Warehouse(spark, tmp_path / "reloaded")
    exchange.export_csv(outbox, *dirty_extracts)
    csv_dirs = outbox.address(exchange.CUSTOMER_CSV), outbox.address(
        exchange.TRANSACTION_CSV
    )
    governance.govern_csv(
        reloaded, *(CsvSource(csv_dir, multiline=True) for csv_dir in csv_dirs)
    )
    metrics = dict(
        collect_sorted_rows(reloaded.read(tables.RUN_LOG), "metric", "value")
    )
    overlap_count = (
        dirty_extracts[1]
        .filter("amount IS NULL AND transaction_date = '00/00/0000'")
        .distinct()
        .count()
    )
    assert [metrics[rule] for rule in ("C1", "C2", "T1", "T2", "T4")] == [
        2,
        3,
        10,
        20,
        15 - overlap_count,
    ]
    assert collect_sorted_rows(reloaded.read(tables.MALFORMED_LINES)) == []


def test_sql_parameter_with_quotes_is_bound_as_literal(spark, loaded):
    query = "SELECT count(*) FROM fact_transactions WHERE transaction_type = ?"
    assert analyst_sql.run_sql(loaded, query, ["Deposit"]).first()[0] == 2
    # Simulate a SQL injection attempt.
    assert analyst_sql.run_sql(loaded, query, ["x' OR '1' = '1"]).first()[0] == 0
    assert not spark.catalog.tableExists("fact_transactions")


def test_json_reports_preserve_order_and_nulls(spark, warehouse, tmp_path):
    account_types = [None, " लोन ", " लोन ", "Loan"]
    customers = [
        customer(f"C{n}", account_type=account_type)
        for n, account_type in enumerate(account_types)
    ]
    governance.load_star_only(warehouse, *bank.extracts(spark, customers, TRANSACTIONS))
    outbox = Outbox(spark, tmp_path / "reports")
    for _ in range(2):
        dashboard.publish_reports(warehouse, outbox, ["account_distribution"])
    files = sorted(tmp_path.glob("reports/account_distribution/**/*.json"))
    text = "".join(path.read_text("utf-8") for path in files)
    assert [json.loads(line) for line in text.splitlines()] == [
        {"account_type": " लोन ", "count": 2},
        {"account_type": None, "count": 1},
        {"account_type": "Loan", "count": 1},
    ]


def test_refresh_resumes_skips_completed_stages_and_invalidates_stale_ones(
    spark, tmp_path
):
    input_dir = bank.write_inputs(
        tmp_path / "inputs",
        raw_customers=CUSTOMERS,
        raw_transactions=TRANSACTIONS,
        score_feed=[score("T1", 0, 0.9)],
    )
    pipeline_args = (spark, input_dir, str(tmp_path / "layers"))
    pipeline = RefreshPipeline(*pipeline_args, "monday", use_score_feed=True)

    def get_versions() -> list[int]:
        return [pipeline.layer(stage).version for stage in STAGES]

    with pytest.raises(SimulatedOutage):
        RefreshFailingInGold(*pipeline_args, "monday", use_score_feed=True).run()
    assert list((tmp_path / "layers" / "gold").rglob("*.parquet"))
    assert get_versions() == [1, 1, 0, 0]
    with pytest.raises(MissingTable):
        pipeline.run(only="reports")

    pipeline.run()
    pipeline.run()
    assert get_versions() == [1, 1, 1, 1]
    assert collect_sorted_rows(dashboard.headline(pipeline.reports())) == [
        (3, 2, 66.7, 1, 0, 1, 0.0)
    ]

    pipeline.run(only="gold")
    assert [pipeline.completed_by(stage) for stage in STAGES] == [1, 1, 5, None]
    assert RefreshPipeline(*pipeline_args, "tuesday").completed_by("bronze") is None
