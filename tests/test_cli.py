import json

import pytest

from tallyhouse import cli
from tallyhouse.queries.catalog import QUERIES
from tests import bank
from tests.bank import customer, make_delivery, score, transaction


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def inputs(tmp_path) -> str:
    return bank.write_inputs(
        tmp_path / "inputs",
        raw_customers=[customer("C1"), customer("C2", name=None)],
        raw_transactions=[transaction("T1")],
        transaction_feed=[make_delivery(1, 0, transaction("T2", amount=250_000.0))],
        score_feed=[score("T2", 1, 0.9)],
    )


def test_daily_workflow_end_to_end(run, inputs, tmp_path):
    source = ("--input", inputs)
    warehouse = ("--warehouse", tmp_path / "warehouse")
    assert "facts_loaded" in run("govern", *source, *warehouse)
    run("merge", *source, *warehouse)
    run("write-back", *source, *warehouse)
    assert "very_large" in run("stream", "fraud_alerts", *source, *warehouse)

    query = """
        SELECT rule_name, fraud_predicted
        FROM fraud_alerts JOIN fact_transactions f USING (transaction_id)
        WHERE f.amount > ? AND transaction_type = ?"""
    save_args = ("--save", tmp_path / "out", "--format", "json")
    run("sql", query, 1000, "Deposit", *warehouse, *save_args)
    result_json = "".join(
        part.read_text() for part in (tmp_path / "out").glob("*.json")
    )
    assert json.loads(result_json) == {"rule_name": "very_large", "fraud_predicted": 1}

    assert (
        len(run("dashboard", *warehouse, "--output", tmp_path / "reports").splitlines())
        == 7
    )
    run("apply-feeds", *source, *warehouse, "--run-no", 1)
    publish_output = run(
        "publish", *source, *warehouse, "--output", tmp_path / "reports"
    )
    assert len(publish_output.splitlines()) == 9
    (stats_path,) = tmp_path.glob("reports/fraud_stats/*.json")
    assert json.loads(stats_path.read_text())["predicted_fraud"] == 1


def test_csv_ingestion_training_and_maintenance_end_to_end(run, sample_dir, tmp_path):
    source = ("--input", sample_dir)
    warehouse = ("--warehouse", tmp_path / "warehouse")
    export_output = run("export-csv", *source, "--output", tmp_path / "export")
    csv_args = [
        line.replace("raw_", "--", 1).replace("\t", "=")
        for line in export_output.splitlines()
    ]
    run("govern-csv", "--multiline", *csv_args, *warehouse)
    assert "f1_pct" in run("detect-fraud", *warehouse, "--trees", 3, "--depth", 3)
    assert "tx_type_enc" in run("explain", *warehouse)
    for command in ("score", "append", "upsert-customers"):
        run(command, *source, *warehouse)
    assert "readmitted" in run("replay-orphans", *warehouse)

    before_compaction = run("query", "monthly_volume", "--input", warehouse[1])
    run("compact", *warehouse)
    assert run("query", "monthly_volume", "--input", warehouse[1]) == before_compaction
    assert run("list-unused", *warehouse).count("fact_transactions") == 4
    assert "transactions\t" in run(
        "plant-defects", *warehouse, "--output", tmp_path / "damaged"
    )


def test_exit_codes_for_rejected_load_and_missing_table(run, inputs, tmp_path):
    warehouse = ("--warehouse", tmp_path / "warehouse")
    output = run(
        "govern", "--strict", "--input", inputs, *warehouse, status=cli.EXIT_REFUSED
    )
    assert "null_name" in output
    assert "no table fact_transactions" in run(
        "detect-fraud", *warehouse, status=cli.EXIT_FAILED
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    listed_names = {
        line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()
    }
    assert listed_names >= set(QUERIES)
