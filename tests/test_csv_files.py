"""Tests for CSV parsing and export. All names and malformed lines are synthetic."""

import csv
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tallyhouse import schemas
from tallyhouse.plans import exchange
from tallyhouse.queries.folder import create_scratch_outbox
from tallyhouse.schemas import DOUBLE, INT, TEXT, schema
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources import csv_files
from tallyhouse.sources.outbox import Outbox
from tests import bank
from tests.support import collect_sorted_rows

CSV_SCHEMA = schema(text=TEXT, whole=INT, number=DOUBLE)


def parse_csv_lines(spark, lines) -> list[tuple]:
    lines_df = create_local_dataframe(
        spark, [(line,) for line in lines], schema(value=TEXT)
    )
    return [tuple(row) for row in csv_files.parse_lines(lines_df, CSV_SCHEMA).collect()]


def test_parses_text_fields(spark):
    cases = {
        " a ": " a ",
        '"a,""b"""': 'a,"b"',
        '"a\\"': "a\\",
        '""""': '"',
        '""': None,
        '"NA"': None,
        "n/a": None,
        " NA": " NA",
        "none": "none",
        '"' + 'x""' * 30_000 + '"': 'x"' * 30_000,
    }
    lines = [f"{field},1,1" for field in cases]
    assert parse_csv_lines(spark, lines) == [
        (text, 1, 1.0, None) for text in cases.values()
    ]


def test_parses_numeric_fields(spark):
    cases = {
        "22": (22, 22.0),
        "22.0": (22, 22.0),
        " +022. ": (22, 22.0),
        '"2.2e1"': (22, 22.0),
        "-0": (0, 0.0),
        "0e5": (0, 0.0),
        ".5": (None, 0.5),
        "-2147483648": (-(2**31), -(2.0**31)),
        "2147483647.000": (2**31 - 1, 2.0**31 - 1),
        "2147483648": (None, 2.0**31),
        "22.00000000000000000001": (None, 22.0),
        "1e-400": (None, 0.0),
    }
    unparseable = [
        "?",
        '"1,250.00"',
        "₹5",
        "5d",
        "0x10",
        "Infinity",
        "NaN",
        "\t5",
        "1 2",
        "५",
        ".",
    ]
    cases |= dict.fromkeys(unparseable, (None, None))
    lines = [f"x,{field},{field}" for field in cases]
    assert parse_csv_lines(spark, lines) == [
        ("x", *numbers, None) for numbers in cases.values()
    ]


def test_preserves_malformed_lines_and_skips_headers(spark):
    malformed = [
        "a,1",
        "a,1,1,",
        'a"b,1,1',
        '"a,1,1',
        '"a"b,1,1',
        ' "a",1,1',
        '"a",1',
        " ",
    ]
    lines = ["text,whole,number", "", *malformed, ",,"]
    assert parse_csv_lines(spark, lines) == [
        (None, None, None, line) for line in [*malformed, None]
    ]


@pytest.mark.parametrize("inside", ["", "\r", "\n", "\r\n"])
def test_restored_files_preserve_multiline_records(spark, tmp_path, inside):
    archive = bank.to_dataframe(
        spark, bank.archive([f'"a{inside}b",1,2', "c,3,4"]), schemas.CSV_LINE
    )
    files = csv_files.restore_csv_files(archive, str(tmp_path / "landing"))
    expected = [(f"a{inside}b", 1, 2.0, None), ("c", 3, 4.0, None)]
    assert (
        collect_sorted_rows(csv_files.scan_csv(spark, files, CSV_SCHEMA).rows)
        == expected
    )


def test_scan_handles_mixed_line_endings_and_bom(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes("\ufefftext,whole,number\r\né,1,2\r\n".encode())
    (tmp_path / "2.csv").write_bytes(b"text,whole,number\na,3,4")
    df = csv_files.scan_csv(spark, csv_files.CsvSource(str(tmp_path)), CSV_SCHEMA).rows
    assert collect_sorted_rows(df) == [("a", 3, 4.0, None), ("é", 1, 2.0, None)]


@settings(max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.text(' ,"\\\n\r\t\0#\ufeffNA😀', max_size=6), min_size=120, max_size=120
    )
)
def test_export_round_trips_arbitrary_text(spark, texts):
    triples = list(zip(texts, texts[1:], texts[2:], strict=False))
    customers = [
        bank.customer(customer_id, name=name, branch_id=branch_id)
        for customer_id, name, branch_id in triples
    ]
    target = create_scratch_outbox(spark)
    exchange.export_csv(target, *bank.extracts(spark, customers, []))
    reloaded_df = target.read(exchange.CUSTOMER_CSV).select(
        "customer_id", "name", "branch_id"
    )
    assert collect_sorted_rows(reloaded_df.fillna("")) == sorted(triples)


def test_export_writes_standard_csv_and_replaces_previous_export(spark, tmp_path):
    def export_and_read(*transactions) -> list[list[str]]:
        exchange.export_csv(
            Outbox(spark, tmp_path), *bank.extracts(spark, [], transactions)
        )
        records = []
        for path in tmp_path.glob("raw_transactions/**/*.csv"):
            with path.open(newline="", encoding="utf-8") as csv_file:
                header, *data_rows = csv.reader(csv_file)
            assert header == schemas.TRANSACTION.names
            records += data_rows
        return records

    assert (
        len(export_and_read(*(bank.transaction(f"stale {n}") for n in range(20)))) == 20
    )
    unrelated_file = tmp_path / "raw_transactions" / "note.txt"
    unrelated_file.write_text("from the recipient")
    edge_case_row = bank.transaction(
        ' a,"b"\nc', amount=bank.NAN, branch_id="", fraud_label=None
    )
    assert export_and_read(edge_case_row) == [
        [' a,"b"\nc', "C1", "2024-01-05", "Deposit", "", "", ""]
    ]
    assert export_and_read() == []
    assert unrelated_file.read_text() == "from the recipient"
    assert any(
        "stale 7" in path.read_text() for path in tmp_path.glob("_superseded/**/*.csv")
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    target = Outbox(spark, tmp_path)
    customers, transactions = bank.extracts(
        spark, [bank.customer()], [bank.transaction()]
    )
    exchange.export_csv(target, customers, transactions)
    failing_df = transactions.repartition(2).withColumn(
        "amount", raise_error("no").cast("double")
    )
    with pytest.raises(PySparkException):
        exchange.export_csv(target, customers.limit(0), failing_df)
    assert target.read(exchange.CUSTOMER_CSV).count() == 1


@pytest.mark.parametrize("partitions", [1, 2, 6])
def test_archived_bom_handling_is_independent_of_partitioning(
    spark, tmp_path, partitions
):
    lines = [
        "\ufefftext,whole,number",
        "a,1,2",
        "\ufefftext,whole,number",
        "\ufeffb,3,4",
    ]
    archive = bank.to_dataframe(
        spark, bank.archive(lines, 2), schemas.CSV_LINE
    ).repartition(partitions)
    files = csv_files.restore_csv_files(archive, str(tmp_path / "landing"))
    assert collect_sorted_rows(
        csv_files.scan_csv(spark, files, CSV_SCHEMA).rows, "text"
    ) == [("a",), ("\ufeffb",)]


@pytest.mark.parametrize("multiline", [False, True])
def test_scan_matches_columns_by_name_and_rejects_files_with_invalid_headers(
    spark, tmp_path, multiline
):
    files = {
        "declared.csv": "text,whole,number\na,1,1.5\n",
        "reversed [1] 100%.csv": '\ufeff"number","whole","text"\r\n2.5,2,b\r\n',
        "wider.csv": "extra,number,extra,text,whole\nx,3.5,y,c,3\n3.5,c,3\n",
        "lacking.csv": "text,Whole,number\nd,4,4.5\n",
        "repeating.csv": "text,whole,number,text\ne,5,5.5,e\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    scan = csv_files.scan_csv(
        spark, csv_files.CsvSource(str(tmp_path), multiline=multiline), CSV_SCHEMA
    )
    assert collect_sorted_rows(scan.rows) == [
        (None, None, None, "3.5,c,3"),
        ("a", 1, 1.5, None),
        ("b", 2, 2.5, None),
        ("c", 3, 3.5, None),
    ]
    rejected_files = [
        (Path(file).name, *errors)
        for file, *errors in collect_sorted_rows(scan.refused_files)
    ]
    assert rejected_files == [
        ("lacking.csv", ["whole"], []),
        ("repeating.csv", [], ["text"]),
    ]
