"""Test data builders. All customers, transactions and malformed lines are synthetic."""

import csv
import io
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.sources.inputs import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2024, 7, 1, tzinfo=UTC)

WIDE_FACT_SCHEMA = schemas.schema(
    schemas.FACT,
    account_type=schemas.TEXT,
    account_age_days=schemas.INT,
    credit_score=schemas.INT,
    home_branch_id=schemas.TEXT,
    risk_score=schemas.DOUBLE,
)


def customer(customer_id="C1", **values) -> dict:
    return {
        "customer_id": customer_id,
        "name": "Asha Test",
        "age": 40,
        "city": "Pune",
        "account_type": "Savings",
        "account_age_days": 400,
        "credit_score": 700,
        "branch_id": "B1",
    } | values


def transaction(transaction_id="T1", **values) -> dict:
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "transaction_date": "2024-01-05",
        "transaction_type": "Deposit",
        "amount": 100.0,
        "branch_id": "B1",
        "fraud_label": 0,
    } | values


def make_fact(transaction_id="T1", day="2024-01-05", **values) -> dict:
    """Build a fact row enriched with customer profile columns."""
    profile = {"account_type": "Savings", "account_age_days": 400, "credit_score": 700}
    derived = {
        "date_id": date.fromisoformat(day),
        "fraud_predicted": -1,
        "home_branch_id": "B1",
    }
    return transaction(transaction_id) | profile | derived | values


def make_delivery(delivery_id: int, offset_hours: float, row: dict) -> dict:
    return {
        "delivery_id": delivery_id,
        "sent_at": BASE_TIMESTAMP + timedelta(hours=offset_hours),
    } | row


def score(transaction_id: str, offset_hours: float, risk_score: float | None) -> dict:
    scored_at = BASE_TIMESTAMP + timedelta(hours=offset_hours)
    return {
        "transaction_id": transaction_id,
        "scored_at": scored_at,
        "risk_score": risk_score,
    }


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def to_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def extracts(
    spark: SparkSession, customers, transactions
) -> tuple[DataFrame, DataFrame]:
    raw_customers = to_dataframe(spark, customers, schemas.CUSTOMER)
    return raw_customers, to_dataframe(spark, transactions, schemas.TRANSACTION)


def facts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return to_dataframe(spark, rows, WIDE_FACT_SCHEMA)


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def archive(lines: Iterable[str], lines_per_file: int = 100) -> list[dict]:
    """Convert CSV lines to archive table rows."""
    numbered = (
        (*divmod(index, lines_per_file), line) for index, line in enumerate(lines)
    )
    return [
        {"file_name": f"{f}.csv", "line_no": n + 1, "line_text": line}
        for f, n, line in numbered
    ]


# Maps each column to (common values, edge cases).
CUSTOMER_VALUES = {
    "name": (
        [
            "Asha",
            " Ravi ",
            'A "B", C',
            "x\\y",
            "Zoë 😀",
            "#1",
            "two\nlines",
            "a\r\nb",
            "w" * 6000,
        ],
        [None, ""],
    ),
    "age": ([18, 40, 100], [None, -1, 17, 101]),
    "city": (["Pune", "pune", " ", "N/A", "Unknown", "ﬁ", "😀"], [None, ""]),
    "account_type": (
        ["Savings", "Current", "Loan"],
        [None, "", "loan", "Loan ", "Ｌ", "😀"],
    ),
    "account_age_days": ([59, 60, 365, 366], [None, 0, -1]),
    "credit_score": ([300, 499, 500, 649, 650, 749, 750, 900], [None, 299, 901]),
    "branch_id": (["B1", "B2", "B3"], [None, "", "b1"]),
}
TRANSACTION_VALUES = {
    "transaction_date": (
        [
            f"{y}-{m}-{d:02}"
            for y in (2023, 2024)
            for m in ("07", "8", "12")
            for d in (1, 2, 9, 17)
        ],
        [
            None,
            "",
            "00/00/0000",
            "2023-02-29",
            "2024-02-29",
            "2024-1-5",
            "2024-01-05",
            "0000-01-01",
        ]
        + [
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
            "2024-01-05\n",
            " 2024-01-05",
            "２０２４-01-05",
        ],
    ),
    "transaction_type": (
        ["Deposit", "Withdrawal", "Transfer", "Bill Payment"],
        [None, "", "deposit", "Deposit ", "Ｄ", "😀"],
    ),
    "amount": (
        [
            0.01,
            1.005,
            2.675,
            1e3,
            1e4,
            1e5,
            100000.01,
            1.5e5,
            150000.01,
            1.8e5,
            2e5,
            200000.01,
        ],
        [None, NAN, INF, -INF, 0.0, -0.0, -5.005, 0.001, 12350000.0, 179999.99],
    ),
    "branch_id": ([f"B{n}" for n in range(1, 13)], [None, "", "b1", " B1", "ब"]),
    "fraud_label": ([0, 0, 1], [None, 2]),
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all eight input tables, sampling boundary values to cover rare combinations."""
    rng = random.Random(seed)

    def sample_value(common: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.12 else common)

    def random_key(prefix: str, num_keys: int):
        return sample_value(
            [f"{prefix}{n}" for n in range(num_keys)],
            [None, "", f"{prefix}1 ", f"{prefix}2"],
        )

    def random_customer(num_keys: int) -> dict:
        values = {
            name: sample_value(*choices) for name, choices in CUSTOMER_VALUES.items()
        }
        return customer(random_key("C", num_keys), **values)

    def random_transaction(num_keys: int) -> dict:
        values = {
            name: sample_value(*choices) for name, choices in TRANSACTION_VALUES.items()
        }
        customer_id = "BUSY" if rng.random() < 0.33 else random_key("C", 130)
        return transaction(random_key("T", num_keys), customer_id=customer_id, **values)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        duplicated = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 30
        return rng.sample(duplicated, len(duplicated))

    def make_feed(rows: list[dict]) -> list[dict]:
        offset_hours = [0, 23.99, 24, 167.999, 168, 168.001, 192, 800]
        return [
            make_delivery(n, rng.choice(offset_hours), row)
            for n, row in enumerate(add_duplicates(rows))
        ]

    def to_csv_line(row: dict) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(map(format_field, row.values()))
        line = buffer.getvalue().removesuffix("\r\n")
        return sample_value(
            [line], ["", ",".join(row), line + ",", 'x"' + line, '"' + line, " "]
        )

    def format_field(value):
        if value is None:
            return rng.choice(["", "NA", "None", "nan"])
        if isinstance(value, str):
            return value
        return sample_value(
            [value],
            [f" {value} ", f"{value}.0", f"{value}e0", f"+{value}", "?", "1,250"],
        )

    near_duplicates = [customer("TWIN", city=None), customer("TWIN", city="Unknown")]
    customers = add_duplicates(
        [
            customer("BUSY"),
            *near_duplicates,
            *(random_customer(120) for _ in range(150)),
        ]
    )
    transactions = add_duplicates([transaction("T0", customer_id="BUSY")])
    transactions += add_duplicates([random_transaction(5000) for _ in range(3000)])
    risk_values = (
        [0.0, 0.25, 0.5, 0.5001, 0.75, 0.9, 1.0],
        [None, NAN, -1.0, 1.0001, INF],
    )
    scores = [
        score(f"T{rng.randrange(5500)}", rng.randrange(3), sample_value(*risk_values))
        for _ in range(8000)
    ]
    audit = dict(
        zip(
            schemas.AUDIT.names,
            (9, BASE_TIMESTAMP, 20, 19, None, 0, 88.85, 88.85),
            strict=True,
        )
    )
    return {
        "raw_customers": customers + [dict.fromkeys(schemas.CUSTOMER.names)] * 2,
        "raw_transactions": transactions
        + [dict.fromkeys(schemas.TRANSACTION.names)] * 2,
        "customer_csv": archive(map(to_csv_line, customers)),
        "transaction_csv": archive(map(to_csv_line, transactions)),
        "customer_feed": make_feed(
            [random_customer(130) for _ in range(150)] + customers[:30]
        ),
        "transaction_feed": make_feed(
            [random_transaction(6000) for _ in range(2500)] + transactions[:300]
        ),
        "score_feed": add_duplicates(scores),
        "governance_audit": [
            audit,
            audit | {"run_id": 3, "run_timestamp": BASE_TIMESTAMP + timedelta(1)},
        ],
    }


def generate_training_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the edge-case tables with fewer large amounts and mostly rule-based fraud labels.

    Unmodified, those tables yield only about 40 fraud examples for training. Reassigning most
    transactions to additional valid customers raises that to a few hundred.
    """
    rng = random.Random(seed)
    tables = generate_edge_case_tables(seed)
    valid_ids = [f"S{n}" for n in range(200)]
    for customer_id in valid_ids:
        values = {
            name: rng.choice(common) for name, (common, _) in CUSTOMER_VALUES.items()
        }
        tables["raw_customers"].append(customer(customer_id, **values))
    loan_customer_ids = {
        row["customer_id"]
        for row in tables["raw_customers"]
        if row["account_type"] == "Loan"
    }
    for row in tables["raw_transactions"] + tables["transaction_feed"]:
        if rng.random() < 0.9:
            row["customer_id"] = rng.choice(valid_ids)
        if row["amount"] and rng.random() < 0.8:
            row["amount"] /= 8
        is_large = (row["amount"] or 0) > 200_000
        is_loan_withdrawal = (
            row["transaction_type"] == "Withdrawal"
            and row["customer_id"] in loan_customer_ids
        )
        if row["fraud_label"] in (0, 1):
            row["fraud_label"] = int(
                is_large or is_loan_withdrawal or rng.random() < 0.01
            )
    return tables
