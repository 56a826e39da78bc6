"""Schema definitions for the extracts, feeds and star schema tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Sentinel value of fraud_predicted for facts that have not been scored.
UNSCORED = -1


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CUSTOMER = schema(
    customer_id=TEXT,
    name=TEXT,
    age=INT,
    city=TEXT,
    account_type=TEXT,
    account_age_days=INT,
    credit_score=INT,
    branch_id=TEXT,
)

TRANSACTION = schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    transaction_date=TEXT,
    transaction_type=TEXT,
    amount=DOUBLE,
    branch_id=TEXT,
    fraud_label=INT,
)

DELIVERY = schema(delivery_id=LONG, sent_at=TIMESTAMP)
CUSTOMER_DELIVERY = schema(DELIVERY, CUSTOMER)
TRANSACTION_DELIVERY = schema(DELIVERY, TRANSACTION)

SCORE = schema(transaction_id=TEXT, scored_at=TIMESTAMP, risk_score=DOUBLE)

CSV_LINE = schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

FACT = schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    date_id=DATE,
    transaction_type=TEXT,
    amount=DOUBLE,
    branch_id=TEXT,
    fraud_label=INT,
    fraud_predicted=INT,
)

CALENDAR = schema(
    date_id=DATE,
    full_date=DATE,
    day=INT,
    month=INT,
    month_name=TEXT,
    quarter=INT,
    year=INT,
    day_of_week=TEXT,
)

AUDIT_METRICS = schema(
    raw_customers=LONG,
    clean_customers=LONG,
    raw_transactions=LONG,
    clean_transactions=LONG,
    cust_pass_rate=DOUBLE,
    tx_pass_rate=DOUBLE,
)
AUDIT = schema(schema(run_id=LONG, run_timestamp=TIMESTAMP), AUDIT_METRICS)

RUN_LOG = schema(
    run_id=LONG, stage=TEXT, metric=TEXT, value=DOUBLE, run_timestamp=TIMESTAMP
)
