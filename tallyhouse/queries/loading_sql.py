"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.loading`."""

from tallyhouse.queries.cleaning_sql import (
    CONSTRAINT_VIOLATIONS,
    PASS_RATES,
    RULE_COUNTS,
)
from tallyhouse.queries.fraud_sql import CLASSIFICATION_METRICS
from tallyhouse.queries.quality_sql import PROFILE_EXTRACTS
from tallyhouse.queries.shared_sql import WAREHOUSE_CTES, money_sum_sql, percent

LAST_RUN_ID = "(SELECT coalesce(max(run_id), 0) FROM governance_audit)"

LOADED_COUNTS = """
    (SELECT count(*) FROM dimension) AS customers_loaded,
    (SELECT count(DISTINCT date_id) FROM facts) AS dates_loaded,
    (SELECT count(*) FROM facts) AS facts_loaded"""

_CALENDAR = """
    date_id AS full_date, CAST(day(date_id) AS INT) AS day, CAST(month(date_id) AS INT) AS month,
    strftime(date_id, '%b') AS month_name, CAST(quarter(date_id) AS INT) AS quarter,
    CAST(year(date_id) AS INT) AS year, dayname(date_id) AS day_of_week"""

GOVERNANCE_RUN = f"""WITH {WAREHOUSE_CTES},
    counts AS (
        SELECT (SELECT count(*) FROM customer_rows) AS raw_customers,
               (SELECT count(*) FROM clean_customers) AS clean_customers,
               (SELECT count(*) FROM transaction_rows) AS raw_transactions,
               (SELECT count(*) FROM clean_transactions) AS clean_transactions)
    SELECT {LAST_RUN_ID} + 1 AS run_id, TIMESTAMPTZ '2024-07-01 02:00:00+00' AS run_timestamp, *,
           {percent("clean_customers", "raw_customers")} AS cust_pass_rate,
           {percent("clean_transactions", "raw_transactions")} AS tx_pass_rate, {LOADED_COUNTS}
    FROM counts"""

STRICT_LOAD = f"""WITH found AS ({CONSTRAINT_VIOLATIONS})
    SELECT table_name, violation, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS bad_rows,
           NOT EXISTS (SELECT * FROM found) AS published
    FROM (VALUES ('dim_customer', 'null_key'), ('dim_customer', 'repeated_key'),
                 ('dim_customer', 'null_name'), ('fact_transactions', 'null_key'),
                 ('fact_transactions', 'repeated_key')) kinds (table_name, violation)
    LEFT JOIN found USING (table_name, violation) GROUP BY 1, 2"""

RUN_REPORT = f"""WITH
    extracts AS (
        SELECT * FROM ({PROFILE_EXTRACTS}) JOIN ({PASS_RATES}) USING (table_name, row_count)),
    metrics AS (
        SELECT table_name[5:] AS stage,
               unnest(['row_count', 'missing_cells', 'duplicate_rows', 'clean_rows',
                       'rejected_rows', 'pass_rate']) AS metric,
               unnest([row_count, missing_cells, duplicate_rows, clean_rows,
                       rejected_rows, pass_rate]) AS value
        FROM extracts
        UNION ALL SELECT 'rules', rule_id, rows_affected FROM ({RULE_COUNTS})
        UNION ALL
        SELECT 'scoring', unnest(['accuracy_pct', 'precision_pct', 'recall_pct', 'f1_pct']),
               unnest([accuracy_pct, precision_pct, recall_pct, f1_pct])
        FROM ({CLASSIFICATION_METRICS}) WHERE period = 'all')
    SELECT {LAST_RUN_ID} + 1 AS run_id, * FROM metrics"""

DIM_CUSTOMER = f"WITH {WAREHOUSE_CTES} SELECT * FROM dimension"

FACT_TRANSACTIONS = f"WITH {WAREHOUSE_CTES} SELECT * FROM facts"

DIM_DATE = f"WITH {WAREHOUSE_CTES} SELECT DISTINCT date_id, {_CALENDAR} FROM facts"

FEATURE_JOIN = f"""WITH {WAREHOUSE_CTES}
    SELECT *, {_CALENDAR} FROM facts JOIN profiles USING (customer_id)"""

QUARTER_DEPOSITS_BY_CITY = f"""WITH {WAREHOUSE_CTES}
    SELECT city, account_type, count(*) AS tx_count, count(DISTINCT customer_id) AS customers,
           {money_sum_sql("amount")} AS total_amount
    FROM wide_facts
    WHERE date_id BETWEEN DATE '2023-07-01' AND DATE '2023-09-30' AND transaction_type = 'Deposit'
    GROUP BY ALL"""
