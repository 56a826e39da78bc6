"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.quality`."""

from tallyhouse.queries.shared_sql import (
    CUSTOMER_COLUMNS,
    MONTH,
    TRANSACTION_COLUMNS,
    WAREHOUSE_CTES,
    count,
    money_sum_sql,
    percent,
)

_EXTRACTS = (
    ("raw_customers", "customer_rows", CUSTOMER_COLUMNS.split(", ")),
    ("raw_transactions", "transaction_rows", TRANSACTION_COLUMNS.split(", ")),
)
_NUMERIC_COLUMNS = ("age", "account_age_days", "credit_score", "amount", "fraud_label")

PROFILE_EXTRACTS = f"WITH {WAREHOUSE_CTES}" + " UNION ALL ".join(f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count,
           {" + ".join(count(f"{column} IS NULL") for column in columns)} AS missing_cells,
           {count("fate IN ('C1', 'T1')")} AS duplicate_rows
    FROM {cte_name}""" for table_name, cte_name, columns in _EXTRACTS)

COLUMN_PROFILE = f"WITH {WAREHOUSE_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, '{column}' AS column_name, count(*) - count(v) AS missing,
           count(DISTINCT v) AS distinct_values, coalesce(max(times), 0) AS top_count,
           CAST({"min(v)" if column in _NUMERIC_COLUMNS else "NULL"} AS DOUBLE) AS min_value,
           CAST({"max(v)" if column in _NUMERIC_COLUMNS else "NULL"} AS DOUBLE) AS max_value,
           CAST({"NULL" if column in _NUMERIC_COLUMNS else "max(length(v))"} AS INT) AS max_length
    FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS times
          FROM {cte_name})"""
    for table_name, cte_name, columns in _EXTRACTS
    for column in columns
)

DATE_SHAPE_PROFILE = f"""WITH {WAREHOUSE_CTES}
    SELECT regexp_replace(regexp_replace(transaction_date, '[0-9]', '9', 'g'),
                          '[A-Za-z]', 'A', 'g') AS shape,
           date_id IS NOT NULL AS is_valid, count(*) AS row_count,
           count(DISTINCT transaction_date) AS distinct_values, min(transaction_date) AS example
    FROM transaction_rows GROUP BY ALL"""

DOUBLE_CHARGES = f"""WITH {WAREHOUSE_CTES},
    surplus AS (
        SELECT *, ({TRANSACTION_COLUMNS}) AS whole_row,
               1 + count(*) OVER (PARTITION BY {TRANSACTION_COLUMNS}) AS copies
        FROM transaction_rows WHERE fate = 'T1' AND isfinite(amount) AND amount > 0)
    SELECT customer_id, count(DISTINCT whole_row) AS repeated_transactions,
           count(*) AS surplus_rows, max(copies) AS max_copies, {money_sum_sql("amount")} AS surplus_amount
    FROM surplus GROUP BY customer_id"""

ORPHAN_CAUSES = f"""WITH {WAREHOUSE_CTES}
    SELECT customer_id,
           CASE WHEN customer_id IS NULL THEN 'missing_id'
                WHEN customer_id IN (SELECT customer_id FROM raw_customers
                                     WHERE age BETWEEN 18 AND 100) THEN 'bad_credit_score'
                WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'bad_age'
                ELSE 'unknown_customer' END AS cause,
           count(*) AS tx_count, {money_sum_sql("amount")} AS total_amount
    FROM transaction_rows WHERE fate = 'T5' GROUP BY customer_id"""


def _matches_date_format_sql(pattern: str, date_expr: str, date_format: str) -> str:
    return f"transaction_date SIMILAR TO '{pattern}' AND year(try_strptime({date_expr}, '{date_format}')) > 0"


_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_ISO_DATE_EXPR = f"regexp_extract(transaction_date, '{_ISO_DATE_PATTERN}')"

REMEDIATION_YIELD = f"""WITH {WAREHOUSE_CTES},
    remedied AS (
        SELECT amount,
               CASE WHEN date_id IS NOT NULL THEN 'none'
                    WHEN {_matches_date_format_sql(f" *{_ISO_DATE_PATTERN} *", _ISO_DATE_EXPR, "%Y-%m-%d")} THEN 'trim'
                    WHEN {_matches_date_format_sql(f"{_ISO_DATE_PATTERN}[ T][0-9:]+", _ISO_DATE_EXPR, "%Y-%m-%d")} THEN 'drop_time'
                    WHEN {_matches_date_format_sql("[0-9]{8}", "transaction_date", "%Y%m%d")} THEN 'add_hyphens'
                    WHEN {_matches_date_format_sql("../../[0-9]{4}", "transaction_date", "%d/%m/%Y")}
                    THEN 'day_first' END AS date_fix,
               CASE WHEN customer_id IN (SELECT customer_id FROM clean_customers) THEN 'none'
                    WHEN upper(trim(customer_id, ' ')) IN (SELECT customer_id FROM clean_customers)
                    THEN 'trim_and_upper' END AS customer_fix
        FROM transaction_rows WHERE fate IN ('T4', 'T5'))
    SELECT date_fix, customer_fix, count(*) AS tx_count, {money_sum_sql("amount")} AS total_amount
    FROM remedied WHERE date_fix IS NOT NULL AND customer_fix IS NOT NULL GROUP BY ALL"""

QUALITY_BY_BRANCH = f"""WITH {WAREHOUSE_CTES}
    SELECT branch_id, count(*) AS raw_rows,
           {", ".join(count(f"fate = 'T{n}'") + f" AS t{n}" for n in range(1, 6))},
           {count("fate IS NULL")} AS clean_rows, {percent("clean_rows", "raw_rows")} AS pass_rate
    FROM transaction_rows GROUP BY branch_id"""

AMOUNT_RECONCILIATION = f"""WITH {WAREHOUSE_CTES}
    SELECT {MONTH} AS month_label,
           coalesce(fate, if(transaction_id IN (SELECT transaction_id FROM facts),
                             'LOADED', 'KEY')) AS outcome,
           count(*) AS row_count, {money_sum_sql("if(isfinite(amount), amount, 0)")} AS total_amount
    FROM transaction_rows GROUP BY 1, 2"""
