"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.cleaning`."""

from tallyhouse.queries.shared_sql import (
    CUSTOMER_COLUMNS,
    TRANSACTION_COLUMNS,
    WAREHOUSE_CTES,
    count,
    percent,
)


def _customers_after_rule_sql(rule_id: str) -> str:
    return f"""WITH {WAREHOUSE_CTES}
        SELECT {CUSTOMER_COLUMNS} FROM customer_rows WHERE fate IS NULL OR fate > '{rule_id}'"""


def _transactions_after_rule_sql(rule_id: str) -> str:
    return f"""WITH {WAREHOUSE_CTES}
        SELECT {TRANSACTION_COLUMNS} FROM transaction_rows
        WHERE fate IS NULL OR fate > '{rule_id}'"""


DEDUP_CUSTOMERS = _customers_after_rule_sql("C1")
VALID_AGE = _customers_after_rule_sql("C2")
FILL_CITY = f"SELECT * REPLACE (coalesce(city, 'Unknown') AS city) FROM ({VALID_AGE})"
CLEAN_CUSTOMERS = f"WITH {WAREHOUSE_CTES} SELECT * FROM clean_customers"

DEDUP_TRANSACTIONS = _transactions_after_rule_sql("T1")
AMOUNT_PRESENT = _transactions_after_rule_sql("T2")
AMOUNT_POSITIVE = _transactions_after_rule_sql("T3")
VALID_DATE = _transactions_after_rule_sql("T4")
CLEAN_TRANSACTIONS = _transactions_after_rule_sql("T5")

RULE_COUNTS = f"""WITH {WAREHOUSE_CTES},
    fates AS (
        SELECT 'C' AS letter, fate, city IS NULL AS no_city FROM customer_rows
        UNION ALL SELECT 'T', fate, false FROM transaction_rows),
    rules AS (SELECT unnest(['C1', 'C2', 'C3', 'C4', 'T1', 'T2', 'T3', 'T4', 'T5']) AS rule_id)
    SELECT rule_id,
           CASE WHEN rule_id LIKE '_1' THEN 'deduplicate'
                WHEN rule_id = 'C3' THEN 'repair' ELSE 'reject' END AS action,
           count(letter) AS rows_in,
           {count("fate = rule_id OR (rule_id = 'C3' AND no_city)")} AS rows_affected,
           rows_in - {count("fate = rule_id")} AS rows_out
    FROM rules LEFT JOIN fates ON letter = rule_id[1] AND coalesce(fate >= rule_id, true)
    GROUP BY rule_id"""

PASS_RATES = f"WITH {WAREHOUSE_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, {count("fate IS NULL")} AS clean_rows,
           count(fate) AS rejected_rows, {percent("clean_rows", "row_count")} AS pass_rate
    FROM {cte}"""
    for table_name, cte in (
        ("raw_customers", "customer_rows"),
        ("raw_transactions", "transaction_rows"),
    )
)

REJECTED_CUSTOMERS = f"""WITH {WAREHOUSE_CTES}
    SELECT {CUSTOMER_COLUMNS}, coalesce(fate, 'KEY') AS rule_id FROM customer_rows
    WHERE fate IS NOT NULL OR (customer_id IN (SELECT customer_id FROM dimension)) IS NOT TRUE"""

REJECTED_TRANSACTIONS = f"""WITH {WAREHOUSE_CTES}
    SELECT {TRANSACTION_COLUMNS}, coalesce(fate, 'KEY') AS rule_id FROM transaction_rows
    WHERE fate IS NOT NULL OR (transaction_id IN (SELECT transaction_id FROM facts)) IS NOT TRUE"""


def _key_violations_sql(table_name: str, cte: str, key: str, columns: str) -> str:
    diff_exprs = ", ".join(
        f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
        for name in sorted(columns.split(", "))
    )
    return f"""
        SELECT '{table_name}' AS table_name,
               if({key} IS NULL, 'null_key', 'repeated_key') AS violation,
               {key} AS key_value, count(*) AS row_count,
               if({key} IS NULL, NULL, concat_ws(',', {diff_exprs})) AS differing_columns
        FROM {cte} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""


CONSTRAINT_VIOLATIONS = f"""WITH {WAREHOUSE_CTES}
    {_key_violations_sql("dim_customer", "clean_customers", "customer_id", CUSTOMER_COLUMNS)}
    UNION ALL
    SELECT 'dim_customer', 'null_name', customer_id, count(*), NULL
    FROM clean_customers WHERE name IS NULL GROUP BY customer_id
    UNION ALL""" + _key_violations_sql(
    "fact_transactions", "clean_transactions", "transaction_id", TRANSACTION_COLUMNS
)
