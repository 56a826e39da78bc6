"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.updates`."""

from tallyhouse.queries.shared_sql import (
    CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    FACT_BASE_COLUMNS,
    WAREHOUSE_CTES,
)

PREDICTION_WRITEBACK = f"WITH {WAREHOUSE_CTES} SELECT {FACT_COLUMNS} FROM written_back"

FACT_APPEND = f"""WITH {WAREHOUSE_CTES}
    SELECT * FROM facts
    UNION ALL
    SELECT {FACT_BASE_COLUMNS}, -1 FROM valid_deliveries ANTI JOIN facts USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1"""

FACT_MERGE = f"""WITH {WAREHOUSE_CTES},
    changed AS (SELECT {FACT_BASE_COLUMNS} FROM current_deliveries EXCEPT SELECT {FACT_BASE_COLUMNS} FROM facts)
    SELECT {FACT_COLUMNS}, 'unchanged' AS action
    FROM written_back ANTI JOIN changed USING (transaction_id)
    UNION ALL
    SELECT *, -1, if(transaction_id IN (SELECT transaction_id FROM facts), 'updated', 'inserted')
    FROM changed"""

CUSTOMER_UPSERT = f"""WITH {WAREHOUSE_CTES},
    changed AS (
        SELECT {CUSTOMER_COLUMNS} FROM valid_customer_deliveries
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY sent_at DESC, delivery_id DESC) = 1
        EXCEPT SELECT * FROM dimension)
    SELECT *, 'unchanged' AS action FROM dimension ANTI JOIN changed USING (customer_id)
    UNION ALL
    SELECT *, if(customer_id IN (SELECT customer_id FROM dimension), 'updated', 'inserted')
    FROM changed"""

ORPHAN_REPLAY = f"""WITH {WAREHOUSE_CTES},
    sole_orphans AS (
        SELECT * FROM transaction_rows WHERE fate = 'T5'
        QUALIFY count(transaction_id) OVER (PARTITION BY transaction_id) = 1)
    SELECT {FACT_BASE_COLUMNS}, -1 AS fraud_predicted
    FROM sole_orphans
    SEMI JOIN valid_customer_deliveries USING (customer_id)
    ANTI JOIN facts USING (transaction_id)"""

_RUN_NUMBER_EXPR = "(day(sent_at AT TIME ZONE 'UTC') + 2) % 3 + 1"

INCREMENTAL_REFRESH = f"""WITH {WAREHOUSE_CTES},
    customers AS (
        SELECT customer_id, credit_score, known_in
        FROM ({CUSTOMER_UPSERT}) JOIN (
            SELECT customer_id, min(run) AS known_in
            FROM (SELECT customer_id, 0 AS run FROM dimension
                  UNION ALL SELECT customer_id, {_RUN_NUMBER_EXPR} FROM valid_customer_deliveries)
            GROUP BY 1) USING (customer_id)),
    versions AS (
        SELECT * EXCLUDE (fraud_predicted), 0 AS run FROM facts
        UNION ALL BY NAME
        SELECT * EXCLUDE (fraud_predicted), 0 AS run FROM ({ORPHAN_REPLAY})
        UNION ALL BY NAME
        SELECT {FACT_BASE_COLUMNS}, sent_at, delivery_id, {_RUN_NUMBER_EXPR} AS run
        FROM deliveries WHERE failure IS NULL AND transaction_id IS NOT NULL),
    settled AS (
        SELECT *, min(greatest(run, known_in)) OVER (PARTITION BY transaction_id) AS first_run,
               min(coalesce(sent_at, '-infinity')) OVER (PARTITION BY {FACT_BASE_COLUMNS}) AS first_sent
        FROM versions JOIN customers USING (customer_id)
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY sent_at DESC NULLS LAST, delivery_id DESC) = 1)
    SELECT {FACT_BASE_COLUMNS},
           if(first_sent <= scored_at, CAST(risk_score > 0.5 AS INT), -1) AS fraud_predicted,
           credit_score, CAST(first_run AS INT) AS first_run
    FROM settled LEFT JOIN current_scores USING (transaction_id)"""
