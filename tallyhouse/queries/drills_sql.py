"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.drills`."""

from tallyhouse.queries.loading_sql import LAST_RUN_ID, LOADED_COUNTS
from tallyhouse.queries.shared_sql import (
    WAREHOUSE_CTES,
    count,
    money_sum_sql,
    star_schema_ctes,
)

RESUME_AFTER_STOP = f"""WITH {WAREHOUSE_CTES}
    SELECT 'bronze' AS stage, 1 AS attempt, count(*) AS row_count, NULL AS scored_rows
    FROM raw_transactions
    UNION ALL SELECT 'silver', 1, count(*), 0 FROM facts
    UNION ALL SELECT 'gold', 2, count(*), {count("fraud_predicted <> -1")} FROM written_back
    UNION ALL SELECT 'reports', 2, count(DISTINCT [transaction_type]), NULL FROM scored"""

WAREHOUSE_RERUN = " UNION ALL ".join(
    f"""(WITH {star_schema_ctes("raw_customers", source)}
    SELECT {run_no} AS run_no, {LAST_RUN_ID} + {run_no} AS run_id, {LOADED_COUNTS},
           (SELECT count(*) FROM governance_audit) + {run_no} AS audit_rows,
           (SELECT {money_sum_sql("amount")} FROM facts) AS total_amount)"""
    for run_no, source in enumerate(
        ("transaction_feed", "raw_transactions", "raw_transactions"), 1
    )
)
