"""DuckDB SQL batch queries that reproduce the final output of :mod:`tallyhouse.queries.streams`."""

from tallyhouse.queries.reporting_sql import DEPOSITS_AND_WITHDRAWALS
from tallyhouse.queries.shared_sql import (
    MONTH,
    TRANSACTION_COLUMNS,
    WAREHOUSE_CTES,
    count,
    percent,
)

STREAM_GOVERNANCE = f"""WITH {WAREHOUSE_CTES}
    SELECT {TRANSACTION_COLUMNS}, verdict, count(*) AS deliveries, min(sent_at) AS first_sent_at
    FROM deliveries GROUP BY ALL"""

STREAM_DAILY_QUALITY = f"""WITH {WAREHOUSE_CTES}
    SELECT sent_date, count(*) AS deliveries,
           {", ".join(count(f"verdict = 'T{n}'") + f" AS t{n}" for n in range(2, 6))},
           {count("verdict = 'CLEAN'")} AS passed,
           {count("verdict = 'CLEAN' AND date_id < sent_date")} AS backdated,
           {percent("passed", "count(*)")} AS pass_rate
    FROM (SELECT *, CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_date FROM deliveries)
    GROUP BY sent_date"""

STREAM_MONTHLY_VOLUME = f"""WITH {WAREHOUSE_CTES}
    SELECT {MONTH} AS month_label, count(*) AS tx_count, {DEPOSITS_AND_WITHDRAWALS}
    FROM current_deliveries GROUP BY 1 ORDER BY 1"""

STREAM_FRAUD_ALERTS = f"WITH {WAREHOUSE_CTES}" + " UNION ALL ".join(
    f"""
    SELECT transaction_id, '{rule}' AS rule_name, customer_id, amount, sent_at
    FROM valid_deliveries WHERE {rule}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at, delivery_id) = 1"""
    for rule in ("new_account_large", "very_large", "loan_withdrawal")
)

STREAM_ORPHAN_RELEASE = f"""WITH {WAREHOUSE_CTES},
    known AS (
        SELECT customer_id, min(sent_at) AS known_at FROM valid_customer_deliveries GROUP BY 1)
    SELECT delivery_id, transaction_id, customer_id,
           if(known_at <= sent_at + INTERVAL 168 HOURS, 'released', 'orphan') AS status,
           if(status = 'released', greatest(known_at, sent_at), NULL) AS released_at
    FROM deliveries LEFT JOIN known USING (customer_id)
    WHERE verdict = 'T5' AND customer_id IS NOT NULL"""

STREAM_PREDICTION_WRITEBACK = f"""WITH {WAREHOUSE_CTES}
    SELECT transaction_id, risk_score, scored_at, fraud_predicted FROM written_back"""
