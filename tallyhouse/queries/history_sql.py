"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.history`."""

from tallyhouse.queries.shared_sql import CUSTOMER_COLUMNS, WAREHOUSE_CTES

CUSTOMER_HISTORY = f"""WITH {WAREHOUSE_CTES},
    lined_up AS (
        SELECT {CUSTOMER_COLUMNS}, NULL AS valid_from FROM dimension
        UNION ALL
        SELECT {CUSTOMER_COLUMNS}, sent_at FROM valid_customer_deliveries
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, sent_at ORDER BY delivery_id DESC) = 1),
    opening AS (
        SELECT * FROM lined_up
        QUALIFY struct_pack({CUSTOMER_COLUMNS}) IS DISTINCT FROM
                lag(struct_pack({CUSTOMER_COLUMNS}))
                OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
    SELECT {CUSTOMER_COLUMNS}, CAST(row_number() OVER in_time AS INT) AS version_no, valid_from,
           lead(valid_from) OVER in_time AS valid_to
    FROM opening WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)"""

CUSTOMER_AS_OF = f"""WITH {WAREHOUSE_CTES}, history AS ({CUSTOMER_HISTORY})
    SELECT delivery_id, transaction_id, d.customer_id, version_no, account_type, account_age_days,
           credit_score,
           CASE WHEN version_no IS NOT NULL THEN if(valid_to IS NULL, 'current', 'superseded')
                WHEN d.customer_id IN (SELECT customer_id FROM history) THEN 'not_yet_known'
                ELSE 'unknown' END AS status
    FROM deliveries d LEFT JOIN history h
      ON d.customer_id = h.customer_id
     AND coalesce(valid_from, '-infinity') <= sent_at
     AND sent_at < coalesce(valid_to, 'infinity')"""

BEHAVIOUR_FEATURES = f"""WITH {WAREHOUSE_CTES}
    SELECT transaction_id, customer_id, count(*) OVER recent AS prior_count,
           amount / avg(amount) OVER recent AS amount_ratio,
           CAST(date_id - max(date_id) OVER earlier AS INT) AS days_since_last,
           count(*) OVER (PARTITION BY customer_id, date_id) AS same_day_count,
           if(branch_id IS NULL, NULL,
              date_id = min(date_id) OVER (PARTITION BY customer_id, branch_id)) AS new_branch
    FROM (SELECT *, date_id - DATE '1970-01-01' AS day_no FROM facts)
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY day_no),
           recent AS (in_time RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING),
           earlier AS (in_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
