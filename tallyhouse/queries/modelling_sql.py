"""DuckDB SQL for the :mod:`tallyhouse.queries.modelling` queries that need no fitted model."""

from tallyhouse.queries.shared_sql import WAREHOUSE_CTES, count, percent

ENCODE_CATEGORIES = f"""WITH {WAREHOUSE_CTES}
    SELECT DISTINCT feature, value,
           CAST(dense_rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS INT) AS code
    FROM (SELECT unnest(['tx_type_enc', 'acct_type_enc', 'day_enc']) AS feature,
                 unnest([transaction_type, account_type, dayname(date_id)]) AS value
          FROM examples)"""

FEATURE_TABLE = f"""WITH {WAREHOUSE_CTES}
    SELECT transaction_id, amount, account_age_days, credit_score,
           CAST(dense_rank() OVER (ORDER BY transaction_type) - 1 AS INT) AS tx_type_enc,
           CAST(dense_rank() OVER (ORDER BY account_type) - 1 AS INT) AS acct_type_enc,
           CAST(dense_rank() OVER (ORDER BY dayname(date_id)) - 1 AS INT) AS day_enc,
           CAST(month(date_id) AS INT) AS month, CAST(amount > 100000 AS INT) AS is_high_amount,
           fraud_label
    FROM examples"""

LABEL_BALANCE = f"""WITH {WAREHOUSE_CTES},
    sizes AS (
        SELECT count(*) AS n, {count("fraud_label = 1")} AS f, (n + 4) // 5 AS t,
               coalesce((2 * t * f + n) // nullif(2 * n, 0), 0) AS tf
        FROM examples),
    splits AS (
        SELECT unnest(['all', 'train', 'test']) AS split, unnest([n, n - t, t]) AS row_count,
               unnest([f, f - tf, tf]) AS fraud_count
        FROM sizes)
    SELECT split, row_count, fraud_count, {percent("fraud_count", "row_count")} AS fraud_pct,
           row_count / nullif(labels * (row_count - fraud_count), 0) AS legit_weight,
           row_count / nullif(labels * fraud_count, 0) AS fraud_weight
    FROM (SELECT *, if(split = 'train', sign(fraud_count) + sign(row_count - fraud_count), NULL)
                    AS labels
          FROM splits)"""

CLASS_WEIGHTS = f"""
    SELECT * FROM (SELECT unnest([0, 1]) AS fraud_label,
                          unnest([legit_weight, fraud_weight]) AS weight
                   FROM ({LABEL_BALANCE}))
    WHERE weight IS NOT NULL"""


def _drift_sql(feature: str, *bin_edges: int) -> str:
    bin_expr = (
        " + ".join(f"CAST({feature} > {edge} AS INT)" for edge in bin_edges) or feature
    )
    return f"""
        SELECT '{feature}' AS feature, (FROM base_size) AS base_rows, (FROM new_size) AS new_rows,
               if(least((FROM base_size), (FROM new_size)) > 0,
                  sum((a - b) * ln(a / b)), NULL) AS psi
        FROM (SELECT greatest({count("is_new")} / nullif((FROM new_size), 0), 0.0001) AS a,
                     greatest({count("NOT is_new")} / nullif((FROM base_size), 0), 0.0001) AS b
              FROM sides GROUP BY {bin_expr})"""


FEATURE_DRIFT = f"""WITH {WAREHOUSE_CTES},
    sides AS (
        SELECT *, false AS is_new FROM wide_facts
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM current_deliveries ANTI JOIN facts USING (transaction_id)),
    base_size AS (SELECT {count("NOT is_new")} FROM sides),
    new_size AS (SELECT {count("is_new")} FROM sides)
    {_drift_sql("transaction_type")}
    UNION ALL {_drift_sql("account_type")}
    UNION ALL {_drift_sql("amount", 1000, 10000, 100000, 200000)}
    UNION ALL {_drift_sql("account_age_days", 59, 365)}
    UNION ALL {_drift_sql("credit_score", 499, 649, 749)}"""
