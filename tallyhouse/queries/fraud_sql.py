"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.fraud`."""

from tallyhouse.queries.shared_sql import (
    MONTH,
    RULE_FLAGS,
    WAREHOUSE_CTES,
    count,
    money_sum_sql,
    percent,
)

_FRAUD_RATE = f"""
    count(*) AS tx_count, {count("fraud_label = 1")} AS fraud_count,
    {percent("fraud_count", "tx_count")} AS fraud_pct"""

FRAUD_RULE_FLAGS = f"""WITH {WAREHOUSE_CTES},
    looked_up AS (
        SELECT t.*, d.account_type,
               if(d.customer_id IS NULL, 365, d.account_age_days) AS account_age_days
        FROM transaction_rows t LEFT JOIN dimension d ON d.customer_id = t.customer_id)
    SELECT transaction_id, customer_id, amount, account_age_days, account_type,
           new_account_large, very_large, loan_withdrawal, CAST(any_rule AS INT) AS flagged
    FROM (SELECT *, {RULE_FLAGS} FROM looked_up)"""

RULES_VERSUS_SCORES = f"WITH {WAREHOUSE_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{detector}' AS detector, {count(predicate)} AS flagged,
           {count(f"({predicate}) AND fraud_label = 1")} AS caught,
           coalesce({percent("caught", "flagged")}, 0) AS precision_pct,
           coalesce({percent("caught", count("fraud_label = 1"))}, 0) AS recall_pct,
           {money_sum_sql("amount", f"NOT ({predicate}) AND fraud_label = 1")} AS missed_amount
    FROM judged"""
    for detector, predicate in {
        "new_account_large": "new_account_large",
        "very_large": "very_large",
        "loan_withdrawal": "loan_withdrawal",
        "any_rule": "any_rule",
        "score": "fraud_predicted = 1",
        "rule_or_score": "any_rule OR fraud_predicted = 1",
    }.items()
)

REVIEW_QUEUE = f"""WITH {WAREHOUSE_CTES}
    SELECT branch_id,
           CAST(row_number() OVER (PARTITION BY branch_id
                                   ORDER BY risk_score * amount DESC, transaction_id) AS INT)
               AS position,
           transaction_id, customer_id, amount, risk_score, risk_score * amount AS expected_loss,
           concat_ws(',', if(new_account_large, 'new_account_large', NULL),
                          if(very_large, 'very_large', NULL),
                          if(loan_withdrawal, 'loan_withdrawal', NULL),
                          if(any_rule, NULL, 'score_only')) AS reasons
    FROM scored WHERE fraud_predicted = 1 QUALIFY position <= 20"""

NEAR_THRESHOLD_BURSTS = f"""WITH {WAREHOUSE_CTES},
    near AS (
        SELECT *, date_id - lag(date_id) OVER (PARTITION BY customer_id ORDER BY date_id) AS gap
        FROM facts WHERE amount BETWEEN 180000 AND 200000),
    numbered AS (
        SELECT *, {count("gap > 7")} OVER (PARTITION BY customer_id ORDER BY date_id) AS burst
        FROM near)
    SELECT customer_id, min(date_id) AS first_date, max(date_id) AS last_date, count(*) AS tx_count,
           count(DISTINCT branch_id) AS branches, {money_sum_sql("amount")} AS total_amount
    FROM numbered GROUP BY customer_id, burst HAVING count(*) >= 3"""

FRAUD_BY_CALENDAR = f"""WITH {WAREHOUSE_CTES},
    labelled AS (
        SELECT fraud_label, unnest(['day_of_week', 'day_kind', 'month_name']) AS dimension,
               unnest([dayname(date_id), if(isodow(date_id) > 5, 'weekend', 'weekday'),
                       strftime(date_id, '%b')]) AS value
        FROM facts WHERE fraud_label IN (0, 1))
    SELECT dimension, value, {_FRAUD_RATE},
           avg(fraud_label) / (SELECT nullif(avg(fraud_label), 0) FROM labelled) AS lift
    FROM labelled GROUP BY 1, 2"""

FRAUD_BY_SEGMENT = f"""WITH {WAREHOUSE_CTES},
    segmented AS (
        SELECT fraud_label, amount,
               CASE WHEN account_age_days IS NULL THEN 'unknown'
                    WHEN account_age_days < 60 THEN 'new' ELSE 'established' END AS tenure,
               CASE WHEN credit_score < 500 THEN 'Poor' WHEN credit_score < 650 THEN 'Fair'
                    WHEN credit_score < 750 THEN 'Good' ELSE 'Excellent' END AS band,
               if(amount > 100000, 'high', 'normal') AS size
        FROM wide_facts WHERE fraud_label IN (0, 1))
    SELECT coalesce(tenure, 'all') AS account_age, coalesce(band, 'all') AS credit_band,
           coalesce(size, 'all') AS amount_class, {_FRAUD_RATE},
           {money_sum_sql("amount", "fraud_label = 1")} AS fraud_amount
    FROM segmented GROUP BY CUBE (tenure, band, size) HAVING count(*) > 0"""

CONFUSION_MATRIX = f"""WITH {WAREHOUSE_CTES}
    SELECT actual, predicted, count(transaction_id) AS tx_count
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (actual, predicted)
    LEFT JOIN judged ON fraud_label = actual AND fraud_predicted = predicted GROUP BY ALL"""

CLASSIFICATION_METRICS = f"""WITH {WAREHOUSE_CTES}
    SELECT coalesce(month_label, 'all') AS period,
           {count("fraud_label = 0 AND fraud_predicted = 0")} AS tn,
           {count("fraud_label = 0 AND fraud_predicted = 1")} AS fp,
           {count("fraud_label = 1 AND fraud_predicted = 0")} AS fn,
           {count("fraud_label = 1 AND fraud_predicted = 1")} AS tp,
           coalesce({percent("tp + tn", "count(*)")}, 0) AS accuracy_pct,
           coalesce({percent("tp", "tp + fp")}, 0) AS precision_pct,
           coalesce({percent("tp", "tp + fn")}, 0) AS recall_pct,
           coalesce({percent("2 * tp", "2 * tp + fp + fn")}, 0) AS f1_pct
    FROM (SELECT *, {MONTH} AS month_label FROM judged) GROUP BY ROLLUP (month_label)"""

PRECISION_RECALL_CURVE = f"""WITH {WAREHOUSE_CTES},
    curve AS (
        SELECT DISTINCT risk_score AS threshold, count(*) OVER downwards AS flagged,
               CAST(sum(fraud_label) OVER downwards AS BIGINT) AS caught,
               sum(fraud_label) OVER () AS frauds
        FROM judged WINDOW downwards AS (ORDER BY risk_score DESC))
    SELECT threshold, flagged, caught, 100 * caught / flagged AS precision_pct,
           coalesce(100 * caught / nullif(frauds, 0), 0) AS recall_pct,
           threshold IS NOT DISTINCT FROM
               (SELECT max(threshold) FROM curve WHERE 5 * caught > 4 * frauds) AS chosen
    FROM curve"""
