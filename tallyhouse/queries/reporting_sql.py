"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.reporting`."""

from tallyhouse.queries.shared_sql import (
    MONTH,
    WAREHOUSE_CTES,
    count,
    money_sum_sql,
    percent,
)

DEPOSITS_AND_WITHDRAWALS = f"""
    {money_sum_sql("amount", "transaction_type = 'Deposit'")} AS deposits,
    {money_sum_sql("amount", "transaction_type = 'Withdrawal'")} AS withdrawals"""


def _rupee_label_sql(amount: str) -> str:
    decimal_amount = f"CAST({amount} AS DECIMAL(24, 2))"
    return f"""'₹' || CASE
        WHEN {decimal_amount} >= 10000000 THEN round({decimal_amount} * 0.0000001, 2) || 'Cr'
        WHEN {decimal_amount} >= 100000 THEN round({decimal_amount} * 0.00001, 2) || 'L'
        ELSE format('{{:,}}', CAST(round({decimal_amount}) AS BIGINT)) END"""


MONTHLY_VOLUME = f"""WITH {WAREHOUSE_CTES}
    SELECT {MONTH} AS month_label, {DEPOSITS_AND_WITHDRAWALS} FROM facts GROUP BY 1 ORDER BY 1"""

ACCOUNT_DISTRIBUTION = f"""WITH {WAREHOUSE_CTES}
    SELECT account_type, count(*) AS count FROM dimension
    GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""

TOP_BRANCHES = f"""WITH {WAREHOUSE_CTES}
    SELECT branch_id, count(*) AS tx_count, {money_sum_sql("amount")} AS total_volume,
           {_rupee_label_sql("total_volume")} AS volume_label
    FROM facts GROUP BY 1 ORDER BY 3 DESC, 1 NULLS FIRST LIMIT 10"""

FRAUD_STATS = f"""WITH {WAREHOUSE_CTES}
    SELECT CAST(sum(fraud_label) AS BIGINT) AS actual_fraud,
           if(count(*) > 0, {count("fraud_predicted = 1")}, NULL) AS predicted_fraud,
           count(*) AS total_transactions,
           {percent("actual_fraud", "count(fraud_label)")} AS fraud_rate_pct
    FROM scored"""

FRAUD_BY_TYPE = f"""WITH {WAREHOUSE_CTES}
    SELECT transaction_type, {count("fraud_predicted = 1")} AS predicted_fraud
    FROM scored GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""

CREDIT_DISTRIBUTION = f"""WITH {WAREHOUSE_CTES}
    SELECT CASE WHEN credit_score < 500 THEN 'Poor (300–499)'
                WHEN credit_score < 650 THEN 'Fair (500–649)'
                WHEN credit_score < 750 THEN 'Good (650–749)'
                ELSE 'Excellent (750–900)' END AS score_band,
           count(*) AS customer_count
    FROM dimension GROUP BY 1 ORDER BY score_band[-8:]"""

LATEST_AUDIT = """
    SELECT raw_customers, clean_customers, raw_transactions, clean_transactions,
           CAST(round(CAST(cust_pass_rate AS DECIMAL(18, 6)), 1) AS DOUBLE) AS cust_pass_rate,
           CAST(round(CAST(tx_pass_rate AS DECIMAL(18, 6)), 1) AS DOUBLE) AS tx_pass_rate,
           run_timestamp
    FROM governance_audit WHERE run_id = (SELECT max(run_id) FROM governance_audit)"""

KPI_SUMMARY = f"""
    SELECT raw_transactions, clean_transactions, tx_pass_rate, run_timestamp,
           actual_fraud, predicted_fraud, fraud_rate_pct,
           coalesce(tx_pass_rate, 0) AS gauge_pass_rate,
           round(100 - gauge_pass_rate, 1) AS gauge_reject_rate
    FROM ({FRAUD_STATS}) POSITIONAL JOIN ({LATEST_AUDIT})"""


def _report_metrics_sql(
    report: str, sql: str, label: str, order: str, *fields: str
) -> str:
    return f"""
        SELECT '{report}' AS report, position, CAST({label} AS VARCHAR) AS label,
               unnest({list(fields)}) AS field, unnest([{", ".join(fields)}]::DOUBLE[]) AS value
        FROM (SELECT *, CAST(row_number() OVER (ORDER BY {order}, {label} NULLS FIRST) AS INT)
                        AS position
              FROM ({sql}))"""


DASHBOARD_EXPORT = " UNION ALL ".join(
    _report_metrics_sql(report, sql, label, order, *fields.split())
    for report, sql, label, order, fields in (
        (
            "monthly_volume",
            MONTHLY_VOLUME,
            "month_label",
            "month_label",
            "deposits withdrawals",
        ),
        (
            "account_distribution",
            ACCOUNT_DISTRIBUTION,
            "account_type",
            "count DESC",
            "count",
        ),
        (
            "top_branches",
            TOP_BRANCHES,
            "branch_id",
            "total_volume DESC",
            "tx_count total_volume",
        ),
        (
            "fraud_stats",
            FRAUD_STATS,
            "NULL",
            "NULL",
            "actual_fraud predicted_fraud total_transactions fraud_rate_pct",
        ),
        (
            "fraud_by_type",
            FRAUD_BY_TYPE,
            "transaction_type",
            "-predicted_fraud",
            "predicted_fraud",
        ),
        (
            "credit_distribution",
            CREDIT_DISTRIBUTION,
            "score_band",
            "score_band[-8:]",
            "customer_count",
        ),
        (
            "latest_audit",
            LATEST_AUDIT,
            "NULL",
            "NULL",
            "raw_customers clean_customers raw_transactions clean_transactions "
            "cust_pass_rate tx_pass_rate",
        ),
    )
)

QUARTERLY_DEPOSITS = f"""WITH {WAREHOUSE_CTES}
    SELECT if(grouping(branch_id) = 1, 'all', 'branch') AS scope,
           CAST(year(date_id) AS INT) AS year, CAST(quarter(date_id) AS INT) AS quarter, branch_id,
           count(*) AS tx_count, {money_sum_sql("amount")} AS deposits,
           {_rupee_label_sql("deposits")} AS deposits_label
    FROM facts WHERE transaction_type = 'Deposit' GROUP BY 2, 3, ROLLUP (branch_id)"""

MONTHLY_GROWTH = f"""WITH {WAREHOUSE_CTES},
    volumes AS (
        SELECT branch_id, {MONTH} AS month_label, 12 * year(date_id) + month(date_id) AS month_no,
               {money_sum_sql("amount")} AS volume
        FROM facts GROUP BY ALL)
    SELECT v.branch_id, v.month_label, v.volume,
           v.volume / nullif(m.volume, 0) AS month_ratio,
           v.volume / nullif(y.volume, 0) AS year_ratio
    FROM volumes v
    LEFT JOIN volumes m
           ON m.branch_id IS NOT DISTINCT FROM v.branch_id AND m.month_no = v.month_no - 1
    LEFT JOIN volumes y
           ON y.branch_id IS NOT DISTINCT FROM v.branch_id AND y.month_no = v.month_no - 12"""

BRANCH_PEAK_LOAD = f"""WITH {WAREHOUSE_CTES},
    loads AS (
        SELECT *, count(*) OVER (PARTITION BY branch_id, date_id) AS on_day,
               count(*) OVER (PARTITION BY branch_id ORDER BY date_id
                              RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING) AS in_week
        FROM wide_facts)
    SELECT branch_id, count(*) AS tx_count, count(DISTINCT date_id) AS active_days,
           first(date_id ORDER BY on_day DESC, date_id) AS peak_date,
           max(on_day) AS peak_day_count, max(in_week) AS peak_week_count,
           {count("branch_id <> home_branch_id")} AS visitor_count
    FROM loads GROUP BY branch_id"""

# The exact distinct counts that approx_active_customers estimates.
EXACT_ACTIVE_CUSTOMERS = f"""WITH {WAREHOUSE_CTES}
    SELECT ['branch_month', 'branch', 'month', 'all'][1 + grouping(branch_id, month_label)]
               AS scope,
           branch_id, month_label, count(*) AS tx_count,
           count(DISTINCT customer_id) AS active_customers
    FROM (SELECT *, {MONTH} AS month_label FROM facts)
    GROUP BY CUBE (branch_id, month_label) HAVING count(*) > 0"""

CUSTOMER_ACTIVITY = f"""WITH {WAREHOUSE_CTES},
    visits AS (
        SELECT *, count(branch_id) OVER (PARTITION BY customer_id, branch_id) AS at_branch
        FROM facts)
    SELECT customer_id, count(transaction_id) AS tx_count,
           {count("fraud_label = 1")} AS fraud_count, {DEPOSITS_AND_WITHDRAWALS},
           min(date_id) AS first_date, max(date_id) AS last_date, median(amount) AS median_amount,
           first(branch_id ORDER BY at_branch DESC, branch_id) AS main_branch
    FROM profiles LEFT JOIN visits USING (customer_id) GROUP BY customer_id"""

CREDIT_RISK_BY_BRANCH = f"""WITH {WAREHOUSE_CTES}
    SELECT if(grouping(home_branch_id) = 1, 'all', 'branch') AS scope, home_branch_id AS branch_id,
           count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (WHERE credit_score < 500) AS poor_customers,
           {percent("poor_customers", "customers")} AS poor_pct,
           {money_sum_sql("amount")} AS volume, {money_sum_sql("amount", "credit_score < 500")} AS poor_volume
    FROM profiles LEFT JOIN facts USING (customer_id) GROUP BY ROLLUP (home_branch_id)"""
