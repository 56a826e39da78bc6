"""Business rules and the star schema in DuckDB SQL, shared by all ``*_sql`` modules.

These statements are single-node reference implementations of the queries. They use simple windows
and subqueries, are not tuned for scale, and intentionally share no code with the Spark operators.
"""

CUSTOMER_COLUMNS = "customer_id, name, age, city, account_type, account_age_days, credit_score, branch_id"
TRANSACTION_COLUMNS = (
    "transaction_id, customer_id, transaction_date, transaction_type, amount, branch_id, "
    "fraud_label"
)
FACT_BASE_COLUMNS = "transaction_id, customer_id, date_id, transaction_type, amount, branch_id, fraud_label"
FACT_COLUMNS = f"{FACT_BASE_COLUMNS}, fraud_predicted"

MONTH = "strftime(date_id, '%Y-%m')"

RULE_FLAGS = """
    coalesce(amount > 150000 AND account_age_days < 60, false) AS new_account_large,
    coalesce(amount > 200000, false) AS very_large,
    coalesce(transaction_type = 'Withdrawal' AND account_type = 'Loan', false) AS loan_withdrawal,
    new_account_large OR very_large OR loan_withdrawal AS any_rule"""


def money_sum_sql(amount: str, condition: str = "true") -> str:
    """Return SQL for an exact sum rounded to 2 decimal places, or 0 if no rows match."""
    decimal_sum = f"sum(CAST({amount} AS DECIMAL(30, 6))) FILTER (WHERE {condition})"
    return f"CAST(round(coalesce({decimal_sum}, 0), 2) AS DOUBLE)"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage, which is null if the denominator is zero.

    Uses integer arithmetic to round half up to 2 decimal places.
    """
    return f"((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0)) / 100"


def count(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def validated_customers_sql(table: str) -> str:
    """Return SQL that validates customers and normalizes missing values to null.

    Adds ``failure``, the first rule that each row fails.
    """
    return f"""
        SELECT * REPLACE (
                   nullif(customer_id, '') AS customer_id, nullif(name, '') AS name,
                   nullif(city, '') AS city, nullif(account_type, '') AS account_type,
                   nullif(branch_id, '') AS branch_id),
               CASE WHEN (age BETWEEN 18 AND 100) IS NOT TRUE THEN 'C2'
                    WHEN (credit_score BETWEEN 300 AND 900) IS NOT TRUE THEN 'C4' END AS failure
        FROM {table}"""


def validated_transactions_sql(table: str) -> str:
    """Return SQL that validates transactions and normalizes missing values to null.

    Adds the parsed ``date_id`` and ``failure``, the first of rules T2 to T4 that each row fails.
    """
    return f"""
        SELECT *, CASE WHEN amount IS NULL OR isinf(amount) THEN 'T2'
                       WHEN amount <= 0 THEN 'T3'
                       WHEN date_id IS NULL THEN 'T4' END AS failure
        FROM (
            SELECT * REPLACE (
                       nullif(transaction_id, '') AS transaction_id,
                       nullif(customer_id, '') AS customer_id,
                       nullif(transaction_date, '') AS transaction_date,
                       nullif(transaction_type, '') AS transaction_type,
                       if(isnan(amount), NULL, amount) AS amount,
                       nullif(branch_id, '') AS branch_id),
                   CASE WHEN transaction_date SIMILAR TO '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?'
                         AND transaction_date NOT LIKE '0000%'
                        THEN TRY_CAST(transaction_date AS DATE) END AS date_id
            FROM {table})"""


def star_schema_ctes(
    customers: str = "raw_customers", transactions: str = "raw_transactions"
) -> str:
    """Return the CTEs that build ``dimension`` and ``facts`` from the two extracts."""
    return f"""
    customer_rows AS (
        SELECT *, if(row_number() OVER (PARTITION BY {CUSTOMER_COLUMNS}) > 1, 'C1', failure) AS fate
        FROM ({validated_customers_sql(customers)})),
    clean_customers AS (
        SELECT * EXCLUDE (failure, fate) REPLACE (coalesce(city, 'Unknown') AS city)
        FROM customer_rows WHERE fate IS NULL),
    dimension AS (
        SELECT * FROM clean_customers
        QUALIFY count(customer_id) OVER (PARTITION BY customer_id) = 1 AND name IS NOT NULL),
    transaction_rows AS (
        SELECT *, CASE WHEN row_number() OVER (PARTITION BY {TRANSACTION_COLUMNS}) > 1 THEN 'T1'
                       WHEN failure IS NOT NULL THEN failure
                       WHEN (customer_id IN (SELECT customer_id FROM clean_customers)) IS NOT TRUE
                       THEN 'T5' END AS fate
        FROM ({validated_transactions_sql(transactions)})),
    clean_transactions AS (SELECT * FROM transaction_rows WHERE fate IS NULL),
    facts AS (
        SELECT {FACT_BASE_COLUMNS}, -1 AS fraud_predicted
        FROM (SELECT * FROM clean_transactions
              QUALIFY count(transaction_id) OVER (PARTITION BY transaction_id) = 1)
        SEMI JOIN dimension USING (customer_id))"""


WAREHOUSE_CTES = f"""{star_schema_ctes()},
    profiles AS (SELECT * EXCLUDE (name, age) RENAME (branch_id AS home_branch_id) FROM dimension),
    wide_facts AS (SELECT *, {RULE_FLAGS} FROM facts JOIN profiles USING (customer_id)),
    current_scores AS (
        SELECT * FROM score_feed WHERE NOT isnan(risk_score) AND risk_score BETWEEN 0 AND 1
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY scored_at DESC, risk_score DESC) = 1),
    written_back AS (
        SELECT * REPLACE (coalesce(CAST(risk_score > 0.5 AS INT), -1) AS fraud_predicted)
        FROM wide_facts LEFT JOIN current_scores USING (transaction_id)),
    scored AS (SELECT * FROM written_back WHERE fraud_predicted <> -1),
    judged AS (SELECT * FROM scored WHERE fraud_label IN (0, 1)),
    examples AS (
        SELECT * FROM wide_facts
        WHERE fraud_label IN (0, 1) AND transaction_type IS NOT NULL
          AND account_type IS NOT NULL AND account_age_days IS NOT NULL),
    deliveries AS (
        SELECT *, coalesce(failure, if(customer_id IN (SELECT customer_id FROM dimension),
                                       'CLEAN', 'T5')) AS verdict
        FROM ({validated_transactions_sql("transaction_feed")})),
    valid_deliveries AS (
        SELECT *, {RULE_FLAGS} FROM deliveries JOIN profiles USING (customer_id)
        WHERE verdict = 'CLEAN' AND transaction_id IS NOT NULL),
    current_deliveries AS (
        SELECT * FROM valid_deliveries
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY sent_at DESC, delivery_id DESC) = 1),
    valid_customer_deliveries AS (
        SELECT * REPLACE (coalesce(city, 'Unknown') AS city)
        FROM ({validated_customers_sql("customer_feed")})
        WHERE failure IS NULL AND customer_id IS NOT NULL AND name IS NOT NULL)"""
