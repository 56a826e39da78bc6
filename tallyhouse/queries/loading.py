"""Full warehouse loads and queries on the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import cleaning, constraints, star
from tallyhouse.plans import analyst_sql, governance, run_log, tables
from tallyhouse.queries.folder import (
    RUN_TIMESTAMP,
    InputFolderSource,
    create_scratch_warehouse,
    write_and_read_back,
)
from tallyhouse.sources.scratch import materialize, create_scratch_folder

# Parameters: year, quarter and transaction type. Pre-aggregating by customer avoids join skew
# from high-volume customers. The second sum handles amounts that would overflow the decimal type.
BUSINESS_BY_CITY = """
    WITH per_customer AS (
        SELECT customer_id,
               count(*) AS tx_count,
               sum(CAST(if(amount < 1e15, amount, 0) AS DECIMAL(23, 8))) AS exact,
               sum(if(amount < 1e15, 0, amount)) AS oversized
        FROM fact_transactions JOIN dim_date USING (date_id)
        WHERE year = ? AND quarter = ? AND transaction_type = ?
        GROUP BY customer_id
    )
    SELECT city,
           account_type,
           sum(tx_count) AS tx_count,
           count(*) AS customers,
           CAST(round(sum(exact), 2) AS DOUBLE) + sum(oversized) AS total_amount
    FROM per_customer JOIN dim_customer USING (customer_id)
    GROUP BY city, account_type
"""


def governance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full governance job and return its audit record and loaded row counts."""
    output_dir = create_scratch_folder(spark, "warehouse")
    return governance.read_last_load_summary(
        governance.govern_folder(spark, data_dir, output_dir, RUN_TIMESTAMP)
    )


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load and return its constraint violations and publish status."""
    assessment = governance.assess_quality(*InputFolderSource(spark, data_dir).extracts)
    return governance.strict_load(
        create_scratch_warehouse(spark), assessment, RUN_TIMESTAMP
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return one run's profile counts, rule counts, pass rates and scoring metrics."""
    inputs = InputFolderSource(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    run_id = run_log.next_run_id(inputs.read("governance_audit"))
    assessment = governance.assess_quality(*inputs.extracts)
    governance.log_run_metrics(warehouse, assessment, inputs.read("score_feed"), run_id)
    return (
        warehouse.read(tables.RUN_LOG)
        .filter(col("run_id") == run_id)
        .drop("run_timestamp")
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the customer dimension, quarantining rejected rows."""
    rules = cleaning.customer_rules()
    warehouse = create_scratch_warehouse(spark)
    customers = InputFolderSource(spark, data_dir).raw_customers
    outcomes = materialize(constraints.evaluate_customer_constraints(customers))
    warehouse.publish(
        replace={
            tables.DIM_CUSTOMER: rules.accepted(outcomes),
            tables.REJECTED_CUSTOMERS: rules.rejected(outcomes),
        }
    )
    return warehouse.read(tables.DIM_CUSTOMER)


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the unscored fact table, quarantining rejected rows."""
    rules = cleaning.transaction_rules()
    warehouse = create_scratch_warehouse(spark)
    customers, transactions = InputFolderSource(spark, data_dir).extracts
    outcomes = materialize(
        constraints.evaluate_transaction_constraints(customers, transactions)
    )
    facts = tables.stage_facts(
        warehouse, star.to_facts(rules.accepted(outcomes)), transactions
    )
    warehouse.publish(
        replace={
            tables.FACTS: facts,
            tables.REJECTED_TRANSACTIONS: rules.rejected(outcomes),
        }
    )
    return warehouse.read(tables.FACTS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension, with calendar attributes for each date that has facts."""
    return write_and_read_back(
        tables.DIM_DATE,
        star.build_date_dimension(InputFolderSource(spark, data_dir).facts()),
    )


def feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored star schema by joining facts to the customer and date dimensions."""
    warehouse = InputFolderSource(spark, data_dir).star_warehouse()
    facts = star.with_customer(
        tables.read_facts(warehouse), warehouse.read(tables.DIM_CUSTOMER)
    )
    denormalized = star.with_calendar(facts, warehouse.read(tables.DIM_DATE))
    fact_columns = tables.FACTS.schema.names
    return denormalized.select(*fact_columns, *denormalized.drop(*fact_columns).columns)


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analyst SQL on the warehouse to aggregate 2023 Q3 deposits by city and account type."""
    warehouse = InputFolderSource(spark, data_dir).star_warehouse()
    return analyst_sql.run_sql(warehouse, BUSINESS_BY_CITY, [2023, 3, "Deposit"])
