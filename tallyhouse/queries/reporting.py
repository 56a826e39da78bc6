"""Dashboard queries, plus additional branch and customer reports for the finance team."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import branches, customers, reports
from tallyhouse.plans import dashboard, incremental, tables
from tallyhouse.queries.folder import (
    InputFolderSource,
    open_source,
    create_scratch_outbox,
)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total deposits and withdrawals per month."""
    return reports.monthly_volume(open_source(spark, data_dir).facts())


def account_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per account type."""
    return reports.account_distribution(open_source(spark, data_dir).customers)


def top_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten branches by volume, with a rupee label for display."""
    return reports.top_branches(open_source(spark, data_dir).facts())


def fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled against predicted fraud over all scored transactions."""
    return reports.fraud_stats(open_source(spark, data_dir).facts(scored=True))


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted fraud cases per transaction type."""
    return reports.fraud_by_type(open_source(spark, data_dir).facts(scored=True))


def credit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per credit score band."""
    return reports.credit_distribution(open_source(spark, data_dir).customers)


def latest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality metrics from the latest governance run."""
    return reports.latest_audit(open_source(spark, data_dir).audit)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs and pass/reject gauge values as a single row."""
    return reports.kpi_summary(
        latest_audit(spark, data_dir), fraud_stats(spark, data_dir)
    )


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven reports as JSON from a persisted warehouse and return their metrics."""
    source = InputFolderSource(spark, data_dir)
    target = create_scratch_outbox(spark)
    warehouse = source.star_warehouse()
    warehouse.publish(replace={tables.AUDIT: source.audit})
    incremental.write_back_scores(warehouse, source.read("score_feed"))
    dashboard.publish_reports(warehouse, target)
    return dashboard.read_published_metrics(target)


def quarterly_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly deposit totals per branch and across all branches."""
    return branches.quarterly_deposits(open_source(spark, data_dir).facts())


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year volume ratios for each branch."""
    return branches.monthly_growth(open_source(spark, data_dir).facts())


def branch_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's peak daily and weekly transaction counts for capacity planning."""
    facts = open_source(spark, data_dir).facts(with_customer=True)
    return branches.peak_load(facts)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per branch and month, with subtotals and a grand total."""
    return branches.active_customers(open_source(spark, data_dir).facts())


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's activity, including the exact median amount."""
    source = open_source(spark, data_dir)
    return customers.customer_activity(source.facts(), source.customers)


def credit_risk_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of poor-credit customers and their transaction volume per home branch."""
    source = open_source(spark, data_dir)
    return customers.credit_risk_by_branch(source.facts(), source.customers)
