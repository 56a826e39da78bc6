"""Dashboard reports. Each is a single aggregation, with sort ties broken by the grouping key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when, zeroifnull

from tallyhouse.functions import money
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.ratios import percent
from tallyhouse.functions.reshape import combine_single_row_frames
from tallyhouse.functions.segments import credit_band
from tallyhouse.operators.scores import filter_scored


def summarize(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts into a small table that reports accept instead, so one scan suffices."""
    counts = (F.sum(name).alias(name) for name in ("tx_count", "frauds", "labelled"))
    return (
        _to_summary_rows(facts)
        .groupBy("month_label", "branch_id", "transaction_type", "fraud_predicted")
        .agg(*counts, money.sum_subtotals(col("subtotal")).alias("subtotal"))
    )


def monthly_volume(facts: DataFrame) -> DataFrame:
    """Sum deposits and withdrawals by month, oldest first. Months with only other types show 0."""
    return (
        _to_summary_rows(facts)
        .groupBy("month_label")
        .agg(
            _sum_volume(col("transaction_type") == "Deposit").alias("deposits"),
            _sum_volume(col("transaction_type") == "Withdrawal").alias("withdrawals"),
        )
        .orderBy("month_label")
    )


def account_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per account type, most common first."""
    return (
        customers.groupBy("account_type").count().orderBy(desc("count"), "account_type")
    )


def top_branches(facts: DataFrame, size: int = 10) -> DataFrame:
    """Return the top branches by volume, using the transaction's branch, not the home branch."""
    return (
        _to_summary_rows(facts)
        .groupBy("branch_id")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            _sum_volume(lit(True)).alias("total_volume"),
        )
        .withColumn("volume_label", money.rupee_label(col("total_volume")))
        .orderBy(desc("total_volume"), "branch_id")
        .limit(size)
    )


def fraud_stats(facts: DataFrame) -> DataFrame:
    """Return one row of labelled vs. predicted fraud for scored facts. The rate uses the labels."""
    return filter_scored(_to_summary_rows(facts)).agg(
        F.sum("frauds").alias("actual_fraud"),
        _predicted_fraud(),
        zeroifnull(F.sum("tx_count")).alias("total_transactions"),
        percent(F.sum("frauds"), F.sum("labelled")).alias("fraud_rate_pct"),
    )


def fraud_by_type(facts: DataFrame) -> DataFrame:
    """Count predicted fraud among scored facts by transaction type, highest first."""
    return (
        filter_scored(_to_summary_rows(facts))
        .groupBy("transaction_type")
        .agg(_predicted_fraud())
        .orderBy(desc("predicted_fraud"), "transaction_type")
    )


def credit_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per credit score band, lowest scores first. Empty bands are omitted."""
    band = credit_band(col("credit_score"), "{name} ({low}–{high})")
    return (
        customers.groupBy(band.alias("score_band"))
        .agg(count("*").alias("customer_count"), F.min("credit_score").alias("lowest"))
        .orderBy("lowest")
        .drop("lowest")
    )


def latest_audit(audit: DataFrame) -> DataFrame:
    """Return the counts and pass rates (to 1 decimal place) for the highest run id, if any."""
    return (
        audit.orderBy(desc("run_id"))
        .limit(1)
        .select(
            "raw_customers",
            "clean_customers",
            "raw_transactions",
            "clean_transactions",
            F.round("cust_pass_rate", 1).alias("cust_pass_rate"),
            F.round("tx_pass_rate", 1).alias("tx_pass_rate"),
            "run_timestamp",
        )
    )


def quality_split(latest_run: DataFrame) -> DataFrame:
    """The passed and rejected shares of transactions in :func:`latest_audit`, or 0 and 100."""
    pass_rate = zeroifnull(F.max("tx_pass_rate"))
    return latest_run.agg(
        pass_rate.alias("pass_rate"), F.round(100 - pass_rate, 1).alias("reject_rate")
    )


def kpi_summary(latest_run: DataFrame, fraud_metrics: DataFrame) -> DataFrame:
    """Combine the results of :func:`latest_audit` and :func:`fraud_stats` into one row of KPIs."""
    return combine_single_row_frames(
        latest_run.select(
            "raw_transactions", "clean_transactions", "tx_pass_rate", "run_timestamp"
        ),
        fraud_metrics.select("actual_fraud", "predicted_fraud", "fraud_rate_pct"),
        quality_split(latest_run).toDF("gauge_pass_rate", "gauge_reject_rate"),
    )


def _to_summary_rows(facts: DataFrame) -> DataFrame:
    """Add the :func:`summarize` columns to each fact; return pre-aggregated input unchanged."""
    if "tx_count" in facts.columns:
        return facts
    return facts.withColumns(
        {
            "month_label": month_label(col("date_id")),
            "tx_count": lit(1),
            "frauds": col("fraud_label"),
            "labelled": col("fraud_label").isNotNull().cast("int"),
            "subtotal": money.to_subtotal(col("amount")),
        }
    )


def _sum_volume(condition: Column) -> Column:
    return money.subtotal_to_rupees(
        money.sum_subtotals(when(condition, col("subtotal")))
    )


def _predicted_fraud() -> Column:
    return F.sum(col("fraud_predicted") * col("tx_count")).alias("predicted_fraud")
