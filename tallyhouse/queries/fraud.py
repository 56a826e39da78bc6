"""Fraud analysis using fixed rules, patterns and the score feed, with no in-house model."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.missing import replace_missing_with_null
from tallyhouse.model import evaluation, features
from tallyhouse.operators import amounts, fraud_patterns, fraud_rules
from tallyhouse.queries.folder import InputFolderSource, open_source


def fraud_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three fixed rules to all raw transactions, with defaults for unknown customers."""
    inputs = InputFolderSource(spark, data_dir)
    screened = fraud_rules.screen_transactions(
        replace_missing_with_null(inputs.raw_transactions), inputs.customers
    )
    return screened.drop(
        "transaction_date", "transaction_type", "branch_id", "fraud_label"
    )


def fraud_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate training labels for the facts from the fixed rules plus a random 3% baseline."""
    facts = open_source(spark, data_dir).facts(with_customer=True)
    return fraud_rules.label_by_rules(facts)


def rules_versus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fixed rule with the scorer on precision, recall and missed fraud amount."""
    facts = open_source(spark, data_dir).facts(with_customer=True, scored=True)
    return fraud_rules.compare_detectors(facts)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 predicted frauds per branch, ranked by expected loss."""
    facts = InputFolderSource(spark, data_dir).facts(with_customer=True, scored=True)
    return fraud_rules.review_queue(facts)


def near_threshold_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with bursts of transactions just under the review threshold."""
    return fraud_patterns.find_near_threshold_bursts(
        open_source(spark, data_dir).facts()
    )


def fraud_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labelled fraud rates by day of week, weekday versus weekend, and month."""
    return fraud_patterns.fraud_by_calendar(open_source(spark, data_dir).facts())


def fraud_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rate and loss by account age, credit band and amount class, with subtotals."""
    facts = open_source(spark, data_dir).facts(with_customer=True)
    return fraud_patterns.fraud_by_segment(facts)


def fraud_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a small set of interpretable fraud rules from the labelled facts."""
    facts = open_source(spark, data_dir).facts(with_customer=True)
    return fraud_patterns.mine_rules(features.examples(facts))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles by transaction type and account type."""
    facts = open_source(spark, data_dir).facts(with_customer=True)
    return amounts.amount_quantiles(facts, ["transaction_type", "account_type"])


def amount_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper outlier threshold for amounts of each transaction type."""
    return amounts.outlier_limits(open_source(spark, data_dir).facts())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored facts by label and prediction, returning all four confusion matrix cells."""
    return evaluation.confusion_matrix(open_source(spark, data_dir).facts(scored=True))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score feed's accuracy, precision, recall and F1, overall and per month."""
    return evaluation.metrics_by_month(open_source(spark, data_dir).facts(scored=True))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve and mark the highest threshold with recall above 80%."""
    labelled_predictions = evaluation.filter_labelled_predictions(
        InputFolderSource(spark, data_dir).facts(scored=True)
    )
    return evaluation.precision_recall_curve(labelled_predictions, "risk_score")
