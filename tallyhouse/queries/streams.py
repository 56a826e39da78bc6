"""Streaming queries that run until all available feed data in the input folder is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import forest
from tallyhouse.plans.fraud_detection import save_model
from tallyhouse.queries.folder import InputFolderSource
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.streaming.fraud import FraudAlerts, ModelScoring, ScoreWriteback
from tallyhouse.streaming.orphans import OrphanRelease
from tallyhouse.streaming.quality import DailyQuality, FeedGovernance
from tallyhouse.streaming.volume import MonthlyVolume


def stream_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct feed rows and validation results from the clean and quarantine tables."""
    return FeedGovernance(
        InputFolderSource(spark, data_dir).customer_warehouse()
    ).catch_up(data_dir)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily quality metrics: rule failures, backdated rows and pass rate."""
    return DailyQuality(
        InputFolderSource(spark, data_dir).customer_warehouse()
    ).catch_up(data_dir)


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's monthly deposits and withdrawals, net of retries and corrections."""
    return MonthlyVolume(
        InputFolderSource(spark, data_dir).customer_warehouse()
    ).catch_up(data_dir)


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule-based fraud alerts, deduplicated by transaction and rule."""
    return FraudAlerts(
        InputFolderSource(spark, data_dir).customer_warehouse()
    ).catch_up(data_dir)


def stream_orphan_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that arrived before their customer record, marked released or orphaned."""
    return OrphanRelease(
        InputFolderSource(spark, data_dir).customer_warehouse()
    ).catch_up(data_dir)


def stream_prediction_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored fact with its score and prediction after applying the score stream."""
    return ScoreWriteback(InputFolderSource(spark, data_dir).star_warehouse()).catch_up(
        data_dir
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then use it to score each valid delivery on arrival."""
    source = InputFolderSource(spark, data_dir)
    warehouse = source.customer_warehouse()
    with scratch_scope():
        model, _ = forest.train(source.facts(with_customer=True))
        save_model(warehouse, model)
    return ModelScoring(warehouse).catch_up(data_dir)
