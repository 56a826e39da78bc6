"""Random forest fraud model queries: features, training, evaluation and daily retraining."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.reshape import union_all
from tallyhouse.model import drift, evaluation, explain, features, forest, selection
from tallyhouse.operators import deliveries
from tallyhouse.plans import dashboard, fraud_detection, governance
from tallyhouse.plans.refresh import RefreshPipeline
from tallyhouse.queries.folder import (
    RUN_TIMESTAMP,
    InputFolderSource,
    WarehouseSource,
    open_source,
)
from tallyhouse.sources.scratch import materialize, create_scratch_folder

# The last quarter of the extracts is held out of the backtest's training set.
BACKTEST_CUTOFF = datetime.date(2024, 4, 1)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category code for each transaction type, account type and weekday."""
    return features.category_codes(features.examples(_load_facts(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features and the label for every fact eligible for training."""
    return _load_examples(spark, data_dir).select(
        "transaction_id", *features.FEATURES, "fraud_label"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, exact 80/20 train/test split, stratified by fraud label."""
    examples = features.examples(_load_facts(spark, data_dir))
    return features.with_split(
        materialize(examples.select("transaction_id", "fraud_label"))
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud counts and rates overall and per split, with the training class weights."""
    return features.label_balance(stratified_split(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights from the training set."""
    train_df = stratified_split(spark, data_dir).filter(features.in_split("train"))
    return features.class_weights(train_df)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far newly delivered transactions have shifted from the history in the warehouse."""
    inputs = InputFolderSource(spark, data_dir)
    facts = inputs.facts(with_customer=True)
    baseline = materialize(facts.select("transaction_id", *features.SOURCE_COLUMNS))
    new_transactions = deliveries.get_new_transactions(
        inputs.read("transaction_feed"), inputs.customers, baseline
    )
    return drift.population_stability_index(baseline, new_transactions)


def forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's holdout confusion matrix and metrics, along with the fixed rules' F1."""
    model, examples = forest.train(_load_facts(spark, data_dir))
    is_test = features.in_split("test")
    predictions = forest.predict(model.forest, examples.filter(is_test))
    return evaluation.holdout_report(
        union_all([predictions, examples.filter(~is_test)])
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eight features by their importance in the random forest."""
    model, _ = forest.train(_load_facts(spark, data_dir))
    return model.importances()


def explain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature contributions to the fraud probability of each flagged transaction."""
    model, examples = forest.train(_load_facts(spark, data_dir))
    return explain.explain_flags(model.forest, examples)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest, logistic regression, boosted trees and an always-negative baseline."""
    return selection.compare_models(_load_examples(spark, data_dir, features.SEED))


def forest_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three random forest depths on the training set only."""
    examples = _load_examples(spark, data_dir, features.SEED)
    return selection.tune_depth(examples.filter(features.in_split("train")))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-cutoff months and compare the model with the fixed rules on each later month."""
    return selection.backtest(_load_examples(spark, data_dir), BACKTEST_CUTOFF)


def fraud_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full fraud job on a stored warehouse and return the scored facts with their split."""
    warehouse = InputFolderSource(spark, data_dir).star_warehouse()
    fraud_detection.detect_fraud(warehouse)
    return warehouse.read(fraud_detection.SPLIT_FACTS)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run governance, then the fraud job timestamped an hour later, and return the model report."""
    output_dir = create_scratch_folder(spark, "warehouse")
    warehouse = governance.govern_folder(spark, data_dir, output_dir, RUN_TIMESTAMP)
    fraud_run_timestamp = RUN_TIMESTAMP + datetime.timedelta(hours=1)
    fraud_detection.detect_fraud(warehouse, run_timestamp=fraud_run_timestamp)
    return warehouse.read(fraud_detection.MODEL_REPORT)


def score_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for newly delivered transactions, from a forest that was saved and reloaded."""
    inputs = InputFolderSource(spark, data_dir)
    warehouse = inputs.star_warehouse()
    model = forest.train_model(WarehouseSource(warehouse).facts(with_customer=True))
    fraud_detection.save_model(warehouse, model)
    return fraud_detection.score_new_transactions(
        warehouse, inputs.read("transaction_feed")
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run governance, scoring and JSON reporting on the extracts and return headline metrics."""
    root = create_scratch_folder(spark, "layers")
    pipeline = RefreshPipeline(
        spark, data_dir, root, RUN_TIMESTAMP.date().isoformat(), RUN_TIMESTAMP
    )
    pipeline.run()
    return dashboard.headline(pipeline.reports())


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_source(spark, data_dir).facts(with_customer=True)


def _load_examples(
    spark: SparkSession, data_dir: str, split_seed: int | None = None
) -> DataFrame:
    examples, _ = features.build_encoded_examples(
        _load_facts(spark, data_dir), split_seed
    )
    return examples
