"""Model comparison, depth tuning and out-of-time backtesting for the random forest.

All functions take encoded examples.
"""

import datetime
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.reshape import (
    combine_single_row_frames,
    stack,
    union_all,
    union_with_label,
)
from tallyhouse.model.depths import predict_at_depths
from tallyhouse.model.evaluation import Confusion, roc_auc
from tallyhouse.model.features import FEATURES, categorical_columns, in_split
from tallyhouse.model.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
    predict,
    training_set,
)
from tallyhouse.operators.fraud_rules import any_rule
from tallyhouse.operators.sampling import ticket
from tallyhouse.sources.scratch import materialize

TUNING_FOREST = ForestSettings(trees=20)


def compare_models(
    split_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Evaluate the forest, two other models and the never-fraud baseline on the same test set."""
    trainers = {
        "random_forest": partial(fit_forest, settings=settings),
        "logistic_regression": _fit_logistic_regression,
        "boosted_trees": partial(_fit_boosted_trees, settings=settings),
        "never_fraud": None,
    }
    test_df = split_df.filter(in_split("test"))
    with training_set(split_df.filter(in_split("train")), settings) as train_df:

        def fit_and_evaluate(name: str) -> DataFrame:
            trainer = trainers[name]
            classifier = trainer(train_df) if trainer and train_df is not None else None
            return _evaluate_predictions(predict(classifier, test_df))

        # Train sequentially, because each estimator caches its own representation of the data.
        return union_with_label(
            {name: fit_and_evaluate(name) for name in trainers}, "model"
        )


def tune_depth(
    training: DataFrame,
    depths: Sequence[int] = (4, 6, 8),
    num_folds: int = 3,
    settings: ForestSettings = TUNING_FOREST,
) -> DataFrame:
    """Tune the maximum depth by k-fold cross-validation, pooling the out-of-fold predictions."""
    fold_col = pmod(ticket(["transaction_id"], f"fold {settings.seed}"), lit(num_folds))

    def predict_fold(fold: int) -> DataFrame:
        with training_set(training.filter(fold_col != fold), settings) as fold_train_df:
            deepest_forest = fit_forest(
                fold_train_df, replace(settings, depth=max(depths))
            )
        return predict_at_depths(
            deepest_forest, training.filter(fold_col == fold), depths
        )

    predictions_df = union_all(map(predict_fold, range(num_folds)))

    def build_pooled_metrics(depth: int) -> dict:
        confusion = Confusion.count(among=col("max_depth") == depth)
        return {
            "max_depth": depth,
            "validated_rows": confusion.rows,
            "validated_frauds": confusion.frauds,
            **{
                name: getattr(confusion, name)
                for name in ("tp", "fp", "recall_pct", "f1_pct")
            },
        }

    metrics_df = materialize(
        predictions_df.agg(stack(map(build_pooled_metrics, depths)))
    )
    best_depth = metrics_df.orderBy(desc("f1_pct"), "max_depth").first().max_depth
    return metrics_df.withColumn("chosen", col("max_depth") == best_depth)


def backtest(
    examples_df: DataFrame,
    cutoff: datetime.date,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train on rows before ``cutoff``, then evaluate the forest and rules by month on the rest."""
    before_cutoff = col("date_id") < lit(cutoff.isoformat()).cast("date")
    with training_set(examples_df.filter(before_cutoff), settings) as train_df:
        forest = fit_forest(train_df, settings)
    forest_confusion = Confusion.count()
    rule_confusion = Confusion.count(any_rule())
    return (
        predict(forest, examples_df.filter(~before_cutoff))
        .groupBy(month_label(col("date_id")).alias("month_label"))
        .agg(
            forest_confusion.rows.alias("tx_count"),
            forest_confusion.frauds.alias("fraud_count"),
            *forest_confusion.columns("tp", "fp", "recall_pct", "f1_pct"),
            rule_confusion.tp.alias("rule_tp"),
            rule_confusion.fp.alias("rule_fp"),
        )
    )


def _evaluate_predictions(predicted: DataFrame) -> DataFrame:
    materialized_df = materialize(
        predicted.select("fraud_label", "fraud_probability", "fraud_predicted")
    )
    confusion = Confusion.count()
    metrics_df = materialized_df.agg(
        confusion.rows.alias("test_rows"),
        confusion.frauds.alias("test_frauds"),
        *confusion.columns("tp", "fp", "accuracy_pct", "recall_pct", "f1_pct"),
    )
    return combine_single_row_frames(
        metrics_df, roc_auc(materialized_df, "fraud_probability")
    )


def _fit_logistic_regression(training: DataFrame) -> Transformer:
    """Fit a logistic regression with one coefficient per category, since codes are not ordinal.

    Amounts are log-transformed so that a few outliers do not dominate the fit.
    """
    log_transformer = SQLTransformer(
        statement="SELECT *, ln(amount) AS log_amount FROM __THIS__"
    )
    hasher = FeatureHasher(
        inputCols=["log_amount" if name == "amount" else name for name in FEATURES],
        categoricalCols=[*categorical_columns(), "month"],
        numFeatures=4_096,
        outputCol="indicators",
    )
    regression = LogisticRegression(
        featuresCol="indicators", weightCol="weight", maxIter=25, regParam=0.001
    )
    return Pipeline(stages=[log_transformer, hasher, regression]).fit(training)


def _fit_boosted_trees(training: DataFrame, settings: ForestSettings) -> Transformer:
    return GBTClassifier(
        maxIter=10,
        maxDepth=4,
        stepSize=0.3,
        maxBins=settings.bins,
        seed=settings.seed,
        weightCol="weight",
    ).fit(training)
