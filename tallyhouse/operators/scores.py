"""Derive fraud predictions from risk scores and apply them to the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.keys import latest_per_key
from tallyhouse.schemas import UNSCORED

FRAUD_THRESHOLD = 0.5

# Use the latest score for each transaction, breaking ties by the highest risk score.
SCORE_PRECEDENCE = ("scored_at", "risk_score")


def prediction(score: Column) -> Column:
    """Return 1 if the score exceeds the threshold, 0 if it doesn't, or ``UNSCORED`` if null."""
    return coalesce((score > FRAUD_THRESHOLD).cast("int"), lit(UNSCORED))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores in [0, 1]. The scorer uses any other value to signal a failure."""
    return scores.filter(col("risk_score").between(0, 1))


def current_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score for each transaction."""
    return latest_per_key(
        filter_valid_scores(scores), ["transaction_id"], SCORE_PRECEDENCE
    )


def get_current_predictions(scores: DataFrame) -> DataFrame:
    """Return the current scores with a derived ``fraud_predicted`` column."""
    return with_prediction(current_scores(scores))


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add a ``fraud_predicted`` column derived from ``risk_score``."""
    return scores.withColumn("fraud_predicted", prediction(col("risk_score")))


def apply_predictions(facts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Update ``fraud_predicted`` by transaction id; unmatched facts keep their existing value.

    The join key is unique on both sides, so the join can't skew. Any extra columns in
    ``predictions`` are added to the facts.
    """
    renamed = predictions.withColumnRenamed("fraud_predicted", "_predicted")
    return (
        facts.join(renamed, "transaction_id", "left")
        .withColumn("fraud_predicted", coalesce("_predicted", "fraud_predicted"))
        .drop("_predicted")
    )


def filter_scored(facts: DataFrame) -> DataFrame:
    """Return the facts that have a prediction."""
    return facts.filter(col("fraud_predicted") != UNSCORED)
