"""Fraud detection job: train a random forest on warehouse data, save it and score transactions."""

from datetime import UTC, datetime

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType

from tallyhouse.functions.segments import is_labelled
from tallyhouse.model import evaluation, explain, features, forest
from tallyhouse.model.forest import DEFAULT_FOREST, ForestSettings, FraudModel
from tallyhouse.operators import deliveries, star
from tallyhouse.plans import run_log, tables
from tallyhouse.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Table, Warehouse

PREDICTION = schema(
    transaction_id=TEXT, scorable=BOOLEAN, fraud_probability=DOUBLE, fraud_predicted=INT
)

SPLIT_FACTS = tables.extend_table_schema(tables.FACTS, "split")
FOREST = Table("fraud_forest", schema(), format="mllib")
CATEGORY_CODES = Table("category_codes", features.CATEGORY_CODE_SCHEMA)
MODEL_REPORT = Table(
    "model_report",
    schema(
        schema(
            run_id=LONG, run_timestamp=TIMESTAMP, row_count=LONG, fraud_rate_pct=DOUBLE
        ),
        schema(train_rows=LONG, train_frauds=LONG, test_rows=LONG, test_frauds=LONG),
        **dict.fromkeys(evaluation.CONFUSION_MATRIX_CELLS, LONG),
        **dict.fromkeys(evaluation.METRICS, DOUBLE),
        features=ArrayType(TEXT),
        importances=ArrayType(DOUBLE),
        predictions_written=LONG,
    ),
)
NEW_PREDICTIONS = Table("new_predictions", PREDICTION)
FLAG_EXPLANATIONS = Table("flag_explanations", explain.EXPLANATION_SCHEMA)


@scratch_scope()
def detect_fraud(
    warehouse: Warehouse,
    target: Warehouse | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
    run_timestamp: datetime | None = None,
) -> None:
    """Train on the stored facts, evaluate on held-out rows and write all predictions back.

    The scored facts, model, model report and run log entries are committed atomically at the end,
    in place or to a separate ``target``. An earlier failure leaves the published data unchanged.
    The report uses the id of the governance run that loaded the facts.
    """
    spark = warehouse.spark
    target = target or warehouse
    facts = star.with_customer(
        tables.read_facts(warehouse), warehouse.read(tables.DIM_CUSTOMER)
    )
    model = forest.train_model(facts, settings)
    scored = score_examples(model, facts)
    staged = tables.stage_facts(
        target, scored, warehouse.read(tables.FACTS), SPLIT_FACTS
    )

    run_id = run_log.last_run_id(warehouse.read(tables.AUDIT, missing_ok=True))
    run_info = {"run_id": run_id, "run_timestamp": run_timestamp or datetime.now(UTC)}
    metrics = evaluation.summarize_run(staged.rows).first().asDict()
    importances = dict(model.ranked_features())
    report = (
        run_info
        | metrics
        | {"features": list(importances), "importances": list(importances.values())}
    )
    report_df = create_local_dataframe(
        spark, [map(report.get, MODEL_REPORT.schema.names)], MODEL_REPORT.schema
    )
    log_entries = run_log.log_rows(
        spark, metrics={"model": metrics, "importance": importances}, **run_info
    )
    outputs = tables.prepare_fact_overwrite(staged) | tables.get_related_tables(
        warehouse, target
    )
    target.publish(
        replace=outputs | _stage_model(target, model) | {MODEL_REPORT: report_df},
        append={tables.RUN_LOG: log_entries},
    )


def score_examples(model: FraudModel, enriched_facts: DataFrame) -> DataFrame:
    """Set the prediction and ``split`` on scorable, labelled facts; keep all other predictions."""
    scored = model.score(enriched_facts.withColumnRenamed("fraud_predicted", "earlier"))
    is_example = col("scorable") & is_labelled()
    prediction = when(is_example, col("fraud_predicted")).otherwise(col("earlier"))
    split = when(is_example, model.split)
    return scored.withColumns({"fraud_predicted": prediction, "split": split})


def save_model(warehouse: Warehouse, model: FraudModel) -> None:
    """Save ``model`` to the warehouse, replacing the forest and category codes atomically."""
    warehouse.publish(replace=_stage_model(warehouse, model))


def load_model(warehouse: Warehouse) -> FraudModel:
    """Load the most recently saved model."""
    forests = (
        RandomForestClassificationModel.load(folder)
        for folder in warehouse.folders(FOREST)
    )
    return FraudModel(next(forests, None), warehouse.read(CATEGORY_CODES))


def score_new_transactions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Store and return the saved model's predictions for feed rows not yet in the fact table."""
    customers = warehouse.read(tables.DIM_CUSTOMER)
    facts = warehouse.read(tables.FACTS)
    new_transactions = deliveries.get_new_transactions(feed, customers, facts)
    warehouse.publish(
        replace={NEW_PREDICTIONS: load_model(warehouse).score(new_transactions)}
    )
    return warehouse.read(NEW_PREDICTIONS)


@scratch_scope()
def explain_stored_flags(warehouse: Warehouse) -> DataFrame:
    """Store and return the saved model's explanations for transactions flagged as fraud."""
    model = load_model(warehouse)
    flagged = tables.read_facts(warehouse).filter("fraud_predicted = 1")
    enriched = star.with_customer(flagged, warehouse.read(tables.DIM_CUSTOMER))
    explanations = explain.explain_flags(
        model.forest, features.encode(enriched, model.codes)
    )
    warehouse.publish(replace={FLAG_EXPLANATIONS: explanations})
    return warehouse.read(FLAG_EXPLANATIONS)


def _stage_model(warehouse: Warehouse, model: FraudModel) -> dict:
    staged_forest = (
        warehouse.stage_files(FOREST, model.forest.save) if model.forest else None
    )
    return {FOREST: staged_forest, CATEGORY_CODES: model.codes}
