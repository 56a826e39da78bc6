"""Fraud detection as transactions and scores arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from tallyhouse.operators import scores
from tallyhouse.operators.deliveries import DELIVERY_PRECEDENCE, get_valid_transactions
from tallyhouse.operators.fraud_rules import triggered_rule_names
from tallyhouse.plans.fraud_detection import PREDICTION, load_model
from tallyhouse.plans.incremental import settle_scores
from tallyhouse.plans.tables import (
    DIM_CUSTOMER,
    FACTS,
    PENDING_SCORES,
    SCORES,
    read_facts,
)
from tallyhouse.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, UNSCORED, schema
from tallyhouse.session import estimate_size_bytes
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.runner import MAX_APPENDS, StreamJob

ALERT = schema(
    transaction_id=TEXT,
    rule_name=TEXT,
    customer_id=TEXT,
    amount=DOUBLE,
    sent_at=TIMESTAMP,
)
ALERTS = Ledger(
    "fraud_alerts",
    schema(ALERT, delivery_id=LONG),
    keys=["transaction_id", "rule_name"],
    order=DELIVERY_PRECEDENCE,
    latest_wins=False,
)

DELIVERY_PREDICTIONS = Table(
    "delivery_predictions", schema(schema(delivery_id=LONG), PREDICTION)
)

# Size ratio of pending scores to the fact table at which rewriting the facts is worth the cost.
COMPACTION_THRESHOLD_RATIO = 0.1


class FraudAlerts(StreamJob):
    """Emits one alert per transaction and static rule. Later corrections never retract alerts."""

    name = "fraud_alerts"
    logs = (ALERTS.table,)

    def apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        valid_df = get_valid_transactions(batch_df, warehouse.read(DIM_CUSTOMER))
        rule_matches_df = valid_df.withColumn(
            "rule_name", explode(triggered_rule_names())
        )
        with ALERTS.winners(warehouse, rule_matches_df) as alerts_df:
            warehouse.publish(append={ALERTS.table: alerts_df})

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(ALERTS.table, missing_ok=True).select(*ALERT.names)


class ModelScoring(StreamJob):
    """Scores every valid delivery with the model loaded from the warehouse at job creation."""

    name = "model_scoring"
    logs = (DELIVERY_PREDICTIONS,)

    def __init__(self, warehouse: Warehouse, max_appends: int = MAX_APPENDS):
        super().__init__(warehouse, max_appends)
        self.model = load_model(warehouse)

    def apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        valid_df = get_valid_transactions(batch_df, warehouse.read(DIM_CUSTOMER))
        warehouse.publish(append={DELIVERY_PREDICTIONS: self.model.score(valid_df)})

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(DELIVERY_PREDICTIONS, missing_ok=True)


class ScoreWriteback(StreamJob):
    """Applies incoming scores to the fact table, never overwriting a score with an older one.

    Rewriting the facts for each batch would have a cost proportional to the table size. Instead,
    the latest scores are appended as pending and merged on read, so they are visible immediately.
    The next job that rewrites the facts incorporates them. If none does, the stream rewrites the
    facts once pending scores reach 10% of their size, keeping read and rewrite overhead bounded.
    """

    name = "score_writeback"
    feeds = ("score_feed",)
    logs = (SCORES.table, PENDING_SCORES)

    def apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        with SCORES.winners(
            warehouse, scores.filter_valid_scores(batch_df)
        ) as score_updates_df:
            warehouse.publish(append=dict.fromkeys(self.logs, score_updates_df))

    def compact(self, warehouse: Warehouse, table: Table) -> None:
        table_size, facts_size = (
            estimate_size_bytes(warehouse.read_appended(t)) for t in (table, FACTS)
        )
        if (
            table is PENDING_SCORES
            and table_size >= COMPACTION_THRESHOLD_RATIO * facts_size
        ):
            settle_scores(warehouse)
        else:
            warehouse.compact(table)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return every fact with its score, which is null if a correction invalidated it."""
        is_scored = col("fraud_predicted") != UNSCORED
        score_columns = (
            when(is_scored, col(name)).alias(name)
            for name in ("risk_score", "scored_at")
        )
        return (
            read_facts(warehouse)
            .join(
                warehouse.read(SCORES.table, missing_ok=True), "transaction_id", "left"
            )
            .select("transaction_id", *score_columns, "fraud_predicted")
        )
