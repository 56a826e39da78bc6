"""Data quality checks for the streaming transaction feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tallyhouse import schemas
from tallyhouse.functions.dates import parse_date, utc_date
from tallyhouse.functions.missing import replace_missing_with_null
from tallyhouse.functions.ratios import percent
from tallyhouse.functions.reshape import union_all
from tallyhouse.operators.deliveries import check_transactions
from tallyhouse.plans.tables import DIM_CUSTOMER
from tallyhouse.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, schema
from tallyhouse.session import cached
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.runner import StreamJob

CLEAN = "CLEAN"


def _deduplicate_retries(rows: DataFrame) -> DataFrame:
    """Merge retries into one row, which is clean if any retry was (``CLEAN`` sorts before ``T5``)."""
    min_aggs = (
        F.min(c).alias(c) for c in ("verdict", "first_sent_at") if c in rows.columns
    )
    grouped = rows.groupBy(*schemas.TRANSACTION.names)
    return grouped.agg(F.sum("deliveries").alias("deliveries"), *min_aggs).select(
        *rows.columns
    )


VALIDATED_ROW_SCHEMA = schema(
    schemas.TRANSACTION, verdict=TEXT, deliveries=LONG, first_sent_at=TIMESTAMP
)
CLEAN_FEED = Table("clean_feed", VALIDATED_ROW_SCHEMA, resolve=_deduplicate_retries)
QUARANTINED_FEED = Table(
    "quarantined_feed", VALIDATED_ROW_SCHEMA, resolve=_deduplicate_retries
)

RULE_COUNT_COLUMNS = ("t2", "t3", "t4", "t5")
DAILY_COUNT_COLUMNS = ("deliveries", *RULE_COUNT_COLUMNS, "passed", "backdated")
DAILY_QUALITY = Table(
    "daily_quality",
    schema(
        sent_date=DATE, **dict.fromkeys(DAILY_COUNT_COLUMNS, LONG), pass_rate=DOUBLE
    ),
)


class FeedGovernance(StreamJob):
    """Routes each distinct row to the clean or quarantine table and counts its retries.

    If a row's customer arrives between two retries, the rejected deliveries stay in quarantine,
    and the result reports the row once, as clean.
    """

    name = "governance"
    logs = (CLEAN_FEED, QUARANTINED_FEED)

    def apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        deliveries = replace_missing_with_null(batch_df).select(
            *schemas.TRANSACTION.names,
            lit(1).alias("deliveries"),
            col("sent_at").alias("first_sent_at"),
        )
        checked = check_transactions(
            _deduplicate_retries(deliveries), warehouse.read(DIM_CUSTOMER)
        )
        with_verdict = checked.withColumn("verdict", coalesce("rule_id", lit(CLEAN)))
        is_clean = col("verdict") == CLEAN
        with cached(with_verdict.select(*VALIDATED_ROW_SCHEMA.names)) as df:
            warehouse.publish(
                append={
                    CLEAN_FEED: df.filter(is_clean),
                    QUARANTINED_FEED: df.filter(~is_clean),
                }
            )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return _deduplicate_retries(union_all(map(warehouse.read_appended, self.logs)))


class DailyQuality(StreamJob):
    """Tracks rule failures, backdated rows and the pass rate per UTC send date."""

    name = "daily_quality"

    def apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        sent_date = utc_date(col("sent_at"))
        passed = col("rule_id").isNull()
        count_conditions = {
            "deliveries": lit(True),
            **{name: col("rule_id") == name.upper() for name in RULE_COUNT_COLUMNS},
            "passed": passed,
            "backdated": passed & (parse_date(col("transaction_date")) < sent_date),
        }
        batch_counts = (
            check_transactions(batch_df, warehouse.read(DIM_CUSTOMER))
            .groupBy(sent_date.alias("sent_date"))
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            )
        )
        daily_metrics = (
            union_all([self.read(warehouse), batch_counts])
            .groupBy("sent_date")
            .agg(*(F.sum(name).alias(name) for name in DAILY_COUNT_COLUMNS))
            .withColumn("pass_rate", percent(col("passed"), col("deliveries")))
        )
        warehouse.publish(replace={DAILY_QUALITY: daily_metrics})

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(DAILY_QUALITY, missing_ok=True)
