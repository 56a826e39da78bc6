"""Validate incremental feed deliveries that follow the extracts and merge them into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyhouse import schemas
from tallyhouse.functions.missing import replace_missing_with_null
from tallyhouse.operators import cleaning, scores, star
from tallyhouse.operators.cleaning import DEFAULT_POLICY, CleaningPolicy
from tallyhouse.operators.constraints import KEY_RULE
from tallyhouse.operators.joins import filter_new_keys, split_merge_candidates
from tallyhouse.operators.keys import latest_per_key
from tallyhouse.schemas import BOOLEAN, TIMESTAMP, UNSCORED, schema

# For each key, the most recently sent delivery takes precedence; ties go to the later arrival.
DELIVERY_PRECEDENCE = ("sent_at", "delivery_id")

# A version is one distinct set of values for a transaction. It records whether the values were in
# the extract, when they were first sent, and the latest delivery that contained them.
FACT_VALUES_SCHEMA = schemas.FACT[:-1]
FACT_VERSION_SCHEMA = schema(
    FACT_VALUES_SCHEMA, schemas.DELIVERY, is_original=BOOLEAN, first_sent_at=TIMESTAMP
)


def check_transactions(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer profile and the first failed ``rule_id``, if any, to each delivery.

    Here, rule T5 requires the customer to exist in the ``customers`` dimension.
    """
    enriched_df = cleaning.mark_known_customers(
        replace_missing_with_null(feed), star.select_customer_profiles(customers)
    )
    checked_df = enriched_df.withColumn(
        "rule_id", cleaning.transaction_rules().first_failure()
    )
    return checked_df.drop("known_customer")


def check_customers(
    feed: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the first failed ``rule_id`` (including ``KEY``), if any, to each customer delivery."""
    first_failure = cleaning.customer_rules(policy).first_failure()
    return require_non_null(
        replace_missing_with_null(feed).withColumn("rule_id", first_failure),
        "customer_id",
        "name",
    )


def require_non_null(checked_df: DataFrame, *columns: str) -> DataFrame:
    """Assign rule ``KEY`` to otherwise valid rows where any of ``columns`` is null."""
    null_checks = (when(col(name).isNull(), KEY_RULE) for name in columns)
    return checked_df.withColumn("rule_id", coalesce("rule_id", *null_checks))


def passed(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule."""
    return checked_df.filter(col("rule_id").isNull()).drop("rule_id")


def get_failed_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed a rule and should be quarantined."""
    return checked_df.filter(col("rule_id").isNotNull())


def get_valid_transactions(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the valid deliveries as facts enriched with the customer profile."""
    return star.to_facts(
        passed(require_non_null(check_transactions(feed, customers), "transaction_id"))
    )


def current(valid_df: DataFrame, key: str) -> DataFrame:
    """Return the latest delivery for each key."""
    return latest_per_key(valid_df, [key], DELIVERY_PRECEDENCE)


def get_new_transactions(
    feed: DataFrame, customers: DataFrame, facts: DataFrame
) -> DataFrame:
    """The current deliveries of transactions that are not among ``facts``."""
    latest_deliveries = current(
        get_valid_transactions(feed, customers), "transaction_id"
    )
    return filter_new_keys(latest_deliveries, facts, "transaction_id")


def deliveries_to_versions(valid_df: DataFrame) -> DataFrame:
    """Valid deliveries as versions of their transactions."""
    return valid_df.withColumns(
        {"is_original": lit(False), "first_sent_at": col("sent_at")}
    )


def facts_to_versions(facts: DataFrame) -> DataFrame:
    """Convert facts from the extract to versions with lower precedence than any delivery."""
    return facts.withColumn("is_original", lit(True)).to(FACT_VERSION_SCHEMA)


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate versions with identical values, merging their delivery metadata."""
    merged = versions.groupBy(*FACT_VALUES_SCHEMA.names).agg(
        F.max(struct(*DELIVERY_PRECEDENCE)).alias("last"),
        F.max("is_original").alias("is_original"),
        F.min("first_sent_at").alias("first_sent_at"),
    )
    return merged.select("*", "last.*").select(*FACT_VERSION_SCHEMA.names)


def resolve_current_facts(
    versions: DataFrame, current_scores: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Return the current fact for each transaction in ``versions``, with an ``is_new`` flag.

    The prediction is derived from the score, unless the score predates the first delivery of these
    values. Without a score, a fact already stored with the same values keeps its prediction. Extra
    columns in ``stored_facts`` are passed through.
    """
    key = "transaction_id"
    values = struct(*FACT_VALUES_SCHEMA.names)
    previous_facts = stored_facts.withColumn("before", values).drop(
        *FACT_VALUES_SCHEMA.names[1:]
    )
    is_stale = ~col("is_original") & (col("first_sent_at") > col("scored_at"))
    prediction = (
        when(
            col("risk_score").isNull() & (values == col("before")),
            col("fraud_predicted"),
        )
        .when(is_stale, UNSCORED)
        .otherwise(scores.prediction(col("risk_score")))
    )
    return (
        current(distinct_versions(versions), key)
        .join(current_scores, key, "left")
        .join(previous_facts, key, "left")
        .withColumns({"fraud_predicted": prediction, "is_new": col("before").isNull()})
    )


def merge(
    target: DataFrame, changes: DataFrame, key: str, ignored_cols: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``changes`` into ``target``, adding an ``action``: inserted, updated or unchanged.

    ``key`` must be unique in both inputs. A change that differs only in ``ignored_cols`` leaves the
    target row unchanged. Any other replaces the whole row, including nulls. Updates and inserts are
    computed separately, because a full outer join would shuffle ``target`` even for a few changes.
    ``changes`` is read several times, so pass a materialized or cached table.
    """
    value_cols = [name for name in target.columns if name != key]
    old, new = struct(*value_cols), col("new")
    is_changed = (
        old.dropFields(*ignored_cols) != new.dropFields(*ignored_cols)
        if ignored_cols
        else old != new
    )
    candidates, unaffected = split_merge_candidates(target, changes, key)
    merged = (
        candidates.join(
            changes.select(key, struct(*value_cols).alias("new")), key, "left"
        )
        .withColumn("kept", when(is_changed, new).otherwise(old))
        .select(
            key,
            "kept.*",
            when(is_changed, "updated").otherwise("unchanged").alias("action"),
        )
    )
    inserted = filter_new_keys(changes, candidates, key).select(
        key, *value_cols, lit("inserted")
    )
    return merged.union(inserted).union(
        unaffected.select(key, *value_cols, lit("unchanged"))
    )
