"""Customer history: SCD Type 2 versions, point-in-time joins and behavioural features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lag,
    lit,
    struct,
    to_json,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse import schemas
from tallyhouse.functions.missing import replace_missing_with_null
from tallyhouse.functions.reshape import union_all
from tallyhouse.operators import cleaning, deliveries
from tallyhouse.operators.cleaning import DEFAULT_POLICY, CleaningPolicy
from tallyhouse.operators.joins import hot_keys, is_null_or_hot_key, lookup_join
from tallyhouse.operators.keys import repartition_by_key, latest_per_key
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.session import estimate_aggregation_tasks
from tallyhouse.sources.scratch import materialize

RECENT_DAYS = 30

_AS_OF = ("version_no", "account_type", "account_age_days", "credit_score")


def build_customer_history(
    initial_customers: DataFrame,
    feed: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the SCD Type 2 customer history, with ``version_no``, ``valid_from`` and ``valid_to``.

    Rows in ``initial_customers`` are valid from the start. A valid delivery creates a new version
    if it differs from the previous row. Adjacent rows are joined by row number rather than found
    with a window, so a customer with many deliveries is still distributed across tasks.
    """
    valid_df = deliveries.passed(deliveries.check_customers(feed, policy))
    deduplicated_df = latest_per_key(
        valid_df, ["customer_id", "sent_at"], ["delivery_id"]
    )
    rows = union_all(
        [initial_customers, cleaning.customer_rules(policy).repair(deduplicated_df)]
    ).select(
        "customer_id",
        struct(*schemas.CUSTOMER.names).alias("values"),
        col("sent_at").alias("valid_from"),
    )
    with_previous = _with_adjacent_value(rows, -1, col("values").alias("before"))
    changes = with_previous.filter(~col("values").eqNullSafe(col("before"))).select(
        *rows.columns
    )
    versions = _with_adjacent_value(changes, 1, col("valid_from").alias("valid_to"))
    return versions.select(
        "values.*", col("version_no").cast("int"), "valid_from", "valid_to"
    )


def customer_as_of(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each transaction delivery to its customer's features as of the time it was sent.

    ``status`` says whether that version is ``current`` or ``superseded``, or why none matched.
    Deliveries and versions are ordered by time, and the running count of versions gives the
    version number in effect.
    """
    transactions = replace_missing_with_null(feed).select(
        "delivery_id", "transaction_id", "customer_id", "sent_at"
    )
    version_starts = versions.select("customer_id", col("valid_from").alias("sent_at"))
    is_version_start = col("delivery_id").isNull()
    timeline = add_running_totals(
        union_all([transactions, version_starts]),
        ["customer_id"],
        struct("sent_at", "delivery_id"),
        {"opened": is_version_start.cast("int")},
    )
    join_key = _composite_key("customer_id", greatest("opened", lit(1)))
    keyed_transactions = materialize(
        timeline.filter(~is_version_start).withColumn("key", join_key)
    )
    keyed_versions = versions.select(
        _composite_key("customer_id", "version_no").alias("key"), *_AS_OF, "valid_to"
    )
    status = (
        when(col("version_no").isNull(), "unknown")
        .when(col("opened") == 0, "not_yet_known")
        .when(col("valid_to").isNull(), "current")
        .otherwise("superseded")
    )
    as_of_cols = (when(col("opened") > 0, col(name)).alias(name) for name in _AS_OF)
    return lookup_join(keyed_transactions, keyed_versions, "key", "left").select(
        "delivery_id",
        "transaction_id",
        "customer_id",
        *as_of_cols,
        status.alias("status")
    )


def behaviour_features(facts: DataFrame, lookback_days: int = RECENT_DAYS) -> DataFrame:
    """Compute velocity, amount ratio, dormancy and new-branch features from customer history.

    All windows share one shuffle by customer. Hot customers would skew that shuffle, so their
    features are computed from daily totals instead.
    """
    key = "customer_id"
    facts = materialize(
        facts.select("transaction_id", key, "date_id", "branch_id", "amount")
    )
    facts = facts.dropna(subset=[key, "date_id"])
    hot = hot_keys(facts, key)[key]
    is_hot = is_null_or_hot_key(key, hot)
    non_hot_features = _history_from_facts(
        repartition_by_key(
            facts.filter(~is_hot), key, estimate_aggregation_tasks(facts)
        ),
        lookback_days,
    )
    if not hot:
        return non_hot_features
    return non_hot_features.unionByName(
        _history_from_daily_totals(facts.filter(is_hot), lookback_days)
    )


def _history_from_facts(facts: DataFrame, lookback_days: int) -> DataFrame:
    date_window = Window.partitionBy("customer_id").orderBy("day")
    lookback_window = date_window.rangeBetween(-lookback_days, -1)
    last_active_day = F.max("day").over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    first_branch_day = F.min("day").over(Window.partitionBy("customer_id", "branch_id"))
    prior_count = count("*").over(lookback_window)
    prior_mean = try_divide(F.sum("amount").over(lookback_window), prior_count)
    return facts.withColumn("day", unix_date("date_id")).select(
        "transaction_id",
        "customer_id",
        prior_count.alias("prior_count"),
        try_divide("amount", prior_mean).alias("amount_ratio"),
        (col("day") - last_active_day).alias("days_since_last"),
        count("*").over(date_window.rangeBetween(0, 0)).alias("same_day_count"),
        when(col("branch_id").isNotNull(), col("day") == first_branch_day).alias(
            "new_branch"
        ),
    )


def _history_from_daily_totals(facts: DataFrame, lookback_days: int) -> DataFrame:
    """Compute the features from daily totals, so window sizes are bounded by the number of days."""
    group_cols = ["customer_id", "date_id", "branch_id"]
    daily_branch_totals = facts.groupBy(*group_cols).agg(
        count("*").alias("facts"), F.sum("amount").alias("total")
    )

    date_window = Window.partitionBy("customer_id").orderBy(unix_date("date_id"))
    lookback_window = date_window.rangeBetween(-lookback_days, -1)
    daily_features = (
        daily_branch_totals.groupBy("customer_id", "date_id")
        .agg(F.sum("facts").alias("same_day_count"), F.sum("total").alias("day_total"))
        .withColumns(
            {
                "prior_count": zeroifnull(
                    F.sum("same_day_count").over(lookback_window)
                ),
                "prior_total": F.sum("day_total").over(lookback_window),
                "days_since_last": datediff(
                    "date_id", lag("date_id").over(date_window)
                ),
            }
        )
    )
    first_branch_date = F.min("date_id").over(
        Window.partitionBy("customer_id", "branch_id")
    )
    is_new_branch = when(
        col("branch_id").isNotNull(), col("date_id") == first_branch_date
    )
    features = daily_branch_totals.withColumn("new_branch", is_new_branch).join(
        daily_features, ["customer_id", "date_id"]
    )
    features = materialize(
        features.withColumn("key", _composite_key(*group_cols)).drop(*group_cols)
    )
    return lookup_join(
        facts.withColumn("key", _composite_key(*group_cols)), features, "key"
    ).select(
        "transaction_id",
        "customer_id",
        "prior_count",
        try_divide("amount", try_divide("prior_total", "prior_count")).alias(
            "amount_ratio"
        ),
        "days_since_last",
        "same_day_count",
        "new_branch",
    )


def _with_adjacent_value(rows: DataFrame, offset: int, value: Column) -> DataFrame:
    """Number each customer's rows by time and add ``value`` from the row at ``offset`` (lead/lag)."""
    numbered = add_running_totals(
        rows, ["customer_id"], col("valid_from"), {"version_no": lit(1)}
    )
    shifted_version_no = (col("version_no") - offset).alias("version_no")
    shifted = numbered.select("customer_id", shifted_version_no, value)
    return numbered.join(shifted, ["customer_id", "version_no"], "left")


def _composite_key(*parts: Column | str) -> Column:
    """Encode several columns as a single null-safe string key."""
    return to_json(struct(*(struct(part).cast("struct<v: string>") for part in parts)))
