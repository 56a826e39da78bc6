"""Warehouse constraints that Parquet doesn't enforce: primary keys and a non-null customer name.

A row can pass all nine cleaning rules and still violate a constraint. When clean rows share a key,
all of them are rejected, since there is no way to tell which is correct.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    when,
    zeroifnull,
)

from tallyhouse.functions.missing import replace_missing_with_null
from tallyhouse.functions.reshape import stack, union_with_label
from tallyhouse.operators import cleaning
from tallyhouse.operators.cleaning import DEFAULT_POLICY, CleaningPolicy
from tallyhouse.operators.joins import (
    materialize_if_large,
    hot_keys,
    is_null_or_hot_key,
)
from tallyhouse.operators.keys import repartition_by_key
from tallyhouse.operators.rules import RuleSet
from tallyhouse.session import estimate_aggregation_tasks
from tallyhouse.sources.scratch import materialize

KEY_RULE = "KEY"

# Maps each warehouse table to its primary key and its other non-nullable columns.
CONSTRAINTS = {
    "dim_customer": ("customer_id", ("name",)),
    "fact_transactions": ("transaction_id", ()),
}


def evaluate_customer_constraints(
    raw_customers: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Validate customers, assigning rule ``KEY`` to clean rows that violate a constraint."""
    df = replace_missing_with_null(raw_customers)
    key = "customer_id"
    results = _evaluate_with_key_counts(
        cleaning.customer_rules(policy), df, key, hot_keys(df, key)[key]
    )
    return _apply_key_rule(results, key, complete=col("name").isNotNull())


def evaluate_transaction_constraints(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
    customer_results: DataFrame | None = None,
) -> DataFrame:
    """Validate transactions, assigning rule ``KEY`` to clean rows that violate a constraint.

    Pass the materialized output of :func:`evaluate_customer_constraints` as ``customer_results``
    to avoid shuffling the customers again.
    """
    df = replace_missing_with_null(raw_transactions)
    key = "transaction_id"
    hot = hot_keys(df, key, "customer_id")
    if customer_results is None:
        registry = cleaning.build_customer_registry(raw_customers, policy)
    else:
        registry = _build_registry(customer_results)
    customer_flags = materialize_if_large(registry.select("customer_id", "loadable"))
    mark_customers = partial(
        cleaning.mark_known_customers, customers=customer_flags, hot=hot["customer_id"]
    )
    results = _evaluate_with_key_counts(
        cleaning.transaction_rules(), df, key, hot[key], mark_customers
    )
    return _apply_key_rule(results, key, complete=col("loadable"))


def held_back(rules: RuleSet, results: DataFrame) -> DataFrame:
    """Return the clean rows that violate a constraint, with repairs applied."""
    return rules.repair(results.filter(col("rule_id") == KEY_RULE)).select(
        *rules.columns
    )


def find_violations(
    clean_customers: DataFrame, clean_transactions: DataFrame
) -> DataFrame:
    """Return one row per table, violation type and key, listing columns where duplicates differ.

    It is sufficient to pass only the clean rows returned by :func:`held_back`.
    """
    tables = dict(zip(CONSTRAINTS, (clean_customers, clean_transactions), strict=True))
    violations = {
        name: _find_table_violations(df, *CONSTRAINTS[name])
        for name, df in tables.items()
    }
    return union_with_label(violations, "table_name")


def count_violations(
    clean_customers: DataFrame, clean_transactions: DataFrame
) -> DataFrame:
    """Count ``bad_rows`` per table and violation type, including zero counts."""
    tables = dict(zip(CONSTRAINTS, (clean_customers, clean_transactions), strict=True))
    counts = {
        name: _count_table_violations(df, *CONSTRAINTS[name])
        for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def _build_registry(customer_results: DataFrame) -> DataFrame:
    """Return the distinct clean customer IDs with a ``loadable`` flag.

    Only IDs rejected by ``KEY`` can repeat, so only those need deduplicating.
    """
    rule_id = col("rule_id")
    accepted_ids = customer_results.filter(rule_id.isNull()).select("customer_id")
    rejected_ids = (
        customer_results.filter(rule_id == KEY_RULE)
        .select("customer_id")
        .dropna()
        .distinct()
    )
    return union_with_label({True: accepted_ids, False: rejected_ids}, "loadable")


def _evaluate_with_key_counts(
    rules: RuleSet,
    df: DataFrame,
    key: str,
    hot: list,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Evaluate ``rules`` and add the number of clean rows per key as ``holders``.

    A single shuffle by key covers both deduplication and counting. Hot keys would skew that
    shuffle, so their rows are partitioned by content and counted separately. They are split off
    before ``enrich`` adds the columns the rules need, since that step may split the rows again.
    """
    clean_count = count_if(col("rule_id").isNull())
    is_hot = is_null_or_hot_key(key, hot)
    non_hot_df = enrich(df.filter(~is_hot) if hot else df)
    results = rules.verdicts(
        repartition_by_key(non_hot_df, key, estimate_aggregation_tasks(df))
    )
    results = results.withColumn("holders", clean_count.over(Window.partitionBy(key)))
    if not hot:
        return results
    hot_results = rules.verdicts(enrich(materialize(df.filter(is_hot))))
    hot_counts = hot_results.groupBy(key).agg(clean_count.alias("holders"))
    return results.unionByName(hot_results.join(broadcast(hot_counts), key, "left"))


def _apply_key_rule(results: DataFrame, key: str, complete: Column) -> DataFrame:
    is_violation = col(key).isNull() | (col("holders") > 1) | ~complete
    flagged = results.withColumn(
        "rule_id", coalesce("rule_id", when(is_violation, KEY_RULE))
    )
    return flagged.drop("holders", "known_customer", "loadable")


def _violation_count_exprs(
    key: str, required_cols: tuple[str, ...]
) -> dict[str, Column]:
    key_count = F.count(key)
    return {
        "null_key": F.count("*") - key_count,
        "repeated_key": when(key_count > 1, key_count).otherwise(0),
        **{f"null_{name}": count_if(col(name).isNull()) for name in required_cols},
    }


def _count_table_violations(
    df: DataFrame, key: str, required_cols: tuple[str, ...]
) -> DataFrame:
    count_exprs = _violation_count_exprs(key, required_cols)
    return (
        df.groupBy(key)
        .agg(*(count.alias(kind) for kind, count in count_exprs.items()))
        .agg(*(zeroifnull(F.sum(kind)).alias(kind) for kind in count_exprs))
        .select(
            stack({"violation": kind, "bad_rows": col(kind)} for kind in count_exprs)
        )
    )


def _find_table_violations(
    df: DataFrame, key: str, required_cols: tuple[str, ...]
) -> DataFrame:
    def name_if_differing(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    count_exprs = _violation_count_exprs(key, required_cols)
    differing_cols = concat_ws(
        ",", *map(name_if_differing, sorted(set(df.columns) - {key}))
    )
    per_key = df.groupBy(key).agg(
        differing_cols.alias("differing"),
        *(count.alias(kind) for kind, count in count_exprs.items()),
    )
    violations = (
        {
            "violation": kind,
            "key_value": col(key),
            "row_count": col(kind),
            "differing_columns": col("differing") if kind == "repeated_key" else None,
        }
        for kind in count_exprs
    )
    violating_keys = per_key.filter(greatest(*count_exprs) > 0)
    return violating_keys.select(stack(violations)).filter(col("row_count") > 0)
