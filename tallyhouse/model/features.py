"""Feature engineering for the eight transaction features, and the stratified train/test split."""

import math
from collections import Counter
from collections.abc import Callable
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, month, try_divide, when

from tallyhouse.functions.dates import weekday_name
from tallyhouse.functions.ratios import percent
from tallyhouse.functions.reshape import stack
from tallyhouse.functions.segments import is_fraud, is_high_amount, is_labelled
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keys import split_by_key
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.operators.sampling import draw_strata, to_exact_fraction
from tallyhouse.schemas import INT, TEXT, schema
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.scratch import materialize, materialize_sequentially
from tallyhouse.sources.warehouse import COMPACT_PARQUET

FEATURES = (
    "amount",
    "account_age_days",
    "credit_score",
    "tx_type_enc",
    "acct_type_enc",
    "day_enc",
    "month",
    "is_high_amount",
)

# Input columns that the features are derived from.
SOURCE_COLUMNS = (
    "date_id",
    "transaction_type",
    "amount",
    "account_type",
    "account_age_days",
    "credit_score",
)

SEED = 42
TEST_FRACTION = 0.2

# Up to this many category values are indexed on the driver; beyond that, indexing is distributed.
MAX_LOCAL_CODES = 10_000

CATEGORY_CODE_SCHEMA = schema(feature=TEXT, value=TEXT, code=INT)


def categorical_columns() -> dict[str, Column]:
    """Map each categorical feature name to the string column it encodes."""
    return {
        "tx_type_enc": col("transaction_type"),
        "acct_type_enc": col("account_type"),
        "day_enc": weekday_name(col("date_id")),
    }


def examples(facts_with_customer: DataFrame) -> DataFrame:
    """Return the labelled facts that have no missing feature inputs."""
    labelled_df = facts_with_customer.filter(is_labelled())
    return labelled_df.select("transaction_id", *SOURCE_COLUMNS, "fraud_label").dropna()


def materialize_examples(facts_with_customer: DataFrame) -> DataFrame:
    """Write :func:`examples` to a scratch table, joining large inputs to customers in chunks."""
    chunks = map(examples, split_by_key(facts_with_customer, "customer_id"))
    return materialize_sequentially(chunks, **COMPACT_PARQUET)


def category_codes(df: DataFrame) -> DataFrame:
    """Index each category's values from 0 in code point order. The result is cheap to re-read."""
    category_cols = (
        column.alias(name) for name, column in categorical_columns().items()
    )
    combinations_df = df.select(*category_cols).distinct()
    values_df = combinations_df.select(
        stack({"feature": n, "value": col(n)} for n in categorical_columns())
    )
    local_rows = (
        values_df.distinct().orderBy("feature", "value").take(MAX_LOCAL_CODES + 1)
    )
    if len(local_rows) <= MAX_LOCAL_CODES:
        by_feature = (
            group for _, group in groupby(local_rows, key=lambda row: row.feature)
        )
        code_rows = [
            (*row, code) for group in by_feature for code, row in enumerate(group)
        ]
        return create_local_dataframe(df.sparkSession, code_rows, CATEGORY_CODE_SCHEMA)
    ranked_df = add_running_totals(
        values_df.distinct(), ["feature"], col("value"), {"place": lit(1)}
    )
    return materialize(
        ranked_df.withColumn("code", col("place") - 1).to(CATEGORY_CODE_SCHEMA)
    )


def encode(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add the feature columns to customer-enriched facts. Unseen categories are encoded as null."""
    for name, column in categorical_columns().items():
        lookup_df = (
            codes_df.filter(col("feature") == name)
            .select("value", "code")
            .toDF("_value", name)
        )
        df = lookup_join(
            df.withColumn("_value", column), lookup_df, "_value", "left"
        ).drop("_value")
    return df.withColumns(
        {
            "month": month("date_id"),
            "is_high_amount": is_high_amount(col("amount")).cast("int"),
        }
    )


def build_encoded_examples(
    facts_with_customer: DataFrame, split_seed: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded examples and their category codes. Both are cheap to re-read.

    If ``split_seed`` is given, also add the ``split`` column using :func:`with_split`.
    """
    examples_df = materialize_examples(facts_with_customer)
    codes_df = category_codes(examples_df)
    if split_seed is not None:
        examples_df = with_split(examples_df, seed=split_seed)
    return encode(examples_df, codes_df), codes_df


def with_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: a random train/test assignment of exact size, stratified by fraud label."""
    return df.withColumn("split", assign_split(df, test_fraction, seed))


def assign_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return the expression for :func:`with_split`, which needs only a row's id and label."""
    is_test = stratified_sample_mask(
        df, lambda size: math.ceil(to_exact_fraction(test_fraction) * size), seed
    )
    return when(is_test, "test").otherwise("train")


def stratified_sample_mask(
    df: DataFrame, sample_size_fn: Callable[[int], int], seed: int | str
) -> Column:
    """Return a mask for exactly ``sample_size_fn(row count)`` rows, stratified by fraud label."""

    def allocate_sample(class_counts: Counter) -> dict[bool, int]:
        sample_size = sample_size_fn(class_counts.total())
        fraud_count = math.floor(
            sample_size * Fraction(class_counts[True], class_counts.total() or 1)
            + Fraction(1, 2)
        )
        return {True: fraud_count, False: sample_size - fraud_count}

    return draw_strata(df, ["transaction_id"], is_fraud(), allocate_sample, seed)


def in_split(name: str) -> Column:
    """Return a predicate for the rows that :func:`with_split` assigned to split ``name``."""
    return col("split") == name


def balanced_weights(legit_count: Column, fraud_count: Column) -> tuple[Column, Column]:
    """Return the per-row weights that give each non-empty class the same total weight."""
    num_classes = (legit_count > 0).cast("int") + (fraud_count > 0).cast("int")
    weight_per_class = try_divide(legit_count + fraud_count, num_classes)
    return try_divide(weight_per_class, legit_count), try_divide(
        weight_per_class, fraud_count
    )


def class_weights(train_df: DataFrame) -> DataFrame:
    """Return the balanced ``weight`` of each ``fraud_label`` present in the training data."""
    weights = balanced_weights(count_if(~is_fraud()), count_if(is_fraud()))
    by_label = (
        {"fraud_label": label, "weight": weight} for label, weight in enumerate(weights)
    )
    return train_df.agg(stack(by_label)).dropna()


def label_balance(split_df: DataFrame) -> DataFrame:
    """Return fraud counts and rates overall and per split, with the training class weights."""

    def summarize_split(split: str) -> dict:
        split_filter = lit(True) if split == "all" else in_split(split)
        row_count = count_if(split_filter)
        fraud_count = count_if(split_filter & is_fraud())
        weights = (
            balanced_weights(row_count - fraud_count, fraud_count)
            if split == "train"
            else (None, None)
        )
        return {
            "split": split,
            "row_count": row_count,
            "fraud_count": fraud_count,
            "fraud_pct": percent(fraud_count, row_count),
            "legit_weight": weights[0],
            "fraud_weight": weights[1],
        }

    return split_df.agg(stack(map(summarize_split, ("all", "train", "test"))))
