"""Per-feature explanations for transactions flagged by the random forest.

Each split on a transaction's decision path changes the fraud probability from the parent node's to
the child's. That change is attributed to the split feature. Averaged over the trees, the
decomposition is exact: the forest's base rate plus all contributions equals the probability.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from tallyhouse.model import features
from tallyhouse.model.features import FEATURES
from tallyhouse.model.forest import assemble, predict
from tallyhouse.schemas import DOUBLE, INT, LONG, TEXT, schema
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.scratch import materialize, create_scratch_folder

EXPLANATION_SCHEMA = schema(
    transaction_id=TEXT,
    fraud_probability=DOUBLE,
    base_rate=DOUBLE,
    position=INT,
    feature=TEXT,
    value=TEXT,
    contribution=DOUBLE,
)
LEAF_CONTRIBUTION_SCHEMA = schema(
    leaf_key=LONG, base_rate=DOUBLE, **dict.fromkeys(FEATURES, DOUBLE)
)


def explain_flags(
    forest: RandomForestClassificationModel | None, encoded_df: DataFrame
) -> DataFrame:
    """Return each feature's value and contribution, as eight rows per flagged transaction.

    ``position`` 1 is the feature that raised the probability most. Categorical values are decoded.
    """
    spark = encoded_df.sparkSession
    if forest is None:
        return create_local_dataframe(spark, [], EXPLANATION_SCHEMA)
    display_cols = {
        name: col(name) for name in FEATURES
    } | features.categorical_columns()
    values = array(*(display_cols[name].cast("string") for name in FEATURES))
    flagged_df = materialize(
        predict(forest, encoded_df)
        .filter(col("fraud_predicted") == 1)
        .select(
            "transaction_id", "fraud_probability", values.alias("values"), *FEATURES
        )
    )
    with_leaves_df = forest.copy().setLeafCol("leaves").transform(assemble(flagged_df))
    leaf_keys_df = with_leaves_df.select(
        "transaction_id", posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    ).withColumn(
        "leaf_key", col("leaf").cast("long") * forest.getNumTrees + col("tree")
    )
    # Broadcast the leaf contributions: they are about the size of the model, which every task
    # already holds. A shuffle join would shuffle one row per flagged transaction and tree, twice.
    contributions_df = (
        leaf_keys_df.join(
            broadcast(compute_leaf_contributions(spark, forest)), "leaf_key"
        )
        .groupBy("transaction_id")
        .agg(
            avg("base_rate").alias("base_rate"),
            array(*map(avg, FEATURES)).alias("contributions"),
        )
    )
    entries = (
        struct(
            (-col("contributions")[index]).alias("order"),
            lit(name).alias("feature"),
            col("values")[index].alias("value"),
            col("contributions")[index].alias("contribution"),
        )
        for index, name in enumerate(FEATURES)
    )
    return (
        flagged_df.join(contributions_df, "transaction_id")
        .select("*", posexplode(sort_array(array(*entries))).alias("place", "entry"))
        .select("*", "entry.*", (col("place") + 1).alias("position"))
        .select(*EXPLANATION_SCHEMA.names)
    )


def compute_leaf_contributions(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> DataFrame:
    """Return one row per leaf with its tree's base rate and the feature contributions on its path.

    The table's size is bounded by the forest's hyperparameters, regardless of data volume.
    """
    num_trees, leaf_rows = forest.getNumTrees, []
    for tree_id, nodes in enumerate(get_tree_nodes(spark, forest)):
        for leaf_id, contributions in enumerate(_iter_leaf_contributions(nodes)):
            leaf_rows.append((leaf_id * num_trees + tree_id, *contributions))
    return create_local_dataframe(spark, leaf_rows, LEAF_CONTRIBUTION_SCHEMA)


def get_tree_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[dict[int, Row]]:
    """Return each tree's nodes keyed by id, with their children, prediction and fraud rate."""
    nodes_by_tree = groupby(_read_saved_nodes(spark, forest), key=attrgetter("treeID"))
    return [{node.id: node for node in nodes} for _, nodes in nodes_by_tree]


def _read_saved_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[Row]:
    """Save the model and read its nodes; MLlib exposes internal nodes' class weights only there."""
    model_path = f"{create_scratch_folder(spark, 'forest')}/model"
    forest.save(model_path)
    weights = col("impurityStats")
    fraud_rate = zeroifnull(try_divide(weights[1], weights[0] + weights[1])).alias(
        "rate"
    )
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    split_cols = ("leftChild", "rightChild", "split.featureIndex")
    return sorted(
        nodes_df.select("treeID", "id", *split_cols, "prediction", fraud_rate).collect()
    )


def _iter_leaf_contributions(nodes: dict[int, Row]) -> Iterator[tuple[float, ...]]:
    """Yield the base rate and feature contributions per leaf, in MLlib's left-to-right order."""
    root = nodes[0]
    stack = [(root, [0.0] * len(FEATURES))]
    while stack:
        node, contributions = stack.pop()
        if node.leftChild < 0:
            yield (root.rate, *contributions)
            continue
        for child in (nodes[node.rightChild], nodes[node.leftChild]):
            child_contributions = contributions.copy()
            child_contributions[node.featureIndex] += child.rate - node.rate
            stack.append((child, child_contributions))
