"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each edge is stored once,
as ``high`` and ``low``. Neither step increases the edge count or collects adjacency lists. The
minimum neighbour comes from an aggregation, so the algorithm tolerates skew such as a hub node
with a third of all edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallyhouse.functions.reshape import stack
from tallyhouse.llm.frames import is_broadcastable
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, materialize_result, scratch_scope


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root node ``id`` to its ``component``, given edges with columns ``a``, ``b``.

    A component is identified by its root, the smallest id, which has no output row. Duplicate
    edges, self-loops and edges with a null endpoint do not affect the result.
    """
    endpoints = (greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    edges = materialize(input_edges.filter(col("a") != col("b")).select(*endpoints))
    broadcast = is_broadcastable(edges)
    while not _is_star_forest(edges):
        with scratch_scope():
            edges = materialize_result(
                _small_star(_large_star(edges, broadcast), broadcast).distinct()
            )
    return edges.toDF("id", "component")


def _large_star(edges: DataFrame, broadcast: bool) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_min_neighbour(edges, "low", broadcast)
    rewired_edges = edges_with_min.select("high", coalesce("least", "low").alias("low"))
    return rewired_edges if broadcast else materialize(rewired_edges)


def _small_star(edges: DataFrame, broadcast: bool) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    edges_with_min = _with_min_neighbour(edges, "high", broadcast)
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges_with_min.select(high.alias("high"), col("least").alias("low"))


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, broadcast: bool
) -> DataFrame:
    """Add ``least``, the minimum smaller neighbour of ``endpoint_col``, or null if it has none."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "least")
    if broadcast:
        return edges.join(F.broadcast(min_neighbours), endpoint_col, "left")
    return lookup_join(edges, materialize(min_neighbours), endpoint_col, "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = [
        {"node": col("high"), "is_high": True},
        {"node": col("low"), "is_high": False},
    ]
    nodes = edges.select(stack(endpoints)).groupBy("node")
    return (
        nodes.agg((F.max("is_high") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
