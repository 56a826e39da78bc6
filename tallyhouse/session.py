"""SparkSession setup and execution helpers for partitioning, caching and concurrency."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings don't affect results, so the library also works with an externally created session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    COALESCE_CACHED: "true",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INPUT_BYTES_PER_PARTITION = 32 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

# On-disk bytes per aggregation task. Rows take about 15 times as much space in a hash table.
GROUPED_BYTES_SETTING = "spark.tallyhouse.groupedBytesPerTask"
GROUPED_BYTES_PER_TASK = 8 * 2**20

# Shuffle data is about 3 times the on-disk size, so 4 passes keep each pass smaller than the table.
MAX_SHUFFLE_PASSES = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster configuration overrides ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is explicitly configured.

    Adaptive query execution coalesces small partitions, but can't fix too few large ones.
    """
    sc = spark.sparkContext
    if not sc.getConf().contains(SHUFFLE_PARTITIONS):
        num_partitions = min(
            input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(SHUFFLE_PARTITIONS, max(num_partitions, sc.defaultParallelism))


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_aggregation_tasks(frame: DataFrame) -> int | None:
    """Estimate the tasks needed to aggregate ``frame``'s source files with bounded input per task.

    Return ``None`` if Spark's default of one task per core is sufficient.
    """
    spark = frame.sparkSession
    java_leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = map(java_leaves.apply, range(java_leaves.size()))
    file_relations = (leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation")
    input_bytes = sum(int(str(leaf.stats().sizeInBytes())) for leaf in file_relations)
    num_tasks = (
        input_bytes
        // int(spark.conf.get(GROUPED_BYTES_SETTING, str(GROUPED_BYTES_PER_TASK)))
        + 1
    )
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return min(num_tasks, MAX_SHUFFLE_PARTITIONS)


def estimate_shuffle_passes(spark: SparkSession, num_tasks: int) -> int:
    """Return how many passes a shuffle of ``num_tasks`` can be split into without idling a core.

    Splits keep at least two tasks per pass, as Spark would merge a union of single-partition
    inputs into one partition.
    """
    return min(
        max(num_tasks // max(spark.sparkContext.defaultParallelism, 2), 1),
        MAX_SHUFFLE_PASSES,
    )


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: close for stored tables, far too high after a join."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether ``frame`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` so its size statistics are accurate, and unpersist it on exit.

    Lineage is preserved, so cached blocks are recomputed if an executor is lost.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def cached_without_shuffles(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` like :func:`cached`, then immediately delete its shuffle files.

    Recomputing lost blocks requires rerunning the shuffle.
    """
    with cached(frame):
        # Spark's shuffle cleanup stops at any cached RDD, so it must start from this cache's RDD.
        cached_relation = (
            frame.select("*")
            ._jdf.queryExecution()
            .withCachedData()
            .collectLeaves()
            .head()
        )
        cached_relation.cacheBuilder().cachedColumnBuffers().cleanShuffleDependencies(
            False
        )
        yield frame


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each query planned in this context finishes.

    Otherwise the files remain until JVM garbage collection, and a multi-step job needs disk space
    for all of them at once. An existing ``SHUFFLE_CLEANUP`` setting is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 8
) -> dict:
    """Run a Spark ``action`` per item concurrently to use idle cores; return results by item."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with :func:`map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
