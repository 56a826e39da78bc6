"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.reshape import union_all
from tallyhouse.session import transient_shuffles
from tallyhouse.sources.folders import Folder

# Active scopes, outermost first. Each deletes its registered folders on exit.
_SCOPES: ContextVar[tuple[ExitStack, ...]] = ContextVar("scratch_scopes", default=())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders and tables created in a block or function when it exits.

    DataFrames that read from them must not be used afterwards; see :func:`materialize_result`.
    """
    with ExitStack() as scope, _with_scopes((*_SCOPES.get(), scope)):
        yield


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder accessible to all executors and return its path.

    It is deleted when the innermost :func:`scratch_scope` exits, or otherwise on application exit.
    """
    path, cleanup = shared_root(spark).create_temporary(f"tallyhouse-{purpose}")
    if scopes := _SCOPES.get():
        scopes[-1].callback(cleanup)
    return path


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Write ``frame`` as Parquet to a folder from :func:`create_scratch_folder` and read it back.

    Unlike a cache, the table survives executor loss, supports column pruning on later reads, and
    provides accurate size statistics for join planning. ``options`` are passed to the writer.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    with transient_shuffles(spark):
        frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_sequentially(dfs: Iterable[DataFrame], **options: str) -> DataFrame:
    """Materialize and union DataFrames, keeping shuffle files on disk for only one at a time."""
    return union_all(materialize(df, **options) for df in dfs)


def materialize_result(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` outside the innermost scope so it remains usable after that exits."""
    with _with_scopes(_SCOPES.get()[:-1]):
        return materialize(frame)


def shared_root(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return Folder(spark, sc.getCheckpointDir())


@contextmanager
def _with_scopes(scopes: tuple[ExitStack, ...]) -> Iterator[None]:
    token = _SCOPES.set(scopes)
    try:
        yield
    finally:
        _SCOPES.reset(token)
