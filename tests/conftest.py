import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources import scratch
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.warehouse import Warehouse
from tests import bank
from tests.support import settings


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The JVM's optimizing JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Path to a sample dataset large enough for statistical assertions."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small dataset with boundary values, nulls, duplicates and conflicting keys."""
    return bank.write_inputs(
        tmp_path_factory.mktemp("awkward"), **bank.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset in which every input table is empty."""
    return bank.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "larger_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def own_scratch(spark, monkeypatch) -> Folder:
    """Per-test folder for scratch tables, isolated from other running applications."""
    folder = Folder(spark, scratch.create_scratch_folder(spark, "test"))
    monkeypatch.setattr(scratch, "shared_root", lambda _: folder)
    return folder


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
