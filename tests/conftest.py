import os
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rxlantern import runtime
from rxlantern.runtime import SESSION_SETTINGS
from tests import building
from tests.events import capture_spark_events

# Tests run thousands of tiny queries, too short to benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare jobs with SQL on this folder of TEST_DATA_DIR, not on the awkward tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing, skew join handling and automatic broadcast joins."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def nothing_is_small(uncoalesced, monkeypatch):
    """Extend ``uncoalesced`` by also disabling explicit broadcasts of lookup tables."""
    monkeypatch.setattr(runtime, "MAX_LOOKUP_ROWS", 0)


@pytest.fixture
def shuffle_reads(spark, tmp_path_factory) -> Callable[[Callable], list[list[int]]]:
    """Return a function that runs an action and lists shuffle records read per task, by stage."""

    def measure_shuffle_reads(action: Callable) -> list[list[int]]:
        reads_by_stage = defaultdict(list)
        for event in capture_spark_events(
            spark, tmp_path_factory.mktemp("events"), action
        ):
            if read_metrics := event.get("Task Metrics", {}).get(
                "Shuffle Read Metrics"
            ):
                reads_by_stage[event["Stage ID"]].append(
                    read_metrics["Total Records Read"]
                )
        return [task_reads for task_reads in reads_by_stage.values() if any(task_reads)]

    return measure_shuffle_reads


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory) -> str:
    """Data directory with the small tables plus edge-case rows for every rule boundary."""
    return building.write_edge_case_data_dir(
        tmp_path_factory.mktemp("awkward"), Path(small)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Data directory with rule tables but no claims."""
    return building.write_data_dir(tmp_path_factory.mktemp("empty"))
