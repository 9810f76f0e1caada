import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import write_dataset
from tillroll.session import build_session
from tillroll.sources import scratch, tables
from tillroll.sources.parquet_files import parquet_writer
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # Listing a few dozen local directories on the driver is faster than launching a job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame the test writes as a table or an intermediate result."""
    written_dfs = []

    def recording_writer(df):
        written_dfs.append(df)
        return parquet_writer(df)

    for module in (scratch, tables):
        monkeypatch.setattr(module, "parquet_writer", recording_writer)
    return written_dfs


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the typical, large, edge-case and empty datasets, by name."""
    return {
        "typical": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
