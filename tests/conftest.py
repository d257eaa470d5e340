import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendwatch.session import build_session
from spendwatch.sources.folders import Folder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a non-UTC time zone with a DST transition on 2024-03-10."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, odd_data):
    path = tmp_path_factory.mktemp("empty")
    for table_path in Path(odd_data).iterdir():
        pq.write_table(pq.read_schema(table_path).empty_table(), path / table_path.name)
    return str(path)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))
