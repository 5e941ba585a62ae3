import os
from pathlib import Path

import pytest

from groundstop.plans.airports import build_airport_dimension
from groundstop.plans.stamps import with_processed_time
from groundstop.schemas import RAW_AIRPORTS
from groundstop.session import build_session
from groundstop.storage.catalog import DDS_AIRPORT
from groundstop.storage.periods import PeriodGranularity
from groundstop.storage.warehouse import Warehouse
from tests import awkward, made_up
from tests.support import at, create_df, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many plans on few rows, so the optimising JIT compiler is not worth its cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_folder(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), PeriodGranularity.MONTH)


@pytest.fixture
def with_airports(spark, warehouse):
    """Return a warehouse with the synthetic airports loaded into its airport dimension."""
    airport_dim = build_airport_dimension(
        create_df(spark, made_up.AIRPORTS, RAW_AIRPORTS)
    )
    warehouse[DDS_AIRPORT].replace(
        with_processed_time(airport_dim, at("2025-01-01T00:00"))
    )
    return warehouse


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds the sample set {name}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
