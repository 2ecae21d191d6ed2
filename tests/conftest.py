import os
from pathlib import Path

import pytest

from tests import odd_tables
from tripmart.session import build_session
from tripmart.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with one task retry and a DST time zone. Results must not depend on the session time zone."""
    session = build_session(
        "tripmart-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory with the zone lookup and trip file manifest, but no trips, requests or readings."""
    tables = odd_tables.generate_tables()
    minimal_tables = {
        name: rows if name in ("zone_lookup", "trip_files") else []
        for name, rows in tables.items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), minimal_tables)


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
