import os
from pathlib import Path

import pytest

from shiplag import get_spark
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark(
        "shiplag-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "scratch"),
            "spark.sql.warehouse.dir": str(tmp_path_factory.getbasetemp() / "catalog"),
            "spark.driver.memory": "4g",
            # The tests run many small plans, for which the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Fail on codegen compilation errors instead of falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), lines=0)


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists the scratch directory entries created since the test began."""
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(root.glob("shiplag-*/*"))
    return lambda: sorted(
        path.name for path in set(root.glob("shiplag-*/*")) - existing_paths
    )


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
