import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_source_tables
from txrisk.operators.skew import MIN_ROWS_SETTING, PARTS_SETTING
from txrisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset and daylight saving exposes any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Return the directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_source(spark, awkward, tmp_path_factory) -> str:
    """Write the edge-case tables and return their directory."""
    return write_source_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hot_keys(configure):
    """Lower the hot-key threshold and disable auto-broadcast joins, so small tables exercise large-table code paths."""
    configure(
        {
            MIN_ROWS_SETTING: 4,
            PARTS_SETTING: 24,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["ordinary", "hot"])
def any_skew(request):
    """Run a test with and without hot keys."""
    if request.param == "hot":
        request.getfixturevalue("hot_keys")
