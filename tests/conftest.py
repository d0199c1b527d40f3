import pytest

from gridframe.session import build_session
from tests.boundary_tables import write_boundary_tables
from tests.rough_tables import write_dirty_copy
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark():
    """SparkSession in a zone with a half-hour offset and DST shift, to expose time zone dependence."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def rough(tmp_path_factory):
    """Directory of sample tables with many additional data quality issues."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(get_sample_dir("sf0.01"), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def boundary(tmp_path_factory):
    """Directory of tables in which nearly every row falls on a window boundary."""
    data_dir = tmp_path_factory.mktemp("boundary")
    write_boundary_tables(data_dir)
    return str(data_dir)
