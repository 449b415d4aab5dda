"""Shared fixtures for the local Spark session and test data directories."""

import os
import sys

import pytest

from studylog.operators.windows import HOT_GROUP_SETTING
from studylog.session import create_session
from studylog.sources.release import Release
from tests.support.tables import make_edge_case_tables, write_data_folder

pytest.register_assert_rewrite("tests.support.comparison")


@pytest.fixture(scope="session")
def spark():
    is_linux = sys.platform == "linux"
    # A large UTC offset exposes date logic that depends on the session time zone.
    settings = {
        "spark.driver.memory": "4g",
        # Without its native library, Hadoop spawns a process for every file it writes.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
        * is_linux,
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_option(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    originals = {}

    def set_option(key, value):
        originals.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, original in originals.items():
        if original is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original)


@pytest.fixture
def small_hot_groups(set_option):
    """Lower the hot-group threshold so that small tables exercise the skew-handling path."""
    set_option(HOT_GROUP_SETTING, 40)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize over the data directories, splitting hot groups for the edge-case data."""
    if request.param == "odd_dir":
        request.getfixturevalue("small_hot_groups")
    return request.getfixturevalue(request.param)


@pytest.fixture
def new_release(spark, tmp_path):
    """Return a factory for empty, named releases. The space in the path tests path handling."""
    return lambda name="release": Release(spark, str(tmp_path / f"the {name}"))
