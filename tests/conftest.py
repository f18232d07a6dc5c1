import os

import pytest

from gradfree.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import SAMPLE_TABLES, WEIGHT_TABLES, copy_tables, write_table


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "4",
        # A time zone far from UTC exposes jobs whose dates depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gradfree tests", "local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, small_tables)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    copy_tables(small_tables, data_dir, WEIGHT_TABLES)
    for name in SAMPLE_TABLES:
        write_table(data_dir, name, [])
    return str(data_dir)
