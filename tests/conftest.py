import os

import pytest

from edgeweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="edgeweave-tests",
                            shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def edge_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "src long, dst long")
