import os

import pytest

from fangrid.session import build_session
from fangrid.sources import scratch
from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_DATA_CONF, spark_conf, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


class Datasets(dict):
    def __missing__(self, name):
        """Return the path of a dataset under TEST_DATA_DIR, or skip the test if it is unavailable."""
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        data_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
        if not os.path.isdir(data_dir):
            pytest.skip(f"TEST_DATA_DIR has no dataset {name}")
        return data_dir


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Map dataset names to directories: the edge-case dataset, an empty dataset, and those under TEST_DATA_DIR."""
    return Datasets(
        awkward=write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        empty=write_dataset(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def stored_tables(monkeypatch):
    """Capture every intermediate table materialized during the test."""
    tables, original_store = [], scratch._store

    def store_and_capture(df, path):
        tables.append(original_store(df, path))
        return tables[-1]

    monkeypatch.setattr(scratch, "_store", store_and_capture)
    return tables


@pytest.fixture
def large_data_plans(spark):
    with spark_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small data plans", "large data plans"])
def either_plan(request, spark):
    with spark_conf(
        spark, LARGE_DATA_CONF if request.param == "large data plans" else {}
    ):
        yield
