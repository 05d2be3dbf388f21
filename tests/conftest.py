import os
import pickle
from pathlib import Path

import pytest
from pyspark import RDD

from scoreloom.session import build_session
from scoreloom.sources.tables import create_local_table

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(data_root) -> str:
    """Return the path of the dataset with extra nulls and duplicates, or of the same-size clean one if it is missing."""
    return str(data_root / ("odd" if (data_root / "odd").exists() else "sf0.01"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_table(spark, rows, schema)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def collected(spark, monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each result collected to the driver during the test."""
    sizes = []

    def track_result_size(collect):
        def wrapper(dataset):
            rows = collect(dataset)
            sizes.append(len(pickle.dumps(rows)))
            return rows

        return wrapper

    for cls in (RDD, type(spark.range(0))):
        monkeypatch.setattr(cls, "collect", track_result_size(cls.collect))
    return sizes
