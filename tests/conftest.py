from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from beatline.session import build_session

TABLES = ["incidents", "arrest_records", "violence_victims", "offender_registry", "police_stations",
          "incident_feed", "delayed_feed"]


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1``) below $TEST_DATA_DIR; ``odd``
    (nulls, repeated rows and keys) lies beside it."""
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="beatline-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="beatline-tests-"))
    yield session


@pytest.fixture(scope="session")
def duck_factory():
    cons = {}

    def get(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]
    return get


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
