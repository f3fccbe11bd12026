import os
import tempfile

import duckdb
import pytest

from tessera.session import build_session
from tessera.sources.tables import TABLE_NAMES, Tables


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "tessera-tests", 8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def tables(spark, sf001):
    return Tables(spark, sf001)


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, int) and not isinstance(v, bool):
        v = float(v)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if hasattr(v, "as_tuple"):
        return float(f"{float(v):.9g}")
    return v


def same_rows(a, b) -> bool:
    left = sorted(repr(tuple(norm(x) for x in r)) for r in a)
    right = sorted(repr(tuple(norm(x) for x in r)) for r in b)
    return left == right
