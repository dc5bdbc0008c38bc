import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from cinerank.session import build_session
    scratch = tempfile.mkdtemp(prefix="cinerank-tests-")
    session = build_session("local[*]", app_name="cinerank-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                                        "cinerank.output.dir": os.path.join(scratch, "tables")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf("odd")
