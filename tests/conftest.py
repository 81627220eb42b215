import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from crashgrid.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crashgrid-tests-")
    session = build_session("local[4]", app="crashgrid-tests", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.crashgrid.output.dir": f"{scratch}/out",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
