import os
import tempfile

import pytest

from shelfwise.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session("shelfwise-tests", cores=8, work_dir=work)
    s.conf.set("spark.sql.shuffle.partitions", "8")
    yield s
    s.stop()
