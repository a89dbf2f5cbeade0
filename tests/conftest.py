import os
from pathlib import Path

import pytest

from kinreach.session import build_session
from kinreach.storage.folders import Folder
from kinreach.storage.scratch import release_scratch
from tests.odd_tables import make_edge_case_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to verify that results are independent of the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("kinreach-tests", "local[*]", spark_conf)
    yield session
    release_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample archives")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["sample_archive", "odd_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
