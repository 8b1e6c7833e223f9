import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_data import write_edge_case_datasets
from wardlake.session import get_session
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import CHECKPOINT_SETTING, Scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("wardlake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path of a dataset large enough to evaluate models and estimates."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_datasets(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_records(odd_data) -> list[dict]:
    return pq.read_table(Path(odd_data, "patient_raw.parquet")).to_pylist()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), prefix=f"test_{uuid.uuid4().hex[:8]}_")


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir
