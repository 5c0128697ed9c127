import os
from pathlib import Path

import pytest

from libgauge.operators import skew
from libgauge.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import SOURCE_SCHEMAS, session_settings, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with a large UTC offset, to expose time zone dependencies. Failed tasks are retried once."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parent.parent),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[4, 2]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def regular(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SOURCE_SCHEMAS, [])
    )


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Simulate large tables: disable auto-broadcast joins and partition coalescing, and lower the hot key threshold."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
