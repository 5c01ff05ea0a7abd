import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from legible.operators import skew
from legible.session import start_session
from legible.sources.stores import FolderStore
from tests.examples import session_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Make the library importable by Python workers, as it would be when installed on a cluster.
    paths = [str(Path(__file__).parent.parent), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def export(data_dir: Path) -> str:
    """Return the export path for end-to-end query tests. Override it with ``TEST_EXPORT``."""
    return str(data_dir / os.environ.get("TEST_EXPORT", "sf0.01"))


@pytest.fixture
def destination(spark: SparkSession, tmp_path: Path) -> FolderStore:
    return FolderStore(spark, str(tmp_path / "destination"))


@pytest.fixture
def at_scale(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate large tables: disable auto-broadcast and lower the hot key threshold to 3 rows."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: once with small-table query plans and once with large-table plans."""
    if request.param == "large":
        request.getfixturevalue("at_scale")
