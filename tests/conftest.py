import os
from pathlib import Path

import pytest

from quipuline.session import build_session
from quipuline.settings import TASK_ROWS_SETTING, session_settings
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--all-tables",
        action="store_true",
        help="repeat the tests of odd and empty tables on samples",
    )


def pytest_collection_modifyitems(config, items):
    """Deselect the sample-data variants of ``any_dir`` tests unless ``--all-tables`` is set: they are slow and catch the least."""

    def is_sample_variant(item) -> bool:
        return (
            hasattr(item, "callspec")
            and item.callspec.params.get("any_dir") == "small_dir"
        )

    if not config.getoption("--all-tables"):
        config.hook.pytest_deselected(
            items=[item for item in items if is_sample_variant(item)]
        )
        items[:] = [item for item in items if not is_sample_variant(item)]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Code compilation and file creation dominate the runtime on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def tiny_tasks(spark):
    """Treat groups of more than ten rows as hot keys, so that small tables exercise the skew-handling code paths."""
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def any_task_size(request):
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")
