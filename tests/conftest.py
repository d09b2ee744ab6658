"""Shared fixtures: a local Spark session (up to two attempts per task) and per-test directories."""

import gzip
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from quayside import filesystem
from quayside.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from quayside.session import build_session
from quayside.sinks.warehouse import Warehouse
from quayside.sources.stage import FolderStage
from tests.odd_inputs import write_inputs


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> Path:
    return write_inputs(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["generated", "odd"])
def input_folder(request, data_dir, odd_folder) -> str:
    return str(odd_folder if request.param == "odd" else data_dir / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stage(spark, tmp_path) -> FolderStage:
    (tmp_path / "stage").mkdir()
    return FolderStage(spark, str(tmp_path / "stage"))


@pytest.fixture
def put(stage):
    """Return a helper that writes lines to a staged file, gzipped if its name ends in ``.gz``."""

    def write_file(name: str, *lines: str) -> Path:
        path = Path(stage.root, name)
        content = "".join(f"{line}\n" for line in lines).encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        return path

    return write_file


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that simulates a crash just before or after the n-th commit."""

    @contextmanager
    def simulate_crash(commit: int = 1, committed: bool = False):
        create_marker = filesystem.create_marker
        calls = []

        def create_marker_or_fail(spark, path):
            calls.append(path)
            if committed or len(calls) != commit:
                create_marker(spark, path)
            if len(calls) == commit:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(filesystem, "create_marker", create_marker_or_fail)
            yield

    return simulate_crash


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, spark):
    """Run a test with default settings, then with broadcasts off and all duplicate keys salted."""
    settings = {BROADCAST_BYTES_SETTING: "-1", HOT_KEY_ROWS_SETTING: "2"}
    if request.param == "salted":
        for key, value in settings.items():
            spark.conf.set(key, value)
    yield request.param
    for key in settings:
        spark.conf.unset(key)
