from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from hearthledger import Settings, build_session
from tests.compare import get_physical_plan
from tests.extracts import SourceDataBuilder
from tests.messy import generate_messy_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # On small test inputs, code generation and compilation take far longer than execution.
    fast_startup_conf = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # The status tracker must show a task as soon as it starts.
            "spark.ui.liveUpdate.period": "0",
            **fast_startup_conf,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return generate_messy_sources(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return SourceDataBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def office() -> SourceDataBuilder:
    return SourceDataBuilder()


@pytest.fixture
def stored(tmp_path) -> Settings:
    """Return default settings with a temporary per-test warehouse."""
    return Settings(warehouse_dir=str(tmp_path / "warehouse"))


@pytest.fixture
def session_options(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf: dict[str, str] = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame staged, stored or exported during the test."""
    plans: list[str] = []

    def wrap_write(write: Callable) -> Callable:
        def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            plans.append(get_physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return record_and_write

    for method in ("save", "parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
        )
    return plans
