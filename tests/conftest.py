import itertools
import logging
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcel_ledger.__main__ import SESSION_SETTINGS
from tests.inspection import spark_settings
from tests.tables import append_parquet_file


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        **SESSION_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Fail on codegen compilation errors instead of falling back to slower interpreted execution.
        "spark.sql.codegen.fallback": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def source(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that creates a new source directory from `table_name=rows` keyword arguments."""
    source_dirs = (tmp_path / f"source-{index}" for index in itertools.count(1))

    def make_source_dir(**tables: Iterable[Mapping]) -> str:
        source_dir = next(source_dirs)
        for table_name, rows in tables.items():
            append_parquet_file(source_dir, table_name, *rows)
        return str(source_dir)

    return make_source_dir


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def report(caplog: pytest.LogCaptureFixture) -> Callable[[str], dict]:
    """Return a function that looks up the metrics most recently logged with a given message prefix."""
    caplog.set_level(logging.INFO, "parcel_ledger")
    return lambda prefix: [
        record.args for record in caplog.records if record.msg == f"{prefix}: %s"
    ][-1]


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
