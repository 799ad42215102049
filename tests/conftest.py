import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from ridelake.session import build_session
from ridelake.sources.database import Database
from ridelake.sources.operational import Source
from tests.odd_rows import generate_edge_case_tables
from tests.support import BROADCAST_THRESHOLD_KEY, get_physical_plan, override_conf
from tests.tables import make_small_network, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    java_options = [
        # The tests run many short jobs, for which the optimising JIT compiler does not pay off.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
    ]
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A zone with daylight saving exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Brussels",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that every table is treated as large."""
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, -1):
        yield


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of each write during a test, keyed by output path."""
    plans = {}

    def with_plan_capture(write_method: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *path: str) -> None:
            plans["".join(path)] = get_physical_plan(writer._df)
            write_method(writer, *path)

        return wrapper

    for method_name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            with_plan_capture(getattr(DataFrameWriter, method_name)),
        )
    return plans


@pytest.fixture
def source_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable:
    """Return a factory that builds a source from the small network and the given tables."""

    def build_source(**tables: list[dict]) -> Source:
        folder = write_tables(
            tmp_path_factory.mktemp("source"), **make_small_network(**tables)
        )
        return Source.folder(spark, folder)

    return build_source


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> Database:
    """Create an empty in-memory Derby database inside the Spark JVM, so no server is needed."""
    return Database(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", connections=3
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the sf0.001 tables with edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        data_root / "sf0.001",
        **generate_edge_case_tables(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
