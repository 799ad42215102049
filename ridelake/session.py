"""Spark session settings, the shared scratch directory and helpers for multi-step jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.sizing import input_bytes

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Codec for all Parquet files. Ids and timestamps are about a third smaller than with Spark's default.
COMPRESSION = "zstd"
_COALESCE_CONFIG_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_MIN_FILE_BYTES = 4 * 2**20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. They do not affect results."""
    builder = SparkSession.builder.appName("ridelake")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under :func:`run_folder`."""
    return f"{run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    It holds all intermediate results, and can be cleared as a whole once the application has ended.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ridelake/{sc.applicationId}"


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to the scratch directory, with any Parquet ``options``, and read it back.

    This truncates the lineage, survives executor loss and gives later joins accurate size statistics.
    """
    spark = frame.sparkSession
    path = work_folder(spark, "step")
    writer = coalesce_small_output(frame).write.option("compression", COMPRESSION)
    writer.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def coalesce_small_output(frame: DataFrame) -> DataFrame:
    """Reduce a small job's partition count if Spark would write one file per shuffle partition."""
    spark = frame.sparkSession
    if all(spark.conf.get(name) == "true" for name in _COALESCE_CONFIG_KEYS):
        return frame
    num_files = (
        input_bytes(frame) // _MIN_FILE_BYTES + spark.sparkContext.defaultParallelism
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(num_files) if 4 * num_files < shuffle_partitions else frame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across several actions and unpersist on exit. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
