"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a year of date partitions on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They do not affect results, so any session works."""
    builder = SparkSession.builder.appName("adlens").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/adlens/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, for plans that reuse it.

    Unlike a cache, the files survive executor loss. They also provide size statistics, which Spark uses to decide
    whether the table is small enough to broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def reading_in_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily split file scans into at least ``tasks`` partitions, provided the input is large enough."""
    conf_key = "spark.sql.files.minPartitionNum"
    previous_value = spark.conf.get(conf_key, None)
    if tasks <= int(previous_value or spark.sparkContext.defaultParallelism):
        yield
        return
    spark.conf.set(conf_key, tasks)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], max_workers: int = 8
) -> None:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
