"""SparkSession helpers and tuned defaults. The jobs also run on any other session."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by a hot chart or credit key, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Chart files compress about 20x, so even small files are worth reading in parallel.
    "spark.sql.files.openCostInBytes": "256k",
    # Python workers hold several copies of each batch, and pages quickly fill the 64 MB default.
    _ARROW_BATCH_BYTES_KEY: "4m",
    # Loads and graph steps repeat many small plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state never expires, so keep it off-heap and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session on the spark-submit master, or locally with ``local_cores`` threads."""
    builder = SparkSession.builder.appName("chartwright").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.sql.shuffle.partitions": local_cores,
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": local_cores,
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to a few megabytes."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, SETTINGS[_ARROW_BATCH_BYTES_KEY])
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so small jobs do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
