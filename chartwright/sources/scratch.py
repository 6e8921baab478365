"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chartwright.sources.files import HadoopPath

_RUN_FOLDER = f"chartwright-{uuid4().hex}"
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartwright-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the run or enclosing ``scratch_scope`` ends."""
    folder = _SCOPE_FOLDER.get()
    if not folder:
        folder = f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
        HadoopPath(spark, folder).create_temporary_folder()
    return f"{folder}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables to a new folder that is deleted when the context exits."""
    folder = scratch_path(spark, "scope")
    with HadoopPath(spark, folder).short_lived_folder():
        token = _SCOPE_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back, truncating its lineage.

    Unlike a cached or checkpointed DataFrame, the result has accurate size statistics, so Spark
    broadcasts it only if it is actually small, and downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
