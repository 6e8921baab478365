"""Streaming writes and byte-range reads of binary files, which Spark's data sources lack.

Spark lists the files. Tasks open them through PyArrow (local, HDFS, S3 or GCS), which takes its
credentials from the executors' environment and not from the session's Hadoop configuration.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from chartwright.sources.files import HadoopPath


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and ``length`` of non-hidden files without reading them."""
    reader = spark.read.format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return reader.load(folder).select("path", "length")


def split_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each distinct non-empty file into byte ranges, distributed across partitions.

    Returns ``path``, ``length``, ``range_start`` and the exclusive ``range_end``.
    """
    length = col("length")
    non_empty_files = files.filter(col("path").isNotNull() & (length > 0))
    start_offsets = sequence(lit(0), length - 1, lit(range_bytes))
    # The rows are tiny, so without an explicit count AQE would coalesce them into one partition.
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        non_empty_files.groupBy("path")
        .agg(F.max(length).cast("long").alias("length"))
        .withColumn("range_start", explode(start_offsets))
        .withColumn("range_end", least(col("range_start") + range_bytes, length))
        .repartition(n_partitions)
    )


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its fully qualified URI. Fails if it exists."""
    hadoop_path = HadoopPath(spark, folder)
    hadoop_path.create_folder()
    return hadoop_path.uri()


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def publish_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a hidden temp file, then rename it, so a failed task publishes no partial file."""
    file_system, path = _resolve_filesystem(address)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", address), safe=":/@"))
