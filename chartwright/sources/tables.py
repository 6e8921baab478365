"""Batch and streaming readers for the input tables, all with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, xxhash64
from pyspark.sql.types import StructType

from chartwright import schemas
from chartwright.sources.files import HadoopPath

# History rows expand about 30x when decoded, so default 128 MB partitions exceed task memory.
_SMALL_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    null_struct = lit(None).cast(StructType.fromDDL(schema))
    return spark.range(1).limit(0).select(null_struct.alias("row")).select("row.*")


def checksum(*columns: str) -> Column:
    """Build an order-independent checksum (row count and hash sum). Collisions are very unlikely."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(38, 0)"))
    return struct(count("*").alias("n_rows"), hash_sum.alias("hashes"))


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if HadoopPath(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


def read_in_small_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a highly compressed Parquet table in partitions small enough to shuffle without spilling.

    A partition size set explicitly on ``spark`` takes precedence. The session is not modified.
    """
    read_session = spark.newSession()
    for key, value in (_SMALL_PARTITION_SETTINGS | spark.conf.getAll).items():
        # Non-Spark keys are file system settings, such as credentials.
        if read_session.conf.isModifiable(key) or not key.startswith("spark."):
            read_session.conf.set(key, value)
    # File splits follow the reading session's config; a union runs in its left side's session.
    return empty_table(spark, schema).union(
        read_session.read.schema(schema).parquet(path)
    )


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    # Effectively disable the age limit so files with old modification times are not skipped.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = HadoopPath(spark, path)
    if location.is_file():
        # The streaming file source accepts only folders and globs, so match the file with a glob.
        folder, _, file_name = location.uri().rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return reader.parquet(path)


def read_raw_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw responses for parsing, repartitioning if needed to use the available cores."""
    pages_df = spark.read.schema(schemas.RAW_PAGES).parquet(path)
    return _ensure_parallelism(pages_df, scan=pages_df)


def stream_raw_pages(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming equivalent of ``read_raw_pages``."""
    static_df = spark.read.schema(schemas.RAW_PAGES).parquet(path)
    return _ensure_parallelism(
        read_stream(spark, path, schemas.RAW_PAGES, files_per_batch), scan=static_df
    )


def _ensure_parallelism(pages_df: DataFrame, scan: DataFrame) -> DataFrame:
    """Repartition only if ``scan`` uses at most half the cores, so large inputs avoid a shuffle."""
    cores = pages_df.sparkSession.sparkContext.defaultParallelism
    return (
        pages_df
        if scan.rdd.getNumPartitions() * 2 > cores
        else pages_df.repartition(cores)
    )


@dataclass(frozen=True)
class Tables:
    """Readers for the input tables in ``folder``, each a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def catalog(self) -> DataFrame:
        return self._read("chart_catalog", schemas.CATALOG)

    def requests(self) -> DataFrame:
        return self._read("load_requests", schemas.REQUESTS)

    def responses(self) -> DataFrame:
        """Read the raw responses without repartitioning, for jobs that do not parse the bodies."""
        return self._read("raw_pages", schemas.RAW_PAGES)

    def raw_pages(self) -> DataFrame:
        return read_raw_pages(self.spark, self.path("raw_pages"))

    def snapshot_feed(self) -> DataFrame:
        return self._read("snapshot_feed", schemas.SNAPSHOT_FEED)

    def charts(self) -> DataFrame:
        """Read the stored weeks. Empty before the first load."""
        return read_if_exists(self.spark, self.path("charts"), schemas.CHARTS)

    def entries(self) -> DataFrame:
        """Read the stored entries. Empty before the first load."""
        return read_if_exists(self.spark, self.path("entries"), schemas.ENTRIES)

    def history(self) -> DataFrame:
        return read_in_small_partitions(
            self.spark, self.path("chart_history"), schemas.HISTORY
        )

    def week_removals(self) -> DataFrame:
        return self._read("week_removals", schemas.WEEKS)

    def credit_labels(self) -> DataFrame:
        return self._read("credit_labels", schemas.CREDIT_LABELS)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
