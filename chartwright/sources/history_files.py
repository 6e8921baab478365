"""Parquet readers and writers for flat history and nested snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, when

from chartwright import schemas
from chartwright.schemas import HISTORY_COLUMNS, WEEK_KEY


def read_history(
    spark: SparkSession, path: str, chart_name: str | None = None
) -> DataFrame:
    """Read flat history. Positions may use any small integer type, including unsigned bytes.

    If ``chart_name`` is set, the files contain only that chart as ``position, date, song, artist``.
    """
    if chart_name is None:
        return spark.read.schema(schemas.HISTORY).parquet(path).select(HISTORY_COLUMNS)
    return (
        spark.read.schema(schemas.SINGLE_CHART_HISTORY)
        .parquet(path)
        .withColumnsRenamed({"date": "chart_date", "song": "song_title"})
        .withColumn("chart_name", lit(chart_name))
        .select(HISTORY_COLUMNS)
    )


def write_store_history(history_df: DataFrame, path: str) -> None:
    """Write a store's entries to a new ``path`` as flat history, partitioned by chart.

    The partition column ``chart`` is the chart name, or its hash if the name is not path-safe.
    Rebalancing produces one file for a small chart and multiple files for a large one.
    """
    chart_name = col("chart_name")
    is_path_safe = chart_name.rlike(r"\A[a-z0-9-]{1,100}\z")
    partition_col = when(is_path_safe, chart_name).otherwise(
        concat(lit("_"), md5(chart_name))
    )
    output_df = (
        history_df.select("entry_id", *HISTORY_COLUMNS, partition_col.alias("chart"))
        .hint("rebalance", "chart")
        .sortWithinPartitions("chart", "chart_date", "position")
    )
    output_df.write.partitionBy("chart").parquet(path)


def read_store_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_store_history``, including entry IDs."""
    return (
        spark.read.schema(f"entry_id bigint, {schemas.HISTORY}")
        .parquet(path)
        .drop("chart")
    )


def write_snapshots(snapshots_df: DataFrame, path: str) -> None:
    """Write one nested record per week to a new ``path``."""
    snapshots_df.select(*WEEK_KEY, "entries").write.parquet(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SNAPSHOTS).parquet(path)
