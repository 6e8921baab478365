"""Row numbers, ranks and group totals for groups of any size.

A window function processes each group in a single task. These functions instead number or count
small buckets in parallel, then offset each by the cumulative size of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    from_json,
    lit,
    log1p,
    monotonically_increasing_id,
    spark_partition_id,
)

from chartwright.sources.scratch import materialize


def add_row_index(
    df: DataFrame, order_by: list[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, a contiguous zero-based row index ordered by ``order_by``."""
    # Use the source partition id as a tiebreaker so duplicate rows can span range partitions.
    order_by = [*order_by, "_source"]
    sorted_df = materialize(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of data size.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = rows_before - first_id
        rows_before += n_rows
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return sorted_df.select(*df.columns, (col("_id") + offset).alias(output_col))


def add_row_index_by_date(
    df: DataFrame, group_col: str, date: str, tiebreakers: list[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based index per group, ordered by ``date`` then ``tiebreakers``.

    Intended for data with few rows per group and date, such as chart debuts. ``df`` is read twice.
    """
    counts = df.groupBy(group_col, date).count()
    offsets = counts.select(
        group_col, date, _count_preceding_rows([group_col], col(date)).alias("_offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy(date, group_col).orderBy(*tiebreakers)
    )
    # Make the offsets the build side. Broadcasting df would leave each group in a single task.
    return (
        df.withColumn("_number", row_number)
        .join(offsets.hint("shuffle_hash"), [date, group_col])
        .select(*df.columns, (col("_offset") + col("_number") - 1).alias(output_col))
    )


def rank_scores(
    df: DataFrame,
    group_col: str,
    score_col: str,
    output_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rank each distinct score in a group as 1 plus the number of its rows that score higher.

    Scores must be rounded and non-negative. Ties are aggregated before the shuffle, and distinct
    scores are counted in narrow logarithmic buckets, which keeps bucket size and count small.

    If ``keep`` lists columns, every row is returned with its rank, avoiding a join on the score.
    Use this only when ties are rare, since all rows in a bucket are processed by one task.
    """
    bucket = floor(log1p(score_col) * 1000).alias("_band")
    bucket_keys = [group_col, "_band"]
    if keep:
        scores = df.select(group_col, bucket, score_col, *keep, lit(1).alias("count"))
        n_preceding = (
            F.rank().over(Window.partitionBy(*bucket_keys).orderBy(desc(score_col))) - 1
        )
    else:
        scores = df.groupBy(group_col, bucket, score_col).count()
        n_preceding = _count_preceding_rows(bucket_keys, desc(score_col))
    buckets = scores.groupBy(*bucket_keys).agg(F.sum("count").alias("count"))
    offsets = buckets.withColumn(
        "_offset", _count_preceding_rows([group_col], desc("_band"))
    ).drop("count")
    rank = (col("_offset") + col("_ahead") + 1).cast("int").alias(output_col)
    ranked = scores.withColumn("_ahead", n_preceding).join(offsets, bucket_keys)
    return ranked.select(group_col, score_col, *keep, rank)


def with_group_totals(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Join each group's aggregates back onto its rows. ``df`` is read twice.

    The aggregates are materialized first, because AQE can split a skewed join key only if neither
    side comes directly from an aggregation on that key.
    """
    return df.join(materialize(df.groupBy(*keys).agg(*aggregates)), keys)


def _count_preceding_rows(keys: list[str], order_by: Column) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(window) - col("count")
