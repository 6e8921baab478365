"""Partitioning of the store's two tables by year range and hash bucket of the chart name."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

PARTITION_COLUMNS = ["period", "bucket"]
PARTITION_SCHEMA = "period int, bucket int"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme for the store.

    The defaults suit a few gigabytes. For terabytes, use one-year periods and a few hundred buckets.
    """

    period_years: int = 10
    chart_buckets: int = 2

    def columns(self) -> dict[str, Column]:
        """Return the partition column expressions, derived from ``chart_name`` and ``chart_date``."""
        period = self._period(F.year("chart_date"))
        bucket = self._bucket(col("chart_name"))
        return {"period": period, "bucket": bucket}

    def holding_chart(self, chart_name: str, year: int | None = None) -> Column:
        """Build a partition filter for a chart, optionally limited to one year."""
        predicate = col("bucket") == self._bucket(lit(chart_name))
        if year is not None:
            predicate &= col("period") == self._period(lit(year))
        return _include_unpartitioned(predicate)

    def holding_weeks(self, weeks_df: DataFrame) -> Column:
        """Build a partition filter for the given weeks. Evaluates ``weeks_df`` eagerly."""
        periods, buckets = weeks_df.agg(
            *map(collect_set, self.columns().values())
        ).first()
        return _include_unpartitioned(
            col("period").isin(periods) & col("bucket").isin(buckets)
        )

    def _period(self, year: Column) -> Column:
        return year - pmod(year, self.period_years)

    def _bucket(self, chart_name: Column) -> Column:
        return pmod(F.hash(chart_name), self.chart_buckets)


def rebalance_for_write(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Rebalance and sort rows to write few, sorted files. Spark splits oversized partitions."""
    partition_cols = [name for name in PARTITION_COLUMNS if name in df.columns]
    return df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )


def _include_unpartitioned(predicate: Column) -> Column:
    return predicate | col("bucket").isNull()
