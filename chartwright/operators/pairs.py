"""Co-occurrence aggregation for analyses that output the pairs themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, posexplode_outer, size


def co_occurrences(
    df: DataFrame, array_col: str, pair_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Expand a sorted array into element pairs in ``pair_cols`` and aggregate by pair.

    Every generated pair contributes to the result, so no candidates are discarded. Rows are
    rebalanced between the two explodes, so a long array is not expanded by a single task.
    """
    first_col, second_col = pair_cols
    remaining_items = F.slice(array_col, col("_index") + 2, size(array_col))
    return (
        df.select("*", posexplode_outer(array_col).alias("_index", first_col))
        .filter(col("_index") < size(array_col) - 1)
        .withColumn(array_col, remaining_items)
        .hint("rebalance")
        .withColumn(second_col, explode_outer(array_col))
        .groupBy(*pair_cols)
        .agg(*aggregates)
    )
