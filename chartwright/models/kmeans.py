"""K-means clustering from a given initial assignment.

MLlib's KMeans samples its initial centroids per partition, so its results depend on how the input
is partitioned. Starting from an assignment derived only from the vectors makes them deterministic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    expr,
    from_json,
    lit,
    reduce,
    sqrt,
    zip_with,
)

from chartwright.models.vectors import as_matrix


def kmeans(points: DataFrame, dimensions: int, tolerance: float = 0.005) -> DataFrame:
    """Refine the integer ``cluster`` of each ``vector``, scanning ``points`` once per iteration.

    Stops when the relative decrease in squared error falls below ``tolerance``. Adds ``cluster_no``
    (zero-based, in descending order of cluster size) and the ``distance`` to the cluster centroid.
    """
    assignments, previous_error = points, float("inf")
    while True:
        clusters = _summarize_clusters(assignments, dimensions)
        error = sum(
            row.squares - row.size * np.dot(row.mean, row.mean) for row in clusters
        )
        if error <= 0 or error > previous_error * (1 - tolerance):
            break
        assignments = _assign_clusters(points, np.array([row.mean for row in clusters]))
        previous_error = error
    ids_by_size = lit([row.cluster for row in clusters]).cast("array<bigint>")
    cluster_no = array_position(ids_by_size, col("cluster")).cast("int") - 1
    centroids = from_json(
        lit(str([row.mean for row in clusters])), "array<array<double>>"
    )
    sq_diffs = zip_with(
        "vector", centroids[col("cluster_no")], lambda x, c: (x - c) * (x - c)
    )
    return (
        assignments.withColumn("cluster_no", cluster_no)
        .withColumn(
            "distance", sqrt(reduce(sq_diffs, lit(0.0), lambda acc, x: acc + x))
        )
        .drop("cluster")
    )


def _summarize_clusters(assignments: DataFrame, dimensions: int) -> list[Row]:
    """Collect the size, mean and sum of squares of each cluster, largest first.

    Means are rounded to remove floating-point differences caused by summation order.
    """
    values = [f"vector[{index}]" for index in range(dimensions)]
    mean = expr(f"array({', '.join(f'round(avg({value}), 9)' for value in values)})")
    sum_of_squares = F.sum(expr(" + ".join(f"pow({value}, 2)" for value in values)))
    clusters = assignments.groupBy("cluster").agg(
        count("*").alias("size"), mean.alias("mean"), sum_of_squares.alias("squares")
    )
    return sorted(clusters.collect(), key=lambda row: (-row.size, row.mean))


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    @arrow_udf("bigint")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        return pa.array(
            np.argmin([np.square(matrix - c).sum(axis=1) for c in centroids], axis=0)
        )

    return points.withColumn("cluster", find_nearest_centroid("vector"))
