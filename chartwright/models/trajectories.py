"""Song chart trajectories as feature vectors, with clustering and similarity search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sqrt,
)

from chartwright.functions.dates import weeks_between
from chartwright.functions.scores import longevity_score
from chartwright.models.kmeans import kmeans
from chartwright.models.neighbours import nearest_neighbours
from chartwright.operators.movement import song_weeks
from chartwright.schemas import CHART_SONG_KEY
from chartwright.sources.scratch import materialize

N_WEEKS = 20


def trajectories(history: DataFrame) -> DataFrame:
    """Return ``n_dates`` and a ``vector`` of weekly scores since debut for each chart and song.

    Scores are normalized to 1 at the top of the chart and 0 off it, so that charts of different
    lengths are comparable.
    """
    weekly_scores = song_weeks(history).select(
        *CHART_SONG_KEY,
        weeks_between(col("debut"), col("chart_date")).alias("week"),
        longevity_score().alias("height"),
    )
    vector = array(
        [expr(f"max(if(week = {week}, height, 0))") for week in range(N_WEEKS)]
    )
    return weekly_scores.groupBy(*CHART_SONG_KEY).agg(
        count("*").alias("n_dates"), vector.alias("vector")
    )


def trajectory_clusters(history: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Cluster song trajectories with k-means, initialized by bucketing the area under the curve."""
    songs = materialize(trajectories(history))
    area = expr(" + ".join(f"vector[{week}]" for week in range(N_WEEKS)))
    max_area = songs.agg(F.max(area)).first()[0] or 1.0
    initial_cluster = least(
        floor(sqrt(area / max_area) * n_clusters), lit(n_clusters - 1)
    )
    clustered = kmeans(songs.withColumn("cluster", initial_cluster), N_WEEKS)
    return clustered.select(*CHART_SONG_KEY, "cluster_no", "distance")


def similar_trajectories(
    history: DataFrame, n_neighbours: int = 5, min_dates: int = 10
) -> DataFrame:
    """Find nearest neighbours by trajectory among songs with at least ``min_dates`` chart dates."""
    eligible_songs = trajectories(history).filter(col("n_dates") >= min_dates)
    songs = materialize(eligible_songs.withColumn("id", monotonically_increasing_id()))
    song_keys = songs.select("id", *CHART_SONG_KEY)
    neighbour_cols = ["other_chart", "other_title", "other_artist"]
    return (
        nearest_neighbours(songs.select("id", "vector"), n_neighbours)
        .join(song_keys, "id")
        .join(song_keys.toDF("other_id", *neighbour_cols), "other_id")
        .select(*CHART_SONG_KEY, "neighbour_rank", *neighbour_cols, "distance")
    )
