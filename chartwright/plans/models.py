"""Queries based on machine learning models and approximate algorithms."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartwright.models import (
    bands,
    directory,
    forecasts,
    recommendations,
    trajectories,
)
from chartwright.plans.inputs import CUTOFF, load_deduplicated_history
from chartwright.sources.tables import Tables


def band_credit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each credit is a single band rather than multiple artists."""
    tables = Tables(spark, data_dir)
    return bands.classify_credits(tables.history(), tables.credit_labels())


def canonical_artist_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve credits to canonical acts and their spelling variants, keeping band names intact."""
    tables = Tables(spark, data_dir)
    return directory.artist_directory(tables.history(), tables.credit_labels())


def credit_acts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a credit-to-act bridge table for joining history or entries to the artist directory."""
    tables = Tables(spark, data_dir)
    return directory.credit_acts(tables.history(), tables.credit_labels())


def top_ten_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each song's probability of reaching the top 10 from its first three chart weeks."""
    return forecasts.top_ten_prediction(load_deduplicated_history(spark, data_dir))


def next_position_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each song's position in the next chart edition, training on earlier history."""
    return forecasts.next_position_forecast(
        load_deduplicated_history(spark, data_dir), cutoff
    )


def crossover_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend the 20 credits from other charts most likely to enter each chart next."""
    return recommendations.crossover_recommendations(
        load_deduplicated_history(spark, data_dir), cutoff
    )


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group songs into six clusters by chart trajectory, from short runs to long-running hits."""
    return trajectories.trajectory_clusters(load_deduplicated_history(spark, data_dir))


def similar_song_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each long-running song's five nearest neighbors by trajectory across all charts."""
    return trajectories.similar_trajectories(load_deduplicated_history(spark, data_dir))
