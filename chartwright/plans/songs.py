"""Queries for song tables, rankings, position changes and chart crossovers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartwright.jobs.song_table import SavedSongTable
from chartwright.operators import crossovers, estimates, identities, movement, songs
from chartwright.plans.inputs import CUTOFF, load_deduplicated_history
from chartwright.schemas import SONG_KEY, WEEK_KEY
from chartwright.sources.scratch import scratch_path
from chartwright.sources.tables import Tables


def song_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's songs with ID, debut, decade and scores, sorted by debut descending."""
    return songs.song_table(load_deduplicated_history(spark, data_dir))


def song_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chart, title and parsed artist list, with its song ID and debut date."""
    base = songs.song_base(load_deduplicated_history(spark, data_dir))
    return base.select("chart_name", "song_id", "song_title", "artists", "debut")


def refresh_song_table(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Save a song table as of ``cutoff``, merge in the remaining weeks and return changed rows."""
    history = load_deduplicated_history(spark, data_dir)
    table = SavedSongTable(spark, scratch_path(spark, "songs"))
    table.merge(history.filter(col("chart_date") < cutoff))
    base_version = table.log.version
    table.merge(history.filter(col("chart_date") >= cutoff))
    return table.read(since=base_version).drop("position_score", "overall_score")


def best_songs_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 songs per chart and debut decade, with their all-time rank."""
    return songs.best_songs_by_decade(load_deduplicated_history(spark, data_dir))


def year_end_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 songs per chart and calendar year."""
    return songs.year_end_charts(load_deduplicated_history(spark, data_dir))


def weekly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its previous position, peak position, weeks on chart and movement."""
    return movement.weekly_movement(load_deduplicated_history(spark, data_dir)).select(
        *WEEK_KEY,
        *SONG_KEY,
        "position",
        "last_position",
        "peak_position",
        "weeks_on_chart",
        "move"
    )


def weekly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure turnover between consecutive editions of each chart."""
    return movement.weekly_turnover(
        movement.weekly_movement(load_deduplicated_history(spark, data_dir))
    )


def song_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each song's consecutive chart appearances into runs, with entry, peak and exit."""
    return movement.song_chart_runs(load_deduplicated_history(spark, data_dir))


def number_one_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's number-one streaks with their duration and the previous number one."""
    return movement.number_one_reigns(load_deduplicated_history(spark, data_dir))


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song retention per chart and debut-year cohort for up to 52 weeks after debut."""
    return movement.debut_cohort_retention(load_deduplicated_history(spark, data_dir))


def approx_longevity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of weeks on chart by chart length and debut decade."""
    return estimates.longevity_quantiles(load_deduplicated_history(spark, data_dir))


def song_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crossovers from each song's debut chart to other charts, with the time lag."""
    return crossovers.song_crossovers(load_deduplicated_history(spark, data_dir))


def chart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs shared by each pair of charts."""
    return crossovers.chart_overlap(load_deduplicated_history(spark, data_dir))


def song_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each song's spelling and credit variants, using the most frequent as canonical."""
    return identities.song_identity_clusters(Tables(spark, data_dir).history())
