"""Queries for artist songs, points, acts, careers and collaborations."""

from pyspark.sql import DataFrame, SparkSession

from chartwright.operators import acts, artists, collaborations, identities
from chartwright.operators.songs import song_base
from chartwright.plans.inputs import load_deduplicated_history
from chartwright.sources.tables import Tables


def artist_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs and debut date per chart and artist name, before merging names into acts."""
    return acts.artist_songs(
        song_base(load_deduplicated_history(spark, data_dir))
    ).drop("billing")


def act_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's acts, merging band names that were split during credit parsing."""
    return acts.merge_acts(
        acts.artist_songs(song_base(load_deduplicated_history(spark, data_dir)))
    )


def act_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chart's acts by all-time points, allocating a band one share of a song's points."""
    return acts.act_leaderboard(song_base(load_deduplicated_history(spark, data_dir)))


def artist_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each song's three scores evenly among its artists and sum by chart and artist."""
    return artists.artist_points(load_deduplicated_history(spark, data_dir))


def split_act_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bands likely split in error: names with equal points and entry counts on a chart."""
    return acts.split_act_candidates(artist_points(spark, data_dir))


def artist_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's date range, songs, hits and longest gap across all charts."""
    return artists.artist_careers(load_deduplicated_history(spark, data_dir))


def artist_role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's lead and featured songs, flagging breakthroughs in a featured role."""
    return artists.artist_role_summary(Tables(spark, data_dir).history())


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 artists per week by their share of song points across all charts."""
    return artists.weekly_artist_chart(load_deduplicated_history(spark, data_dir))


def rolling_artist_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, rolling one-year and cumulative points per artist."""
    return artists.rolling_artist_points(load_deduplicated_history(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of credited names that are likely spelling variants of the same artist."""
    return identities.name_variants(Tables(spark, data_dir).history())


def near_identical_acts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with near-identical song sets: split bands that differ by a solo song or error."""
    return collaborations.near_identical_acts(_load_song_credits(spark, data_dir))


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-credited artist pairs with their shared song count and first collaboration date."""
    return collaborations.collaboration_pairs(_load_song_credits(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return collaborations.collaboration_components(_load_song_credits(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance from the most connected artist."""
    return collaborations.collaboration_distance(_load_song_credits(spark, data_dir))


def collaboration_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's centrality in the collaboration graph using weighted PageRank."""
    return collaborations.collaboration_influence(collaboration_pairs(spark, data_dir))


def collaboration_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (scenes) in the artist collaboration graph."""
    return collaborations.collaboration_scenes(collaboration_pairs(spark, data_dir))


def _load_song_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaborations.song_credits(Tables(spark, data_dir).history())
