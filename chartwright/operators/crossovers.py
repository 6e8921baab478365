"""Crossover and overlap metrics for songs that appear on more than one chart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    first,
    flatten,
    pmod,
    sort_array,
    struct,
    unix_date,
    year,
)

from chartwright.operators.pairs import co_occurrences
from chartwright.schemas import SONG_KEY
from chartwright.sources.scratch import materialize

# Greater than any position, so a date and a position can be packed into one bigint.
_DATE_MULTIPLIER = 2**31


def song_crossovers(history: DataFrame) -> DataFrame:
    """Return each chart a song crossed over to, with its origin chart position as of that date."""
    # Pack date and position so that the maximum is the best position on the latest date.
    encoded_entry = _encode_date("chart_date") - col("position")
    chart_songs = (
        # Pre-aggregate by year within partitions; all later steps then share a single shuffle.
        history.groupBy(*SONG_KEY, "chart_name", year("chart_date"))
        .agg(
            F.min("chart_date").alias("debut"),
            F.min("position").alias("peak_position"),
            collect_list(encoded_entry).alias("weeks"),
        )
        .repartition(*SONG_KEY)
        .groupBy(*SONG_KEY, "chart_name")
        .agg(
            F.min("debut").alias("debut"),
            F.min("peak_position").alias("peak_position"),
            flatten(collect_list("weeks")).alias("weeks"),
        )
    )
    # A song has at most one row per catalog chart, each with one ``weeks`` element per entry.
    debut_window = Window.partitionBy(*SONG_KEY).orderBy("debut", "chart_name")
    origin = first(struct("chart_name", "debut", "weeks")).over(debut_window)
    entries_as_of_debut = F.filter(
        "origin.weeks", lambda entry: entry < _encode_date("debut")
    )
    return (
        chart_songs.withColumn("origin", origin)
        .filter(col("chart_name") != col("origin.chart_name"))
        .select(
            *SONG_KEY,
            "chart_name",
            col("origin.chart_name").alias("origin_chart"),
            "debut",
            datediff("debut", "origin.debut").alias("lag_days"),
            pmod(-array_max(entries_as_of_debut), _DATE_MULTIPLIER)
            .cast("int")
            .alias("origin_position"),
            "peak_position",
        )
    )


def chart_overlap(history: DataFrame) -> DataFrame:
    """Compute the shared song count and Jaccard similarity for each pair of overlapping charts.

    Songs are first counted by their set of charts, so pairs are generated per set, not per song.
    """
    chart_sets = materialize(
        history.groupBy(*SONG_KEY)
        .agg(sort_array(collect_set("chart_name")).alias("charts"))
        .groupBy("charts")
        .agg(count("*").alias("n_songs"))
    )
    members = chart_sets.select(explode("charts").alias("chart"), "n_songs")
    song_counts = materialize(
        members.groupBy("chart").agg(F.sum("n_songs").alias("n_songs"))
    )
    shared_songs = col("shared_songs")
    pair_cols = ["chart_a", "chart_b"]
    return (
        co_occurrences(
            chart_sets, "charts", pair_cols, F.sum("n_songs").alias("shared_songs")
        )
        .join(song_counts.toDF("chart_a", "songs_a"), "chart_a")
        .join(song_counts.toDF("chart_b", "songs_b"), "chart_b")
        .select(*pair_cols, "songs_a", "songs_b", shared_songs)
        .withColumn(
            "jaccard", shared_songs / (col("songs_a") + col("songs_b") - shared_songs)
        )
    )


def _encode_date(date: str) -> Column:
    return unix_date(date).cast("bigint") * _DATE_MULTIPLIER
