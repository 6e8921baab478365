"""Reconstruct acts whose names were broken up by credit splitting.

For example, ``Salt & Pepper`` splits into two names. Names that are credited on exactly the same
songs of a chart are treated as one act.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chartwright.operators.numbering import rank_scores
from chartwright.operators.songs import SCORE_DECIMALS
from chartwright.sources.scratch import materialize

_ACT_KEY = ["chart_name", "first_name", "act_name"]


def artist_songs(song_base: DataFrame) -> DataFrame:
    """Return ``song_ids``, debut date and first-song ``billing`` position per chart and artist."""
    song_artists = song_base.select(
        "*", posexplode("artists").alias("billing", "artist_name")
    )
    return song_artists.groupBy("chart_name", "artist_name").agg(
        sort_array(collect_list("song_id")).alias("song_ids"),
        F.min("debut").alias("debut"),
        min_by("billing", struct("song_id", "billing")).alias("billing"),
    )


def merge_acts(artists: DataFrame) -> DataFrame:
    """Merge rows from ``artist_songs`` that have identical song lists into one act."""
    # Group by the list itself: it is shuffled anyway, and most lists are smaller than a digest.
    acts = artists.groupBy("song_ids", "chart_name").agg(
        _name_parts(), F.min("debut").alias("debut")
    )
    return _with_act_name(acts).select(*_ACT_KEY, "name_parts", "song_ids", "debut")


def act_leaderboard(song_base: DataFrame) -> DataFrame:
    """Rank each chart's acts by points, splitting each song's overall score equally among its acts.

    With one or two artists, a song's score can be split before acts are resolved: if both belong
    to one act, their halves add up. Only songs with more artists (``crowded``) need their acts
    counted first.
    """
    names = array_distinct("artists")
    exploded_names = posexplode(names).alias("billing", "artist_name")
    times_billed = size("artists") - size(array_remove("artists", col("artist_name")))
    song_artists = materialize(
        song_base.select("*", size(names).alias("n_names"), exploded_names)
        .withColumns({"times_billed": times_billed, "crowded": col("n_names") > 2})
        .drop("artists", "song_title", "debut")
    )
    acts = materialize(_merge_acts_by_summary(song_artists))
    adjusted_acts = _add_multi_artist_shares(
        acts.filter("crowded"), song_artists.filter("crowded")
    )
    totals = (
        acts.filter("NOT crowded")
        .unionByName(materialize(adjusted_acts))
        .drop("crowded")
    )
    scored = totals.withColumn("score", F.round("points", SCORE_DECIMALS))
    output_cols = totals.drop("chart_name").columns
    return rank_scores(scored, "chart_name", "score", "act_rank", output_cols).drop(
        "score"
    )


def split_act_candidates(artist_points: DataFrame) -> DataFrame:
    """Group artists with equal entry counts and points on a chart, as they are likely one act."""
    points = F.round("overall_points", SCORE_DECIMALS).alias("overall_points")
    return (
        artist_points.groupBy("chart_name", "n_entries", points)
        .agg(sort_array(collect_list("artist_name")).alias("names"))
        .filter(size("names") > 1)
        .withColumn("first_name", col("names")[0])
        .select("chart_name", "first_name", "names", "n_entries", "overall_points")
    )


def _merge_acts_by_summary(song_artists: DataFrame) -> DataFrame:
    """Find the same acts as ``merge_acts`` using a fixed-size summary of each artist's songs.

    The 64-bit checksum only has to distinguish artists with the same first song and song count,
    so the collision probability does not grow quadratically with the data. An act is ``crowded``
    if any of its songs has more than two artists; its ``points`` exclude those songs.
    """
    share = when(col("crowded"), 0.0).otherwise(col("overall_score") / col("n_names"))
    summaries = song_artists.groupBy("chart_name", "artist_name").agg(
        F.min("song_id").alias("first_song"),
        count("*").alias("n_songs"),
        bit_xor(xxhash64("song_id", "times_billed")).alias("checksum"),
        min_by("billing", "song_id").alias("billing"),
        F.sum("n_entries").alias("n_entries"),
        F.sum(share).alias("points"),
        bool_or("crowded").alias("crowded"),
    )
    acts = summaries.groupBy("first_song", "chart_name", "n_songs", "checksum").agg(
        _name_parts(),
        F.max("n_entries").alias("n_entries"),
        F.sum("points").alias("points"),
        bool_or("crowded").alias("crowded"),
    )
    return _with_act_name(acts).select(
        *_ACT_KEY, "n_songs", "n_entries", "points", "crowded"
    )


def _add_multi_artist_shares(acts: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Add each act's equal share of the song scores in ``song_artists`` to its ``points``."""
    # An act's first-billed artist is credited on all of its songs, so it can serve as the join key.
    join_keys = ["chart_name", "first_name"]
    acts_per_song = count("*").over(Window.partitionBy("song_id", "chart_name"))
    shares = (
        song_artists.withColumnRenamed("artist_name", "first_name")
        .join(acts, join_keys, "left_semi")
        .withColumn("share", col("overall_score") / acts_per_song)
        .groupBy(*join_keys)
        .agg(F.sum("share").alias("shares"))
    )
    adjusted_acts = acts.join(shares, join_keys).withColumn(
        "points", col("points") + col("shares")
    )
    return adjusted_acts.drop("shares")


def _name_parts() -> Column:
    in_billing_order = sort_array(collect_list(struct("billing", "artist_name")))
    return in_billing_order.getField("artist_name").alias("name_parts")


def _with_act_name(acts: DataFrame) -> DataFrame:
    parts = col("name_parts")
    return acts.withColumns(
        {"first_name": parts[0], "act_name": array_join(parts, " and ")}
    )
