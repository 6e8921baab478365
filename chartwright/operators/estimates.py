"""Dashboard summaries that trade a small approximation error for a much smaller shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from chartwright.functions.dates import decade_start
from chartwright.operators.movement import song_weeks
from chartwright.schemas import CHART_SONG_KEY, SONG_KEY, WEEK_KEY

PERCENTILES = [25, 50, 75, 90, 99]
# 2**13 registers per HyperLogLog sketch give a standard error of about 1.2 percent.
_HLL_LG_CONFIG_K = 13


def distinct_song_counts(raw_history: DataFrame) -> DataFrame:
    """Estimate distinct songs and credits per chart and year. Null keys mark subtotals and totals.

    HyperLogLog sketches are built once per chart and year, then merged to compute the totals.
    """
    sketches = (
        raw_history.dropna(subset=[*WEEK_KEY, *SONG_KEY])
        .groupBy(year("chart_date").alias("chart_year"), "chart_name")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64(*SONG_KEY), _HLL_LG_CONFIG_K).alias("songs"),
            hll_sketch_agg(xxhash64("artist"), _HLL_LG_CONFIG_K).alias("credits"),
        )
    )
    aggregates = (
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("songs")).alias("n_songs"),
        hll_sketch_estimate(hll_union_agg("credits")).alias("n_credits"),
    )
    keys = ["chart_name", "chart_year"]
    grouped = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*aggregates)
    # Unlike a cube, a global aggregate returns the grand total row even for empty input.
    return grouped.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def longevity_quantiles(history: DataFrame) -> DataFrame:
    """Estimate percentiles of songs' weeks on chart, by chart length and debut decade."""
    by_song = song_weeks(history).groupBy(*CHART_SONG_KEY, "chart_length", "debut")
    songs = by_song.agg(count("*").alias("weeks"))
    quantiles = percentile_approx(
        "weeks", [percentile / 100 for percentile in PERCENTILES]
    )
    group_keys = ["chart_length", "debut_decade"]
    return (
        songs.withColumn("debut_decade", decade_start(col("debut")))
        .groupBy(*group_keys)
        .agg(count("*").alias("n_cases"), quantiles.alias("weeks"))
        .withColumn("percentile", lit(PERCENTILES))
        .select(*group_keys, "n_cases", inline(arrays_zip("percentile", "weeks")))
        .select(*group_keys, "percentile", "n_cases", "weeks")
    )


def dominant_credits(raw_history: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the credits that account for at least ``1 / one_in`` of a year's rows.

    The counts are exact. Songs repeat from week to week, so map-side partial aggregation already
    reduces the shuffle as a sketch would.
    """
    counts = (
        raw_history.dropna(subset=["chart_date", "artist"])
        .groupBy(year("chart_date").alias("chart_year"), "artist")
        .agg(count("*").alias("n_rows"))
    )
    # Safe to broadcast: one row per calendar year.
    year_totals = broadcast(
        counts.groupBy("chart_year").agg(F.sum("n_rows").alias("year_rows"))
    )
    return counts.join(year_totals, "chart_year").filter(
        col("n_rows") * one_in >= col("year_rows")
    )
