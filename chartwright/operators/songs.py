"""Per-chart song aggregations: IDs, debut dates, scores, and decade and year-end rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank, row_number, year

from chartwright.functions.credits import credit_names
from chartwright.functions.dates import decade_label
from chartwright.functions.scores import SCORES, inverse_position, sum_scores
from chartwright.operators.numbering import add_row_index_by_date, rank_scores
from chartwright.schemas import CHART_SONG_KEY, SONG_KEY
from chartwright.sources.scratch import materialize

# Floating-point sums depend on summation order, so round scores before comparing them.
SCORE_DECIMALS = 6


def song_totals(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate date range, entry count and the three scores by chart, exact title and credit."""
    return history.groupBy(*CHART_SONG_KEY).agg(*_song_aggregates(), *extra_aggs)


def song_table(history: DataFrame) -> DataFrame:
    """Return each chart's songs with ID, debut, decade and scores, sorted by debut descending.

    IDs are assigned in debut order and change when history is backfilled, so do not persist them.
    """
    totals = materialize(song_totals(history).select(*CHART_SONG_KEY, "debut", *SCORES))
    return (
        add_row_index_by_date(totals, "chart_name", "debut", SONG_KEY, "song_id")
        .select(
            "chart_name",
            "song_id",
            *SONG_KEY,
            "debut",
            decade_label(col("debut"), legacy=True).alias("decade"),
            decade_label(col("debut")).alias("calendar_decade"),
            *SCORES,
        )
        .orderBy(desc("debut"), "chart_name", desc("song_id"))
    )


def song_base(history: DataFrame) -> DataFrame:
    """Aggregate songs by chart, title and parsed ``artists``, and assign per-chart song IDs."""
    # Pre-aggregating by year needs no shuffle and parses each credit per year instead of per week.
    songs = (
        history.groupBy(*CHART_SONG_KEY, year("chart_date"))
        .agg(*_song_aggregates())
        .groupBy(
            "chart_name", "song_title", credit_names(col("artist")).alias("artists")
        )
        .agg(
            F.min("debut").alias("debut"),
            F.sum("n_entries").alias("n_entries"),
            F.sum("overall_score").alias("overall_score"),
        )
    )
    sort_cols = ["song_title", "artists"]
    return add_row_index_by_date(
        materialize(songs), "chart_name", "debut", sort_cols, "song_id"
    )


def best_songs_by_decade(history: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` songs per chart and debut decade by overall score, including ties."""
    totals = materialize(
        song_totals(history).select(*CHART_SONG_KEY, "debut", "overall_score")
    )
    songs = totals.select(
        *CHART_SONG_KEY,
        "debut",
        decade_label(col("debut")).alias("calendar_decade"),
        "overall_score",
    )
    scored = songs.withColumn("score", F.round("overall_score", SCORE_DECIMALS))
    # Spark applies the rank limit to each input partition before shuffling for this window.
    decade_window = Window.partitionBy("chart_name", "calendar_decade").orderBy(
        desc("score")
    )
    return (
        scored.withColumn("decade_rank", rank().over(decade_window))
        .filter(col("decade_rank") <= top_n)
        .join(
            rank_scores(scored, "chart_name", "score", "all_time_rank"),
            ["chart_name", "score"],
        )
        .select(*songs.columns, "all_time_rank", "decade_rank")
    )


def year_end_charts(history: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` songs per chart and calendar year by integer points, breaking ties."""
    year_key = ["chart_name", "chart_year"]
    year_window = Window.partitionBy(*year_key).orderBy(
        desc("points"), "peak_position", *SONG_KEY
    )
    return (
        history.groupBy(*CHART_SONG_KEY, year("chart_date"))
        .agg(
            year(F.min("chart_date")).alias("chart_year"),
            F.sum(inverse_position()).alias("points"),
            count("*").alias("n_entries"),
            F.min("position").alias("peak_position"),
        )
        .withColumn("year_rank", row_number().over(year_window))
        .filter(col("year_rank") <= top_n)
        .select(
            *year_key, "year_rank", *SONG_KEY, "points", "n_entries", "peak_position"
        )
    )


def _song_aggregates() -> list[Column]:
    return [
        F.min("chart_date").alias("debut"),
        F.max("chart_date").alias("last_date"),
        count("*").alias("n_entries"),
        *sum_scores(),
    ]
