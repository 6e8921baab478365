"""Song movement across chart editions. Editions are a chart's dates in order, ignoring gaps."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    transform,
    when,
    year,
)

from chartwright.functions.dates import weeks_between
from chartwright.schemas import CHART_SONG_KEY, SONG_KEY, WEEK_KEY
from chartwright.sources.scratch import materialize


def editions(history: DataFrame) -> DataFrame:
    """Return each chart's dates with their ``edition`` number and ``next_date`` (null if last)."""
    return (
        history.select(WEEK_KEY)
        .distinct()
        .select(
            *WEEK_KEY,
            row_number().over(_chart_date_window()).alias("edition"),
            lead("chart_date").over(_chart_date_window()).alias("next_date"),
        )
    )


def song_date_window() -> WindowSpec:
    """Return a window partitioned by song and chart, ordered by date and position.

    The title comes first because it is the most selective sort key.
    """
    return Window.partitionBy(*SONG_KEY, "chart_name").orderBy("chart_date", "position")


def song_weeks(history: DataFrame) -> DataFrame:
    """Keep each song's best position per chart and date, and add ``debut`` and ``previous_date``.

    The output stays partitioned and sorted by song and chart, so downstream windows and
    aggregations on those keys need no shuffle.
    """
    song_window = song_date_window()
    date_cols = {
        "debut": first("chart_date").over(
            song_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "previous_date": lag("chart_date").over(song_window),
    }
    return history.withColumns(date_cols).filter(
        "previous_date IS DISTINCT FROM chart_date"
    )


def song_editions(history: DataFrame) -> DataFrame:
    """Return ``song_weeks`` enriched with the columns of ``editions``.

    Editions are joined as one map per chart and year to reuse the partitioning of ``history``.
    """
    date = col("chart_date")
    edition_map = map_from_entries(
        collect_list(struct(date, struct("edition", "next_date")))
    )
    edition_lookup = materialize(
        editions(history)
        .groupBy(col("chart_name").alias("_chart"), year(date).alias("_year"))
        .agg(edition_map.alias("_editions"))
    )
    join_condition = (col("chart_name") == col("_chart")) & (year(date) == col("_year"))
    return song_weeks(
        history.join(edition_lookup.hint("shuffle_hash"), join_condition)
        .withColumn("_edition", col("_editions")[date])
        .select(*history.columns, "_edition.*")
    )


def weekly_movement(history: DataFrame) -> DataFrame:
    """Return ``song_editions`` with last position, running peak, weeks on chart and ``move``."""
    song_window = song_date_window()
    position = col("position")
    last_position = col("last_position")
    is_consecutive = lag("edition").over(song_window) == col("edition") - 1
    move = (
        when(col("weeks_on_chart") == 1, "new")
        .when(last_position.isNull(), "re_entry")
        .when(position < last_position, "up")
        .when(position > last_position, "down")
        .otherwise("same")
    )
    running_stats = {
        "last_position": when(is_consecutive, lag(position).over(song_window)),
        "peak_position": F.min(position).over(song_window),
        "weeks_on_chart": row_number().over(song_window).cast("bigint"),
    }
    return song_editions(history).withColumns(running_stats).withColumn("move", move)


def weekly_turnover(movement: DataFrame) -> DataFrame:
    """Aggregate ``weekly_movement`` into turnover metrics per edition.

    Counts debuts, holdovers, re-entries and drop-outs, and averages the absolute position change.
    """
    counts = movement.groupBy(*WEEK_KEY).agg(
        count("*").alias("n_songs"),
        count_if(col("move") == "new").alias("n_new"),
        count("last_position").alias("n_stayed"),
        count_if(col("move") == "re_entry").alias("n_returned"),
        avg(F.abs(col("position") - col("last_position"))).alias("mean_move"),
    )
    n_dropped = lag("n_songs", default=0).over(_chart_date_window()) - col("n_stayed")
    return counts.select(
        *counts.columns[:-1], n_dropped.alias("n_dropped"), "mean_move"
    )


def song_chart_runs(history: DataFrame) -> DataFrame:
    """Return each song's runs of consecutive editions, with entry, peak and exit positions."""
    editions_missed = col("edition") - row_number().over(song_date_window())
    runs = (
        song_editions(history)
        .withColumn("editions_missed", editions_missed)
        .groupBy(*SONG_KEY, "chart_name", "editions_missed")
        .agg(
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            count("*").alias("n_weeks"),
            min_by("position", "chart_date").alias("entry_position"),
            max_by("position", "chart_date").alias("exit_position"),
            F.min("position").alias("peak_position"),
            min_by("chart_date", struct("position", "chart_date")).alias("peak_date"),
            bool_or(col("next_date").isNull()).alias("ongoing"),
        )
    )
    run_no = row_number().over(
        Window.partitionBy(*SONG_KEY, "chart_name").orderBy("editions_missed")
    )
    metric_cols = runs.drop(*CHART_SONG_KEY, "editions_missed").columns
    return runs.select(*CHART_SONG_KEY, run_no.alias("run_no"), *metric_cols)


def number_one_reigns(history: DataFrame) -> DataFrame:
    """Return each chart's number-one streaks. A date with no number one does not end a streak."""
    song = struct(*SONG_KEY)
    song_changed = ~song.eqNullSafe(lag(song).over(_chart_date_window()))
    reign_window = Window.partitionBy("chart_name").orderBy("reign_no")
    return (
        history.filter(col("position") == 1)
        .withColumn("takes_over", song_changed)
        .withColumn(
            "reign_no", count_if("takes_over").over(_chart_date_window()).cast("int")
        )
        .groupBy("chart_name", "reign_no", *SONG_KEY)
        .agg(
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            count("*").alias("n_weeks"),
        )
        .withColumn("previous_title", lag("song_title").over(reign_window))
        .withColumn("previous_artist", lag("artist").over(reign_window))
    )


def debut_cohort_retention(history: DataFrame, max_age_weeks: int = 52) -> DataFrame:
    """Compute the share of songs charting, per chart, debut year and weeks since debut.

    Ages are right-censored: a song counts only at ages it had reached by the chart's last date.
    """
    debut = col("debut")
    age = col("age")
    overflow_age = lit(max_age_weeks + 1)
    # Deduplicate ages, since two of a song's dates can fall in the same week since its debut.
    ages = array_distinct(
        transform("dates", lambda date: least(weeks_between(debut, date), overflow_age))
    )
    songs = history.groupBy(*SONG_KEY, "chart_name").agg(
        F.min("chart_date").alias("debut"),
        F.max("chart_date").alias("last_date"),
        collect_list("chart_date").alias("dates"),
    )
    by_age = (
        songs.select("chart_name", debut, "last_date", ages.alias("ages"))
        # Shuffle one row per song before exploding. Partial aggregation would save little, as
        # songs with the same debut are spread across partitions.
        .repartition(debut, "chart_name")
        .withColumn("age", explode_outer("ages"))
        .groupBy("chart_name", debut, age)
        .agg(count("*").alias("n_songs"), F.max("last_date").alias("last_date"))
    )
    by_debut = by_age.groupBy(debut, "chart_name").agg(
        map_from_entries(collect_list(struct(age, "n_songs"))).alias("n_songs"),
        F.max("last_date").alias("last_date"),
    )
    n_songs = col("n_songs")
    max_observed_age = least(weeks_between(debut, col("chart_end")), lit(max_age_weeks))
    return (
        by_debut.withColumn(
            "chart_end", F.max("last_date").over(Window.partitionBy("chart_name"))
        )
        .withColumn("age", explode(sequence(lit(0), max_observed_age)))
        .withColumns({"debut_year": year(debut), "age_weeks": age.cast("int")})
        .groupBy("chart_name", "debut_year", "age_weeks")
        .agg(
            F.sum(n_songs[0]).alias("n_observed"),
            F.sum(coalesce(n_songs[age], lit(0))).alias("n_charting"),
        )
        .withColumn("retention", col("n_charting") / col("n_observed"))
    )


def _chart_date_window() -> WindowSpec:
    """Return a per-chart window ordered by date. Assumes one row per chart and date."""
    return Window.partitionBy("chart_name").orderBy("chart_date")
