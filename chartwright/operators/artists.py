"""Points and career statistics for credited artists.

The data is skewed: one credit can account for a large share of all entries. Rows are therefore
pre-aggregated before being shuffled by artist alone, so an artist's window partition or array
holds at most one value per date or per chart.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    explode_outer,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
    year,
    zip_with,
)

from chartwright.functions.credits import (
    credit_names,
    parse_credit_tiers,
    distinct_names,
    featured_names,
    main_names,
)
from chartwright.functions.dates import (
    floor_to_chart_week,
    ceil_to_chart_week,
    weeks_between,
)
from chartwright.functions.scores import SCORES, longevity_score, sum_scores
from chartwright.schemas import SONG_KEY
from chartwright.sources.scratch import materialize

# Maximum number of Saturdays in a calendar quarter.
_QUARTER_WEEKS = 14


def artist_points(history: DataFrame) -> DataFrame:
    """Sum equal shares of the three scores per chart and artist. A name billed twice gets two."""
    names = col("names")
    times_billed = size(names) - size(array_remove(names, col("artist_name")))
    return (
        history.groupBy("chart_name", "artist")
        .agg(count("*").alias("n_entries"), *sum_scores())
        .withColumn("names", credit_names(col("artist")))
        .withColumn("artist_name", explode(array_distinct(names)))
        .withColumn("share", times_billed / size(names))
        .groupBy("chart_name", "artist_name")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            *[
                F.sum(col(score) * col("share")).alias(score.replace("score", "points"))
                for score in SCORES
            ],
        )
    )


def weekly_shares(history: DataFrame) -> DataFrame:
    """Split each entry's longevity points among its artists, dropping the shares of empty names."""
    # The array is never empty. explode_outer only avoids an inferred non-empty filter, which
    # would split each credit a second time.
    return (
        history.withColumn("names", credit_names(col("artist")))
        .select(
            "chart_name",
            "chart_date",
            floor_to_chart_week(col("chart_date")).alias("chart_week"),
            (longevity_score() / size("names")).alias("share"),
            explode_outer("names").alias("artist_name"),
        )
        .filter(col("artist_name") != "")
    )


def weekly_artist_chart(history: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each week's ``top_n`` artists by their share of points across all charts."""
    rank_window = Window.partitionBy("chart_week").orderBy(
        F.round("points", 9).desc(), "artist_name"
    )
    # Spark applies the top-N limit within each partition of the totals before the shuffle.
    return (
        _weekly_totals(weekly_shares(history))
        .withColumn("artist_rank", row_number().over(rank_window))
        .filter(col("artist_rank") <= top_n)
        .select("chart_week", "artist_rank", "artist_name", "points", "n_charts")
    )


def rolling_artist_points(history: DataFrame) -> DataFrame:
    """Compute each artist's weekly, rolling 52-week and cumulative career points."""
    artist_window = Window.partitionBy("artist_name").orderBy("day")
    return (
        weekly_shares(history)
        .groupBy("artist_name", "chart_week")
        .agg(F.sum("share").alias("week_points"))
        .withColumn("day", unix_date("chart_week"))
        .select(
            "artist_name",
            "chart_week",
            "week_points",
            F.sum("week_points")
            .over(artist_window.rangeBetween(-51 * 7, 0))
            .alias("year_points"),
            F.sum("week_points").over(artist_window).alias("career_points"),
        )
    )


def artist_careers(history: DataFrame) -> DataFrame:
    """Summarize each artist's date range, songs, hits and longest absence across all charts."""
    artist_name = explode(distinct_names(col("artist")))
    song_stats = (
        history.groupBy(*SONG_KEY)
        .agg(count("*").alias("n_entries"), F.min("position").alias("peak"))
        .withColumn("artist_name", artist_name)
        .groupBy("artist_name")
        .agg(
            count("*").alias("n_songs"),
            F.sum("n_entries").alias("n_entries"),
            F.min("peak").alias("peak_position"),
            count_if(col("peak") <= 10).alias("top_ten_songs"),
            count_if(col("peak") == 1).alias("number_one_songs"),
        )
    )
    # Zip both sets to regroup them by artist in one pass; collect_set ignores the null padding.
    set_aggs = [
        collect_set(column).alias(column) for column in ["chart_name", "chart_date"]
    ]
    appearances = (
        history.groupBy("artist")
        .agg(*set_aggs)
        .withColumn("artist_name", artist_name)
        .select("artist_name", inline(arrays_zip("chart_name", "chart_date")))
        .groupBy("artist_name")
        .agg(*set_aggs)
        .withColumn("dates", sort_array("chart_date"))
    )
    gap_days = zip_with(F.slice("dates", 2, size("dates")), "dates", datediff)
    career_spans = appearances.select(
        "artist_name",
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date"),
        size("chart_name").cast("bigint").alias("n_charts"),
        array_max(gap_days).alias("longest_absence_days"),
    )
    return career_spans.join(song_stats, "artist_name").select(
        *career_spans.columns[:-1], *song_stats.columns[1:], "longest_absence_days"
    )


def artist_role_summary(raw_history: DataFrame) -> DataFrame:
    """Count each artist's lead and guest songs, and flag those who charted as a guest first."""
    credits = (
        raw_history.dropna(subset=["chart_date", *SONG_KEY])
        .groupBy("artist")
        .agg(
            count_distinct("song_title").alias("n_songs"),
            F.min("chart_date").alias("debut"),
        )
        .withColumn("tiers", parse_credit_tiers(col("artist")))
        .withColumn("leads", main_names(col("tiers")))
    )
    all_names = array_union("leads", coalesce(featured_names(col("tiers")), array()))
    is_lead = array_contains("leads", col("artist_name"))
    guest_first = col("first_guest_date") < col("first_lead_date")
    return (
        credits.withColumn("artist_name", explode(array_remove(all_names, "")))
        .groupBy("artist_name")
        .agg(
            F.sum(when(is_lead, col("n_songs")).otherwise(0)).alias("lead_songs"),
            F.sum(when(~is_lead, col("n_songs")).otherwise(0)).alias("guest_songs"),
            F.min(when(is_lead, col("debut"))).alias("first_lead_date"),
            F.min(when(~is_lead, col("debut"))).alias("first_guest_date"),
        )
        .withColumn("guest_first", coalesce(guest_first, lit(False)))
    )


def _weekly_totals(shares: DataFrame) -> DataFrame:
    """Compute weekly ``points`` and ``n_charts`` per artist, keeping each week in few partitions.

    Before the shuffle, an artist's shares on a chart are pivoted to one row per quarter, with one
    column per week.
    """
    quarter_key = ["quarter", "artist_name"]
    week_cols = [f"week_{n}" for n in range(_QUARTER_WEEKS)]
    week_no = col("week_no")
    pivot_aggs = [
        F.sum(when(week_no == n, col("share"))).alias(c)
        for n, c in enumerate(week_cols)
    ]
    # The history is partitioned by chart and year, so this aggregation needs no shuffle.
    pivoted_shares = (
        shares.withColumn("quarter", trunc("chart_week", "quarter"))
        .withColumn("week_no", weeks_between(col("quarter"), col("chart_week")))
        .groupBy(*quarter_key, "chart_name", year("chart_date"))
        .agg(*pivot_aggs)
        .select(*quarter_key, "chart_name", *week_cols)
    )
    totals = [
        struct(F.sum(c).alias("points"), count(c).alias("n_charts")) for c in week_cols
    ]
    chart_week = date_add(ceil_to_chart_week(col("quarter")), 7 * week_no).alias(
        "chart_week"
    )
    return (
        # Materialize so the sampling pass of repartitionByRange does not clean the history again.
        materialize(pivoted_shares)
        .repartitionByRange(*quarter_key)
        # A week that spans a year boundary can have two rows for one chart; count the chart once.
        .groupBy(*quarter_key, "chart_name")
        .agg(*[F.sum(c).alias(c) for c in week_cols])
        .groupBy(*quarter_key)
        .agg(array(totals).alias("totals"))
        .select(*quarter_key, posexplode("totals").alias("week_no", "total"))
        .select(chart_week, "artist_name", "total.*")
        .filter(col("n_charts") > 0)
    )
