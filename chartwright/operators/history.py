"""Validation, deduplication and cleaning of the flat chart history.

Throughout the library, ``raw_history`` is the unprocessed archive and ``history`` is the output of
``dedup_history``, which has at most one row per chart, date and position. A week's row count is
therefore bounded by the chart length, and a chart has at most one edition per day. Windows and
collected arrays over a week, a chart's editions or a song's rows on a chart rely on these bounds.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    struct,
    unix_date,
    when,
)

from chartwright.functions.credits import credit_names
from chartwright.functions.dates import floor_to_chart_week, ceil_to_chart_week
from chartwright.operators.numbering import add_row_index
from chartwright.schemas import (
    ENTRY_COLUMNS,
    HISTORY_COLUMNS,
    POSITION_KEY,
    SONG_KEY,
    WEEK_KEY,
)


def filter_valid_rows(raw_history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows with no nulls, a known chart and an in-range position, and add ``chart_length``."""
    return (
        raw_history.select(HISTORY_COLUMNS)
        .dropna()
        .join(catalog.select("chart_name", "chart_length"), "chart_name")
        .filter(col("position").between(1, col("chart_length")))
    )


def unusable_rows(raw_history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows ``filter_valid_rows`` rejects, each with the first applicable ``reason``."""
    reason = coalesce(
        *[when(col(name).isNull(), f"null_{name}") for name in HISTORY_COLUMNS],
        when(col("chart_length").isNull(), "unknown_chart"),
        when(~col("position").between(1, col("chart_length")), "bad_position"),
    )
    return (
        raw_history.join(
            catalog.select("chart_name", "chart_length"), "chart_name", "left"
        )
        .select(*HISTORY_COLUMNS, reason.alias("reason"))
        .dropna(subset="reason")
    )


def group_by_position(df: DataFrame, *extra_keys: str | Column) -> GroupedData:
    """Group by chart, date and position, optimised for Spark's sort-based string aggregation.

    Only the first sort key gets a fast prefix comparison, so a nearly unique numeric key goes
    first. It also keeps each chart's rows in date order, which benefits the next step.
    """
    chart_hash = F.hash("chart_name").cast("bigint")
    sort_key = (chart_hash * 2**20 + unix_date("chart_date")) * 2**8 + col("position")
    return df.groupBy(sort_key.alias("sort_key"), *POSITION_KEY, *extra_keys)


def dedup_history(raw_history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate valid rows by chart, date and position, keeping the smallest (title, credit).

    ``n_rows`` is the row count before deduplication. The output is partitioned by chart and year,
    which co-locates a song's weeks, so repeated text compresses well in the shuffle and downstream
    aggregations benefit from map-side combining.
    """
    year = F.year("chart_date")
    # Duplicates are rare, so a sort-based partial aggregation before the shuffle would save little.
    valid_rows = filter_valid_rows(raw_history, catalog).repartition("chart_name", year)
    return (
        group_by_position(valid_rows, "chart_length", year)
        .agg(F.min(struct(*SONG_KEY)).alias("song"), count("*").alias("n_rows"))
        .select(*POSITION_KEY, "song.*", "n_rows", "chart_length")
    )


def flag_history_weeks(
    history: DataFrame, weeks: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether a row's chart and date are in ``weeks``.

    The dates are collected into one row per chart and year to match the history's partitioning.
    This avoids reshuffling or re-sorting the history and needs no broadcast, at any input size.
    """
    year = F.year("chart_date").alias("_year")
    join_keys = ["chart_name", "_year"]
    dates = weeks.groupBy("chart_name", year).agg(
        collect_set("chart_date").alias("_dates")
    )
    joined = history.select("*", year).join(
        dates.hint("shuffle_hash"), join_keys, "left"
    )
    is_listed = coalesce(array_contains("_dates", col("chart_date")), lit(False))
    return joined.select(*history.columns, is_listed.alias(output_col))


def clean_history(history: DataFrame) -> DataFrame:
    """Sort the history by date descending and split each credit into its ``artists``."""
    # Split after sorting, or the sort's sampling pass would evaluate the split a second time.
    ordered = history.orderBy(desc("chart_date"), "chart_name", "position")
    return ordered.select(
        *POSITION_KEY, "song_title", credit_names(col("artist")).alias("artists")
    )


def index_history(raw_history: DataFrame) -> DataFrame:
    """Assign a zero-based ``row_id`` in date order to every row, including invalid ones."""
    indexed = add_row_index(
        raw_history, ["chart_date", "chart_name", *ENTRY_COLUMNS], "row_id"
    )
    return indexed.select("row_id", *HISTORY_COLUMNS)


def week_alignment(raw_history: DataFrame) -> DataFrame:
    """Round each chart's dates down and up to a Saturday, and flag dates that share a week."""
    chart_date = col("chart_date")
    dates = (
        raw_history.dropna(subset=WEEK_KEY)
        .groupBy(*WEEK_KEY)
        .agg(count("*").alias("n_rows"))
    )
    aligned = dates.select(
        *WEEK_KEY,
        floor_to_chart_week(chart_date).alias("week_down"),
        ceil_to_chart_week(chart_date).alias("week_up"),
        "n_rows",
    )
    dates_in_week = count("*").over(Window.partitionBy("chart_name", "week_down"))
    return aligned.withColumn("collides", dates_in_week > 1)
