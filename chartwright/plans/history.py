"""Queries for cleaning and profiling the flat history table and its text columns."""

from pyspark.sql import DataFrame, SparkSession

from chartwright.jobs.history import validate_history, transform_history
from chartwright.operators import audits, credits, estimates, history
from chartwright.plans.inputs import create_quarantine
from chartwright.sources.history_files import read_history
from chartwright.sources.tables import Tables


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate history to one valid row per chart, date and position, as most analyses need."""
    tables = Tables(spark, data_dir)
    validated = validate_history(
        tables.history(), tables.catalog(), create_quarantine(spark)
    )
    return validated.drop("chart_length")


def unusable_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected by ``history_dedup``, with reasons, so they can be corrected."""
    tables = Tables(spark, data_dir)
    return history.unusable_rows(tables.history(), tables.catalog())


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated history with credits split into names, sorted by date descending."""
    tables = Tables(spark, data_dir)
    path = tables.path("chart_history")
    return transform_history(spark, path, tables.catalog(), create_quarantine(spark))


def load_indexed_history(
    spark: SparkSession, data_dir: str, chart_name: str | None = None
) -> DataFrame:
    """Index all raw rows in date order. ``chart_name`` supplies the chart for four-column files."""
    path = Tables(spark, data_dir).path("chart_history")
    return history.index_history(read_history(spark, path, chart_name))


def week_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each chart's dates to the surrounding Saturdays and flag dates that share a week."""
    return history.week_alignment(Tables(spark, data_dir).history())


def duplicated_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks that duplicate an earlier week's entries, e.g. if the site served a wrong date."""
    tables = Tables(spark, data_dir)
    return audits.find_duplicate_weeks(tables.history(), tables.catalog())


def title_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip badges from titles and flag valid titles that the legacy rule would corrupt."""
    return credits.title_cleanup(Tables(spark, data_dir).history())


def credit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix missing spaces around "And" in credits and flag names the legacy rule would corrupt."""
    return credits.credit_repair(Tables(spark, data_dir).history())


def credit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize duet and featured-artist separators, then split each credit into artist names."""
    return credits.credit_split(Tables(spark, data_dir).history())


def credit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order-independent keys for matching credits that list the same artists."""
    return credits.credit_keys(Tables(spark, data_dir).history())


def credit_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each credit into main and featured artists, in both billing order and key order."""
    return credits.credit_roles(Tables(spark, data_dir).history())


def credit_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with multiple credits for the same artists and select the canonical credit."""
    return credits.credit_variants(Tables(spark, data_dir).history())


def approx_distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct song and credit counts per chart and year, with subtotals and totals."""
    return estimates.distinct_song_counts(Tables(spark, data_dir).history())


def approx_dominant_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits that account for at least 0.5% of a year's chart entries."""
    return estimates.dominant_credits(Tables(spark, data_dir).history())
