"""Validate and clean the flat history archive, quarantining invalid rows."""

from pyspark.sql import DataFrame, SparkSession

from chartwright.operators.history import clean_history, dedup_history, unusable_rows
from chartwright.sources.history_files import read_history
from chartwright.sources.quarantine import Quarantine


def validate_history(
    raw_history: DataFrame, catalog: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Quarantine invalid rows with their rejection reason and return the deduplicated history."""
    quarantine.set_aside(unusable_rows=unusable_rows(raw_history, catalog))
    return dedup_history(raw_history, catalog)


def transform_history(
    spark: SparkSession,
    path: str,
    catalog: DataFrame,
    quarantine: Quarantine,
    chart_name: str | None = None,
) -> DataFrame:
    """Read and validate the archive at ``path``, split its credits and sort by date descending.

    Pass ``chart_name`` for single-chart files that do not include the chart name.
    """
    raw_history = read_history(spark, path, chart_name)
    return clean_history(validate_history(raw_history, catalog, quarantine))
