"""Shared input loaders, scratch resources and defaults for queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartwright.jobs.updates import export_store
from chartwright.operators.history import dedup_history
from chartwright.operators.requests import resolve_requests, validate_requests
from chartwright.sources.quarantine import Quarantine
from chartwright.sources.relational import Database
from chartwright.sources.scratch import scratch_path
from chartwright.sources.store import ChartStore
from chartwright.sources.tables import Tables

# Fixed defaults for reproducible results: the reference date for request validation, and the
# start date of recent history.
AS_OF = date(2026, 1, 7)
CUTOFF = date(2025, 7, 1)


def load_deduplicated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat history, deduplicated to one valid row per chart, date and position."""
    tables = Tables(spark, data_dir)
    return dedup_history(tables.history(), tables.catalog())


def load_validated_requests(tables: Tables, today: date) -> DataFrame:
    """Read and resolve the load requests, then validate them against the store."""
    resolved = resolve_requests(tables.requests(), tables.catalog(), today)
    return validate_requests(resolved, tables.charts())


def create_store_copy(tables: Tables) -> ChartStore:
    """Create a scratch store initialized from the input ``charts`` and ``entries`` tables."""
    path = scratch_path(tables.spark, "store")
    return ChartStore.copy_of(
        tables.spark, path, tables.path("charts"), tables.path("entries")
    )


def create_database_copy(tables: Tables, url: str | None = None) -> Database:
    """Export the input ``charts`` and ``entries`` tables to a database and return it.

    Connects to ``url``, falling back to the ``spark.chartwright.jdbc.url`` config. If neither is
    set, a local session uses an embedded database.
    """
    spark = tables.spark
    url = url or spark.conf.get("spark.chartwright.jdbc.url", None)
    database = Database(spark, url) if url else Database.embedded(spark)
    export_store(tables.charts(), tables.entries(), database, create_quarantine(spark))
    return database


def create_empty_store(spark: SparkSession) -> ChartStore:
    return ChartStore(spark, scratch_path(spark, "store"))


def create_quarantine(spark: SparkSession) -> Quarantine:
    return Quarantine(scratch_path(spark, "quarantine"))
