"""Queries for store writes, imports, exports and data quality audits."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from chartwright.jobs import updates
from chartwright.operators import audits, snapshots
from chartwright.operators.weeks import catalog_bounds
from chartwright.plans.inputs import (
    create_database_copy,
    create_quarantine,
    create_store_copy,
)
from chartwright.schemas import HISTORY_COLUMNS, WEEK_KEY
from chartwright.sources import history_files
from chartwright.sources.scratch import scratch_path
from chartwright.sources.store import ChartStore
from chartwright.sources.tables import Tables


def append_snapshots(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Append the snapshot feed without duplicating weeks and return each message's outcome."""
    tables = Tables(spark, data_dir)
    return updates.append_feed(
        tables.snapshot_feed(), create_store_copy(tables), strict
    )


def overwrite_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot for each week and return the full store contents."""
    tables = Tables(spark, data_dir)
    store = create_store_copy(tables)
    updates.overwrite_from_feed(tables.snapshot_feed(), store, create_quarantine(spark))
    return store.history().select(*HISTORY_COLUMNS, "message_id")


def overwrite_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the songs an overwrite would add, remove or reposition in stored weeks."""
    tables = Tables(spark, data_dir)
    latest = snapshots.latest_versions(snapshots.valid_messages(tables.snapshot_feed()))
    return snapshots.change_log(latest, tables.charts(), tables.entries())


def cascade_delete_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the listed weeks, remove orphaned entries and return the remaining weeks."""
    tables = Tables(spark, data_dir)
    store = create_store_copy(tables)
    updates.delete_weeks(tables.week_removals(), store)
    remaining = snapshots.week_sizes(store.charts(), store.entries())
    return remaining.select("chart_id", *WEEK_KEY, "n_entries")


def import_history_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store's missing weeks from the flat history and return the inserted entries."""
    tables = Tables(spark, data_dir)
    store = create_store_copy(tables)
    base_version = store.version
    updates.import_history(
        tables.history(), tables.catalog(), store, create_quarantine(spark)
    )
    return store.history(since=base_version).select(
        "chart_id", "entry_id", *HISTORY_COLUMNS
    )


def store_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the store into history files for the song and artist jobs, and read them back."""
    tables = Tables(spark, data_dir)
    path = output_dir or scratch_path(spark, "history")
    history_files.write_store_history(
        tables.entries().join(tables.charts(), "chart_id"), path
    )
    return history_files.read_store_history(spark, path)


def nest_store_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each stored week as one record with nested entries, and read the records back."""
    tables = Tables(spark, data_dir)
    path = output_dir or scratch_path(spark, "snapshots")
    history_files.write_snapshots(
        snapshots.nest_weeks(tables.charts(), tables.entries()), path
    )
    return history_files.read_snapshots(spark, path)


def export_relational_store(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export the store to a relational database and read back its entries joined to their weeks."""
    database = create_database_copy(Tables(spark, data_dir), url)
    exported = database.read("entries").join(database.read("charts"), "chart_id")
    return exported.select("entry_id", "chart_id", *HISTORY_COLUMNS)


def sync_relational_store(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    weeks_per_commit: int = 100,
) -> DataFrame:
    """Sync upserts and deletes to an exported database and return its rows plus deleted weeks."""
    tables = Tables(spark, data_dir)
    database = create_database_copy(tables, url)
    store = _build_updated_store(tables)
    updates.sync_database(store, database, weeks_per_commit)
    original_charts = tables.charts().withColumnRenamed("chart_id", "old_id")
    old_id = col("old_id")
    new_id = col("chart_id")
    change_kind = (
        when(new_id.isNull(), "deleted")
        .when(old_id.isNull(), "added")
        .when(old_id != new_id, "reloaded")
        .otherwise("kept")
    )
    return (
        database.read("charts")
        .join(original_charts, WEEK_KEY, "full")
        .join(database.read("entries"), "chart_id", "left")
        .withColumns({"chart_id": coalesce(new_id, old_id), "change_kind": change_kind})
        .select("chart_id", "entry_id", *HISTORY_COLUMNS, "change_kind")
    )


def compact_store(
    spark: SparkSession, data_dir: str, n_overwrites: int = 3
) -> DataFrame:
    """Compact the store after several upsert commits and a delete commit, and return all rows."""
    store = _build_updated_store(Tables(spark, data_dir), n_overwrites)
    updates.compact_store(store, create_quarantine(spark))
    weeks = store.charts().join(store.entries(), "chart_id", "left")
    return weeks.select("chart_id", "entry_id", *HISTORY_COLUMNS)


def store_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog chart's first and last stored week, where incremental loads start."""
    tables = Tables(spark, data_dir)
    return catalog_bounds(tables.catalog(), tables.charts())


def store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of missing weeks within each chart's stored date range."""
    return audits.find_missing_weeks(Tables(spark, data_dir).charts())


def incomplete_stored_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored weeks that need reloading due to missing, duplicate or invalid positions."""
    tables = Tables(spark, data_dir)
    return audits.find_incomplete_weeks(
        tables.charts(), tables.entries(), tables.catalog()
    )


def store_repair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build load requests to backfill gaps in the store and reload incomplete weeks."""
    return audits.build_repair_requests(
        store_gaps(spark, data_dir), incomplete_stored_weeks(spark, data_dir)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the store and snapshot feed that violate key or not-null constraints."""
    tables = Tables(spark, data_dir)
    return audits.find_constraint_violations(
        tables.charts(), tables.entries(), tables.snapshot_feed()
    )


def store_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-week mismatches between the store and the independently collected flat history."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_store_with_history(
        tables.charts(), tables.entries(), tables.history(), tables.catalog()
    )


def _build_updated_store(tables: Tables, n_overwrites: int = 1) -> ChartStore:
    """Copy the store, upsert the feed in at most ``n_overwrites`` commits, then apply deletes."""
    store = create_store_copy(tables)
    feed = tables.snapshot_feed()
    weeks_per_commit = ceil(feed.count() / n_overwrites) or None
    updates.overwrite_from_feed(
        feed, store, create_quarantine(tables.spark), weeks_per_commit
    )
    updates.delete_weeks(tables.week_removals(), store)
    return store
