"""Streaming jobs that process all available input files and then stop.

``files_per_batch`` limits the micro-batch size. Reuse a ``work_dir`` to resume from its checkpoint
and process only new files. If it is omitted, a new stream starts in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from chartwright import schemas
from chartwright.schemas import ENTRY_COLUMNS, HISTORY_COLUMNS, WEEK_KEY
from chartwright.sources.quarantine import Quarantine
from chartwright.sources.scratch import scratch_path
from chartwright.sources.store import ChartStore
from chartwright.sources.tables import Tables, read_stream, stream_raw_pages
from chartwright.streaming import monitors, writers
from chartwright.streaming.output import StreamOutput


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream pages into an initially empty store, deduplicating by week, and return its entries."""
    tables = Tables(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    store = ChartStore(spark, f"{work_dir}/store")
    responses = stream_raw_pages(spark, tables.path("raw_pages"), files_per_batch)
    quarantine = _create_quarantine(work_dir)
    writers.ingest_pages(
        responses, tables.catalog(), store, quarantine, _create_stream_output(work_dir)
    )
    return store.history().select(HISTORY_COLUMNS)


def stream_write_snapshots(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
    weeks_per_commit: int | None = None,
) -> DataFrame:
    """Append incoming snapshots for weeks not yet in the store and return the inserted entries."""
    tables = Tables(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    path = f"{work_dir}/store"
    store = ChartStore(spark, path)
    if not store.version:
        store = ChartStore.copy_of(
            spark, path, tables.path("charts"), tables.path("entries")
        )
    feed = _read_feed_stream(tables, files_per_batch)
    writers.write_snapshots(
        feed,
        store,
        _create_quarantine(work_dir),
        _create_stream_output(work_dir),
        weeks_per_commit,
    )
    # Version 1 is the initial copy; all later commits come from the stream.
    return store.history(since=1).select(HISTORY_COLUMNS)


def stream_upsert_snapshots(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Upsert the latest snapshot for each week, handling out-of-order corrections."""
    tables = Tables(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    store = ChartStore(spark, f"{work_dir}/store")
    feed = _read_feed_stream(tables, files_per_batch)
    writers.upsert_snapshots(
        feed, store, _create_quarantine(work_dir), _create_stream_output(work_dir)
    )
    return store.history().select(*WEEK_KEY, "message_id", *ENTRY_COLUMNS)


def stream_song_scores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Incrementally update each song's debut date and three scores from incoming snapshots."""
    tables = Tables(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    return monitors.score_songs(
        _read_feed_stream(tables, files_per_batch),
        tables.catalog(),
        _create_stream_output(work_dir),
    )


def stream_new_artists(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Detect artist names in incoming snapshots that do not appear in any stored credit."""
    tables = Tables(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    feed = _read_feed_stream(tables, files_per_batch)
    return monitors.detect_new_artists(
        feed, tables.entries(), _create_stream_output(work_dir)
    )


def stream_load_progress(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Report response counts and cumulative successes per fetch run in 15-second windows."""
    tables = Tables(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    responses = _read_response_stream(tables, files_per_batch)
    return monitors.track_progress(responses, _create_stream_output(work_dir))


def stream_fetch_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Track whether each requested week's fetch succeeded, is retrying or failed permanently."""
    tables = Tables(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    responses = _read_response_stream(tables, files_per_batch)
    return monitors.track_fetch_state(responses, _create_stream_output(work_dir))


def _read_feed_stream(tables: Tables, files_per_batch: int) -> DataFrame:
    path = tables.path("snapshot_feed")
    return read_stream(tables.spark, path, schemas.SNAPSHOT_FEED, files_per_batch)


def _read_response_stream(tables: Tables, files_per_batch: int) -> DataFrame:
    return read_stream(
        tables.spark, tables.path("raw_pages"), schemas.RAW_PAGES, files_per_batch
    )


def _create_stream_output(work_dir: str) -> StreamOutput:
    return StreamOutput(f"{work_dir}/stream")


def _create_quarantine(work_dir: str) -> Quarantine:
    return Quarantine(f"{work_dir}/quarantine")
