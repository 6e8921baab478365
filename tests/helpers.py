"""Shared helpers for comparing results and building test data."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import cache
from html import escape
from math import isclose

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests import page_tree

TABLES = [
    "chart_catalog",
    "load_requests",
    "raw_pages",
    "snapshot_feed",
    "charts",
    "entries",
    "chart_history",
    "week_removals",
    "credit_labels",
]


def saturday(week: int) -> date:
    """Return the Saturday ``week`` weeks after 2024-01-06."""
    return date(2024, 1, 6) + timedelta(weeks=week)


def make_timestamp(seconds: float) -> datetime:
    return datetime(2026, 1, 4, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def list_row(position: object, title: str = "Song", credit: str | None = "Amy") -> str:
    """Build the HTML for one chart row, omitting the artist element if ``credit`` is None."""
    artist_html = "" if credit is None else f"<span>{escape(credit)}</span>"
    return (
        f'<div class="o-chart-results-list-row-container"><ul><li><span>{position}</span></li>'
        f"<li><img></li><li></li><li><ul><li><h3>{escape(title)}</h3>{artist_html}</li></ul></li>"
        "</ul></div>"
    )


def make_page(*titles: str) -> str:
    """Build an HTML chart page that ranks ``titles`` starting at position 1."""
    rows = "".join(
        list_row(position, title) for position, title in enumerate(titles, 1)
    )
    return f"<html><body><main>{rows}</main></body></html>"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    bytes_read: int = 0
    bytes_written: int = 0
    rows_shuffled: int = 0
    most_scan_tasks: int = 0


@contextmanager
def measure_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the Spark jobs run inside the block. They are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    scheduler = context.dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    tracker = spark.sparkContext.statusTracker()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in range(first_job_id, scheduler.numTotalJobs())
    ]
    metrics.jobs = len(jobs)
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        attempts = context.statusStore().stageData(
            stage_id, False, [], False, no_quantiles
        )
        for attempt in map(attempts.apply, range(attempts.size())):
            metrics.bytes_read += attempt.inputBytes()
            metrics.bytes_written += attempt.outputBytes()
            metrics.rows_shuffled += attempt.shuffleWriteRecords()
            if attempt.inputBytes():
                metrics.most_scan_tasks = max(
                    metrics.most_scan_tasks, attempt.numTasks()
                )


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per table and ``parsed_slots`` from full DOM parses."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    accepted_pages = connection.sql(
        "SELECT run_id, chart_name, chart_date, first(html ORDER BY attempt), first(chart_length) "
        "FROM raw_pages JOIN chart_catalog USING (chart_name) "
        "WHERE attempt BETWEEN 1 AND 5 AND status < 400 GROUP BY ALL"
    ).fetchall()
    schema = pa.schema(
        {"run_id": pa.int64(), "chart_name": pa.string(), "chart_date": pa.date32()}
        | {"slot": pa.int32()}
        | dict.fromkeys(["position_text", "title_text", "artist_text"], pa.string())
    )
    slots = [
        dict(zip(schema.names, [*page_key, *slot]))
        for *page_key, html, chart_length in accepted_pages
        for slot in page_tree.parse_slots(html or "", chart_length + 50)
    ]
    connection.register("parsed_slots", pa.Table.from_pylist(slots, schema))
    return connection


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert _describe_type(pa.struct(actual.schema)) == _describe_type(
        pa.struct(expected.schema)
    )
    actual_rows, expected_rows = [
        sorted(
            zip(*[column.to_pylist() for column in table.columns]), key=_row_sort_key
        )
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _describe_type(data_type: pa.DataType) -> object:
    if pa.types.is_struct(data_type):
        return [(field.name, _describe_type(field.type)) for field in data_type]
    return (
        [_describe_type(data_type.value_type)]
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _row_sort_key(row: tuple) -> list[str]:
    return [str(value) for value in row if not isinstance(value, float)]
