"""Round-trip tests for history files, HTML files and a relational database."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartwright import schemas
from chartwright.jobs.history import transform_history
from chartwright.plans import sql
from chartwright.sources import history_files
from tests.helpers import collect_sorted_rows, saturday

# Synthetic names that exercise file system and database edge cases.
EDGE_CASE_NAMES = [
    "",
    "007",
    "a",
    "a ",
    "A",
    "_a/../b",
    ".%41+é=😀",
    "__HIVE_DEFAULT_PARTITION__",
]


def test_transforms_single_chart_file_with_uint8_positions(spark, tmp_path, quarantine):
    columns = {
        "position": pa.array([200, 1, 255], pa.uint8()),
        "date": [saturday(0), saturday(1), saturday(1)],
        "song": ["a", "b", "c"],
        "artist": ["Amy & Bob", "Cy", "Dee"],
    }
    path = str(tmp_path / "archive.parquet")
    pq.write_table(pa.table(columns), path)
    catalog = spark.createDataFrame([(1, "top", 200, [])], schemas.CATALOG)
    assert transform_history(
        spark, path, catalog, quarantine, chart_name="top"
    ).collect() == [
        ("top", saturday(1), 1, "b", ["Cy"]),
        ("top", saturday(0), 200, "a", ["Amy", "Bob"]),
    ]
    quarantined = spark.read.parquet(quarantine.path("unusable_rows"))
    assert collect_sorted_rows(quarantined, "position", "reason") == [
        (255, "bad_position")
    ]


def test_history_files_round_trip_edge_case_chart_names(spark, tmp_path):
    rows = [
        (n, name, date(1958, 8, 2), 1, "", " ")
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    path = tmp_path / "history"
    history = spark.createDataFrame(rows, f"entry_id bigint, {schemas.HISTORY}")
    history_files.write_store_history(history, str(path))
    assert sum(entry.is_dir() for entry in path.iterdir()) == len(EDGE_CASE_NAMES)
    assert (
        collect_sorted_rows(history_files.read_store_history(spark, str(path))) == rows
    )
    assert collect_sorted_rows(history_files.read_history(spark, str(path))) == sorted(
        row[1:] for row in rows
    )


def make_store_tables(spark, charts, entries):
    return (
        spark.createDataFrame(charts, schemas.CHARTS),
        spark.createDataFrame(entries, schemas.ENTRIES),
    )


def make_snapshots_df(spark, titles_by_week: dict[int, str]):
    rows = [
        ("top", saturday(week), [(1, title, "Amy")] * 2)
        for week, title in titles_by_week.items()
    ]
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)
