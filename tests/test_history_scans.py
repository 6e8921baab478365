"""Tests for history scan partition size, which bounds the data a task holds during a shuffle."""

import pytest

from chartwright import schemas
from chartwright.plans import all_queries
from chartwright.sources.tables import Tables
from tests.helpers import measure_work, collect_sorted_rows, saturday

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
N_FILES = 32
ROWS = [
    ("top", saturday(week), position, f"Song {(week + position) % 7}", "Amy")
    for week in range(100)
    for position in range(1, 6)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("many_files")
    history = spark.createDataFrame(ROWS, schemas.HISTORY).repartition(N_FILES)
    history.write.parquet(f"{folder}/chart_history.parquet")
    catalog = spark.createDataFrame([(1, "top", 5, [])], schemas.CATALOG)
    catalog.write.parquet(f"{folder}/chart_catalog.parquet")
    return str(folder)


@pytest.fixture
def session(spark):
    """Return a session with Spark's default maxPartitionBytes and an 8 MB file open cost."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "song_table",
        "refresh_song_table",
        "song_base",
        "next_position_forecast",
        "best_songs_by_decade",
    ],
)
def test_history_scan_uses_16mb_partitions(session, folder, name):
    with measure_work(session) as metrics:
        assert all_queries()[name](session, folder).collect()
    assert metrics.most_scan_tasks == N_FILES // 2


def test_history_scan_returns_all_rows_without_changing_session(session, folder):
    original_conf = session.conf.getAll
    history = Tables(session, folder).history()
    assert collect_sorted_rows(history) == ROWS
    assert history.sparkSession is session and session.conf.getAll == original_conf


def test_history_scan_respects_session_max_partition_bytes(session, folder):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    assert Tables(session, folder).history().rdd.getNumPartitions() == N_FILES
