"""Tests for the size of the Arrow batches a load sends to Python workers, using synthetic HTML."""

import pytest

from chartwright import schemas
from chartwright.session import small_batches
from chartwright.sources.store import ChartStore
from tests.helpers import make_timestamp, make_page, collect_sorted_rows, saturday

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
WEEKS = [saturday(week) for week in range(24)]


@pytest.fixture
def session(spark):
    """Return a session with Spark's default Arrow batch size."""
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "64m")
    return session


@pytest.fixture
def largest_batch(session, tmp_path, monkeypatch):
    """Return a helper that loads 12 MB of pages in one task and reports the max batch bytes."""
    html = make_page("Sky") + " " * 2**19
    rows = [(1, "top", week, 1, 200, make_timestamp(0), html) for week in WEEKS]
    responses = session.createDataFrame(rows, schemas.RAW_PAGES).coalesce(1)
    catalog = session.createDataFrame([(1, "top", 1, [])], schemas.CATALOG)
    map_in_arrow = type(responses).mapInArrow
    sizes_path = tmp_path / "sizes"

    def record_batch_size(batch):
        with sizes_path.open("a") as file:
            print(batch.nbytes, file=file)
        return batch

    def map_in_arrow_spy(df, parse, schema):
        return map_in_arrow(
            df, lambda batches: parse(map(record_batch_size, batches)), schema
        )

    def measure(load):
        store = ChartStore(session, str(tmp_path / "store"))
        load(responses, catalog, store)
        assert collect_sorted_rows(store.history(), "chart_date", "song_title") == [
            (w, "Sky") for w in WEEKS
        ]
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "64m"
        return max(map(int, sizes_path.read_text().split()))

    monkeypatch.setattr(type(responses), "mapInArrow", map_in_arrow_spy)
    return measure


def test_small_batches_restores_batch_size_on_error(session):
    with pytest.raises(RuntimeError), small_batches(session):
        raise RuntimeError
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "64m"
