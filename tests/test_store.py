"""Tests for ChartStore guarantees and the batch jobs that write to the store."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from chartwright import schemas
from chartwright.plans import sql
from chartwright.plans.inputs import create_store_copy
from chartwright.plans.store import (
    append_snapshots,
    compact_store,
    import_history_to_store,
    store_bounds,
    sync_relational_store,
)
from chartwright.schemas import HISTORY_COLUMNS, WEEK_KEY
from chartwright.sources.commits import CommitLog
from chartwright.sources.files import HadoopPath
from chartwright.sources.layout import PartitionLayout
from chartwright.sources.store import ChartStore
from chartwright.sources.tables import Tables
from tests import odd_rows
from tests.helpers import (
    assert_same_table,
    database,
    make_timestamp,
    collect_sorted_rows,
    saturday,
)


def make_snapshots_df(spark, titles_by_week: dict[int, list[str]]):
    rows = [
        (
            "top",
            saturday(week),
            [(position, title, "Amy") for position, title in enumerate(titles, 1)],
        )
        for week, titles in titles_by_week.items()
    ]
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def get_stored_titles(store) -> list[str]:
    return [
        row[-1]
        for row in collect_sorted_rows(
            store.history(), "chart_date", "position", "song_title"
        )
    ]


def reopen_store(store) -> ChartStore:
    return ChartStore(store.spark, store.log.root)


def assert_valid_ids(history_df):
    rows = history_df.collect()
    assert len({row.entry_id for row in rows}) == len(rows)
    id_week_pairs = {(row.chart_id, (row.chart_name, row.chart_date)) for row in rows}
    assert (
        len(id_week_pairs)
        == len(dict(id_week_pairs))
        == len(set(dict(id_week_pairs).values()))
    )


def mask_generated_ids(df, data_dir):
    """Null out the IDs of weeks written by a job, since generated IDs are allowed to differ."""
    input_ids_df = (
        Tables(df.sparkSession, data_dir)
        .charts()
        .select("chart_id", lit(1).alias("given"))
    )
    masked_ids = {
        name: when(col("given") == 1, col(name)) for name in ("chart_id", "entry_id")
    }
    return (
        df.join(input_ids_df, "chart_id", "left")
        .withColumns(masked_ids)
        .select(df.columns)
    )


def test_reading_missing_store_returns_empty_without_creating_it(store):
    assert get_stored_titles(store) == []
    assert not Path(store.log.root).exists()


def test_queries_treat_missing_store_tables_as_empty(spark, tmp_path):
    odd_rows.write_rows(
        tmp_path / "chart_catalog.parquet", "chart_catalog", [(1, "top", 3, [])]
    )
    message = (1, "top", saturday(0), make_timestamp(0), [(1, "a", "Amy")])
    odd_rows.write_rows(tmp_path / "snapshot_feed.parquet", "snapshot_feed", [message])
    assert collect_sorted_rows(store_bounds(spark, str(tmp_path))) == [
        ("top", None, None, 0)
    ]
    assert collect_sorted_rows(append_snapshots(spark, str(tmp_path)), "outcome") == [
        ("appended",)
    ]


def test_append_skips_existing_weeks_and_assigns_ids_in_date_order(
    spark, store, as_if_large
):
    store.append(make_snapshots_df(spark, {50: ["kept"]}))
    titles_by_week = {week: [f"s{week}"] * (week % 3 + 1) for week in range(60, 0, -1)}
    assert (
        store.append(make_snapshots_df(spark, titles_by_week), weeks_per_commit=25)
        == 59
    )
    assert reopen_store(store).version == 4
    dates_in_id_order = [
        chart_date
        for _, chart_date in collect_sorted_rows(
            store.charts(), "chart_id", "chart_date"
        )
    ]
    assert dates_in_id_order == [
        saturday(week) for week in [50, *range(1, 50), *range(51, 61)]
    ]
    assert "kept" in get_stored_titles(store) and "s50" not in get_stored_titles(store)
    assert_valid_ids(store.history())


def test_upsert_delete_and_compact_never_reuse_ids(spark, store):
    store.append(make_snapshots_df(spark, {0: ["a", "b"], 1: ["c", "d"]}))
    original_history_df = store.history()
    store.upsert(make_snapshots_df(spark, {1: ["e"], 2: ["f"]}))
    assert get_stored_titles(store) == ["a", "b", "e", "f"]
    assert store.entries().count() == 4
    max_ids = max(collect_sorted_rows(store.entries(), "chart_id", "entry_id"))
    store.delete(store.charts().filter(col("chart_date") == saturday(2)))
    store.compact()
    store = reopen_store(store)
    assert (
        get_stored_titles(store) == ["a", "b", "e"]
        and len(store.log.folders("entries")) == 1
    )
    compacted_version = store.version
    store.append(make_snapshots_df(spark, {3: ["g"]}))
    (new_ids,) = collect_sorted_rows(
        store.entries(since=compacted_version), "chart_id", "entry_id"
    )
    assert new_ids[0] > max_ids[0] and new_ids[1] > max_ids[1]
    assert collect_sorted_rows(original_history_df, "song_title") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_chart_history_prunes_partitions_by_chart_and_year(spark, tmp_path, plan_of):
    store = ChartStore(
        spark, str(tmp_path), PartitionLayout(period_years=1, chart_buckets=16)
    )
    snapshots_df = make_snapshots_df(spark, {0: ["2024"], 60: ["2025"]})
    store.append(
        snapshots_df.union(snapshots_df.withColumn("chart_name", lit("other")))
    )
    history_df = reopen_store(store).chart_history("top", 2025)
    partition_filters = re.search(
        r"PartitionFilters: (.*)\n.*\nReadSchema: .*entry_id", plan_of(history_df)
    )[1]
    assert "= 2025" in partition_filters and "bucket" in partition_filters
    files = list(tmp_path.glob("data/entries/*/period=*/bucket=*/*.parquet"))
    target_partition = f"period=2025/bucket={spark.sql('SELECT pmod(hash(?), 16)', ['top']).first()[0]}/"
    # Corrupt the other partitions so that the query fails if it reads any of them.
    for path in (path for path in files if target_partition not in str(path)):
        path.write_bytes(b"spoiled")
    assert len(files) == 4 and collect_sorted_rows(
        history_df, "chart_name", "song_title"
    ) == [("top", "2025")]


def test_linked_tables_are_queryable_before_and_after_compaction(spark, odd_dir):
    store = create_store_copy(Tables(spark, odd_dir))
    chart_name, chart_date = store.history().select(WEEK_KEY).first()
    expected = collect_sorted_rows(
        store.history().filter(col("chart_name") == chart_name)
    )
    assert collect_sorted_rows(store.chart_history(chart_name)) == expected
    store.compact(PartitionLayout(period_years=1, chart_buckets=3))
    assert (
        collect_sorted_rows(reopen_store(store).chart_history(chart_name)) == expected
    )
    assert (chart_date,) in collect_sorted_rows(
        reopen_store(store).chart_history(chart_name, chart_date.year), "chart_date"
    )


def test_merging_small_commits_does_not_restore_overwritten_weeks(
    spark, store, monkeypatch
):
    monkeypatch.setattr(
        "chartwright.sources.store._PILE_SIZES", {"charts": 3, "entries": 3}
    )
    for version in range(3):
        store.upsert(make_snapshots_df(spark, {0: [f"version {version}"]}))
    pre_merge_version = store.version
    store.merge_small_commits()
    assert len(store.log.folders("entries")) == 1 and get_stored_titles(
        reopen_store(store)
    ) == ["version 2"]
    assert (
        spark.read.parquet(
            *store.log.folders("entries", since=pre_merge_version)
        ).count()
        == 1
    )


def test_store_supports_existing_unpartitioned_commits(spark, store):
    root = Path(store.log.root)
    row_by_table = {
        "charts": (1, "top", saturday(0)),
        "entries": (1, 1, 1, "old", "Amy"),
    }
    for table, row in row_by_table.items():
        (root / "data" / "first" / table).mkdir(parents=True)
        odd_rows.write_rows(
            root / "data" / "first" / table / "part.parquet", table, [row]
        )
    manifest = {
        table: [{"version": 1, "path": f"data/first/{table}"}] for table in row_by_table
    }
    HadoopPath(spark, f"{root}/commits/00000001.json").publish_text(
        json.dumps({"tables": manifest})
    )
    reopen_store(store).append(make_snapshots_df(spark, {0: ["ignored"], 1: ["new"]}))
    assert (
        get_stored_titles(reopen_store(store)) == ["old", "new"]
        and reopen_store(store).log.unused_folders() == []
    )


def test_compaction_aborts_if_rows_would_be_lost(spark, store, monkeypatch):
    store.append(make_snapshots_df(spark, {0: ["a", "b"]}))
    original_write = CommitLog._write
    monkeypatch.setattr(
        CommitLog,
        "_write",
        lambda log, df, destination: original_write(log, df.limit(1), destination),
    )
    with pytest.raises(RuntimeError, match="entries"):
        store.compact()
    assert reopen_store(store).version == 1 and get_stored_titles(store) == ["a", "b"]


def test_compaction_after_overwrites_and_deletes_preserves_rows_and_ids(
    spark, data_dir
):
    result_df = compact_store(spark, data_dir)
    changed_store = database(data_dir).sql(sql.build_statement("changed_store"))
    expected = changed_store.filter("change_kind <> 'deleted'").select(
        "* EXCLUDE (change_kind)"
    )
    assert_same_table(
        mask_generated_ids(result_df, data_dir), expected.to_arrow_table()
    )
    assert_valid_ids(result_df.dropna(subset="entry_id"))


def test_synced_database_matches_changed_store(spark, data_dir):
    result_df = sync_relational_store(spark, data_dir, weeks_per_commit=40)
    expected = (
        database(data_dir).sql(sql.build_statement("changed_store")).to_arrow_table()
    )
    assert_same_table(mask_generated_ids(result_df, data_dir), expected)
    assert_valid_ids(result_df.dropna(subset="entry_id"))


def test_uncommitted_write_is_not_visible(spark, store, monkeypatch):
    store.append(make_snapshots_df(spark, {0: ["old"]}))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopPath, "publish_text", lambda *_: 1 / 0)
        store.upsert(make_snapshots_df(spark, {0: ["new"], 1: ["more"]}))
    assert get_stored_titles(store) == get_stored_titles(reopen_store(store)) == ["old"]
    store.upsert(make_snapshots_df(spark, {0: ["new"]}))
    assert get_stored_titles(reopen_store(store)) == ["new"]


def test_multi_table_commit_is_atomic(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        log.commit({"good": spark.range(3), "bad": failing_df})
    assert CommitLog(spark, str(tmp_path)).read("good", "id bigint").count() == 0


def test_stale_writer_fails_with_commit_conflict(spark, store):
    stale_writer = reopen_store(store)
    store.append(make_snapshots_df(spark, {0: ["first"]}))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_snapshots_df(spark, {0: ["second"]}))
    assert get_stored_titles(reopen_store(store)) == ["first"]


def test_stepwise_append_aborts_after_interleaved_write(spark, store):
    steps = store.append_stepwise(
        make_snapshots_df(spark, {0: ["a"], 1: ["b"]}), weeks_per_commit=1
    )
    next(steps)
    store.append(make_snapshots_df(spark, {1: ["c"]}))
    with pytest.raises(RuntimeError, match="changed"):
        next(steps)
    assert get_stored_titles(store) == ["a", "c"]


def test_imported_history_gets_unused_ids(spark, data_dir):
    tables = Tables(spark, data_dir)
    imported_df = import_history_to_store(spark, data_dir)
    expected = database(data_dir).sql(
        f"SELECT * EXCLUDE (n_rows) FROM ({sql.build_statement('history_dedup')}) "
        "ANTI JOIN charts USING (chart_name, chart_date)"
    )
    assert_same_table(imported_df.select(HISTORY_COLUMNS), expected.to_arrow_table())
    assert_valid_ids(imported_df)
    assert imported_df.join(tables.charts(), "chart_id").isEmpty()
    assert imported_df.join(tables.entries(), "chart_id").isEmpty()
    assert imported_df.join(tables.entries(), "entry_id").isEmpty()
