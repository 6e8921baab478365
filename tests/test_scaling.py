"""Tests for cluster-scale behavior: shared scratch storage, skew handling and efficient plans."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    greatest,
    input_file_name,
    lit,
    row_number,
    spark_partition_id,
)

from chartwright.operators import numbering, weeks
from chartwright.plans import all_queries, sql
from chartwright.session import run_concurrently
from chartwright.sources import scratch
from chartwright.sources.files import HadoopPath
from tests.helpers import assert_same_table, database, measure_work, collect_sorted_rows

QUERIES = all_queries()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path):
    def create_scratch_table():
        return Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )

    unscoped_path = create_scratch_table()
    with scratch.scratch_scope(spark):
        scoped_paths = run_concurrently(
            spark, create_scratch_table, create_scratch_table
        )
        assert all(path.exists() for path in scoped_paths)
    assert (
        unscoped_path.exists()
        and create_scratch_table().exists()
        and not any(path.exists() for path in scoped_paths)
    )
    with pytest.raises(PermissionError):
        HadoopPath(spark, str(tmp_path)).remove_own_folder()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_add_row_index_distributes_duplicate_rows_across_tasks(spark, as_if_large):
    df = spark.range(0, 9000, 1, 12).selectExpr("if(id % 3 = 0, id, NULL) AS key")
    indexed_df = numbering.add_row_index(df, ["key"], "number")
    sorted_keys = [None] * 6000 + [*range(0, 9000, 3)]
    assert collect_sorted_rows(indexed_df, "number", "key") == list(
        enumerate(sorted_keys)
    )
    rows_per_task_df = (
        indexed_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(row["count"] for row in rows_per_task_df.collect()) < 3000


def test_distributed_row_index_and_rank_match_window_functions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id",
        "least(id % 9, 2) AS chart",
        "id * 7 % 40 AS day",
        "pow(id % 211, 2) / 1000 AS score",
    )
    chart_window = Window.partitionBy("chart")
    row_index = row_number().over(chart_window.orderBy("day", "id")).cast("bigint") - 1
    assert_same_table(
        numbering.add_row_index_by_date(df, "chart", "day", ["id"], "n"),
        df.withColumn("n", row_index),
    )
    rank = F.rank().over(chart_window.orderBy(desc("score"))).alias("rank")
    assert_same_table(
        numbering.rank_scores(df, "chart", "score", "rank"),
        df.select("chart", "score", rank).distinct(),
    )


def test_add_row_index_by_date_splits_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = scratch.materialize(
        session.range(4000).selectExpr("id", "0 AS chart", "id AS day")
    )
    indexed_df = numbering.add_row_index_by_date(df, "chart", "day", ["id"], "n")
    partition_ids = [
        partition_id
        for _, partition_id in indexed_df.select("n", spark_partition_id()).collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < 2000


def test_week_mask_filters_match_plain_join(spark):
    days_df = spark.range(3000).selectExpr(
        "id",
        "string(id % 2) AS chart_name",
        "date_add(DATE '1957-01-01', int(id / 2)) AS chart_date",
    )
    selected_df = days_df.filter("hash(id) % 3 = 0")
    assert_same_table(weeks.keep_weeks(days_df, selected_df), selected_df)
    assert_same_table(
        weeks.flag_weeks(days_df, selected_df, "kept").filter("kept").drop("kept"),
        selected_df,
    )
    assert_same_table(
        weeks.drop_weeks(days_df, selected_df), days_df.subtract(selected_df)
    )


def test_group_totals_allow_adaptive_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 100_000, 1, 8).withColumn(
        "key", greatest("id", lit(99_000))
    )
    joined_df = numbering.with_group_totals(
        skewed_df, ["key"], count("*").alias("size")
    )
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name", ["page_manifest", "act_leaderboard", "load_indexed_history"]
)
def test_results_match_sql_without_broadcast_joins(spark, odd_dir, as_if_large, name):
    expected = database(odd_dir).sql(sql.build_statement(name)).to_arrow_table()
    assert_same_table(QUERIES[name](spark, odd_dir), expected)


@pytest.mark.parametrize("name", ["load_indexed_history", "overwrite_snapshots"])
def test_results_match_sql_after_executor_shuffle_output_is_lost(
    spark, odd_dir, as_if_large, monkeypatch, name
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def write_then_lose_executor(*args):
        original_write(*args)
        simulate_executor_loss()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executor)
    result_df = QUERIES[name](spark, odd_dir).repartition(3, "position")
    # Finalizing the plan runs all shuffle stages, so input is reread only if their output is lost.
    result_df._jdf.queryExecution().toRdd()
    with measure_work(spark) as baseline_metrics:
        result_df.toArrow()
    simulate_executor_loss()
    with measure_work(spark) as recovery_metrics:
        actual = result_df.toArrow()
    assert baseline_metrics.bytes_read == 0 < recovery_metrics.bytes_read
    assert_same_table(
        actual, database(odd_dir).sql(sql.build_statement(name)).to_arrow_table()
    )


@pytest.mark.parametrize(
    ("name", "column"), [("clean_history", "chart_date"), ("song_table", "debut")]
)
def test_results_are_globally_sorted_by_date_descending(
    spark, odd_dir, as_if_large, name, column
):
    dates = [row[column] for row in QUERIES[name](spark, odd_dir).collect()]
    assert dates == sorted(dates, reverse=True)


def test_number_one_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(position,1)" in plan_of(
        QUERIES["number_one_reigns"](spark, sample_dir)
    )


def test_credit_keys_scan_is_pruned_to_artist_column(spark, sample_dir, plan_of):
    assert "ReadSchema: struct<artist:string>" in plan_of(
        QUERIES["credit_keys"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name", ["year_end_charts", "weekly_artist_chart", "best_songs_by_decade"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, odd_dir, plan_of, name
):
    assert "100, Partial" in plan_of(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    ["artist_points", "artist_careers", "rolling_artist_points", "collaboration_pairs"],
)
def test_credit_splitting_runs_in_jvm_and_is_not_repeated_in_filters(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert "Python" not in plan and "regexp_replace" in plan
    assert not [
        line for line in plan.splitlines() if "Condition" in line and "regexp" in line
    ]
