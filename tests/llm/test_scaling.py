"""Tests for cluster behavior: splitting skewed data and recomputing lost shuffle output."""

import pytest
from pyspark.sql.functions import greatest, input_file_name, lit

from chartwright.llm import queries
from chartwright.llm.near_duplicates import find_near_duplicates
from chartwright.llm.warc_reader import read_archives
from chartwright.llm.warc_writer import write_archives
from chartwright.sources.scratch import materialize
from tests.helpers import measure_work, make_timestamp, collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_prose

N_ROWS, N_COPIES = 30_000, 29_000


@pytest.fixture
def crowded(spark):
    """Return rows that mostly share one text, in a session with kilobyte-scale AQE thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    text = greatest("id", lit(N_COPIES - 1)).cast("string")
    return session.range(0, N_ROWS, 1, 8).withColumn("text", text)


def test_archive_writer_splits_duplicate_pages_across_tasks(crowded, tmp_path):
    pages = crowded.selectExpr("id AS page_id", "'u' AS url", "text AS html")
    record_counts = [
        row.n_records
        for row in write_archives(pages, f"{tmp_path}/a", make_timestamp(0)).collect()
    ]
    assert sum(record_counts) == N_ROWS and max(record_counts) < N_COPIES / 3


def test_near_duplicate_search_splits_duplicate_texts_across_tasks(crowded):
    result_df = find_near_duplicates(crowded, id_col="id")
    rows_per_task = (
        result_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert result_df.filter("component_id = 0").count() == N_COPIES
    assert max(row["count"] for row in rows_per_task.collect()) < N_COPIES / 3


def packed(docs, folder):
    return queries.packing_report(docs, with_ids=True)


def archived(docs, folder):
    pages = docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    return read_archives(
        write_archives(pages, folder, make_timestamp(0)), split_bytes=20_000
    )


@pytest.mark.parametrize("operator", [packed, archived])
def test_results_are_unchanged_after_executor_loses_shuffle_output(
    spark, tmp_path, operator
):
    docs = materialize(
        make_documents_df(spark, [generate_prose(20 * n, n) for n in range(60)])
    )
    result_df = operator(docs, f"{tmp_path}/a")
    expected = collect_sorted_rows(result_df)
    with measure_work(spark) as rerun_metrics:
        result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    with measure_work(spark) as recovery_metrics:
        assert collect_sorted_rows(result_df) == expected
    assert rerun_metrics.bytes_read == 0 < recovery_metrics.bytes_read
