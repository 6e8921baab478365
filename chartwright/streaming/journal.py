"""Write a stream to the store without the callback port that ``foreachBatch`` opens.

The stream writes to a journal through Spark's Parquet sink. Committed micro-batches are merged
into the store, which records the last merged batch ID. Each merge reads only its own batches'
files and must be idempotent, so the job can stop at any point without data loss.
"""

import json
import re
from collections.abc import Callable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import StructType

from chartwright.sources.files import HadoopPath
from chartwright.sources.scratch import scratch_scope
from chartwright.sources.store import ChartStore
from chartwright.streaming.output import StreamOutput
from chartwright.streaming.state import get_batch_id

# Receives the rows of one or more micro-batches and the stream ID, which is stable across restarts.
MergeFunction = Callable[[DataFrame, str], object]

# How long a batch's files stay in the sink's manifests. This bounds the manifest size.
_RETENTION = "1d"


def follow(
    stream_df: DataFrame,
    output: StreamOutput,
    store: ChartStore,
    merge_fn: MergeFunction,
) -> None:
    """Run the streaming query and pass newly committed micro-batches to ``merge_fn``."""
    if "batch" not in stream_df.columns:
        batch_id_udf = arrow_udf(
            lambda values: pa.repeat(get_batch_id(), len(values)), "bigint"
        )
        stream_df = stream_df.withColumn("batch", batch_id_udf(lit(0)))
    query = (
        output.writer(stream_df)
        .partitionBy("batch")
        .option("retention", _RETENTION)
        .start()
    )
    try:
        while True:
            terminated = query.awaitTermination(output.interval_seconds)
            _merge_new_batches(
                output.rows_path, stream_df.schema, str(query.id), store, merge_fn
            )
            if terminated:
                return
    finally:
        query.stop()


def _merge_new_batches(
    journal_path: str,
    schema: StructType,
    stream_id: str,
    store: ChartStore,
    merge_fn: MergeFunction,
) -> None:
    spark = store.spark
    progress_key = f"batches of {stream_id}"
    first_version, last_merged_id = store.log.notes.get(
        progress_key, (store.version, -1)
    )
    latest_id, files = _list_unmerged_files(spark, journal_path, last_merged_id)
    if latest_id == last_merged_id:
        return
    if files:
        with scratch_scope(spark):
            merge_fn(
                spark.read.schema(schema)
                .option("basePath", journal_path)
                .parquet(*files),
                stream_id,
            )
    store.log.commit(notes={progress_key: (first_version, latest_id)})
    store.merge_small_commits(since=first_version)


def _list_unmerged_files(
    spark: SparkSession, journal_path: str, last_merged_id: int
) -> tuple[int, list[str]]:
    """Return the latest committed batch ID and the files of batches after ``last_merged_id``.

    Both come from the sink's manifests. Spark retains about 100 of these, and every tenth is a
    compacted manifest that also lists the files of earlier batches.
    """
    metadata_dir = f"{journal_path}/_spark_metadata"
    manifest_ids = {last_merged_id}
    batch_by_file = {}
    for name in HadoopPath(spark, metadata_dir).names():
        if (match := re.fullmatch(r"(\d+)(\.compact)?", name)) and int(
            match[1]
        ) > last_merged_id:
            manifest_ids.add(int(match[1]))
            for line in (
                HadoopPath(spark, f"{metadata_dir}/{name}").read_text().splitlines()[1:]
            ):
                path = unquote(json.loads(line)["path"])
                if (
                    batch_id := int(re.search(r"/batch=(\d+)/[^/]+$", path)[1])
                ) > last_merged_id:
                    batch_by_file[path] = batch_id
    for batch_id in (
        set(range(last_merged_id, max(manifest_ids)))
        - manifest_ids
        - set(batch_by_file.values())
    ):
        if HadoopPath(spark, f"{journal_path}/batch={batch_id}").exists():
            raise RuntimeError(
                f"Batch {batch_id} left the journal's manifests before it was merged."
            )
    return max(manifest_ids), sorted(batch_by_file)
