"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Result columns, each an Arrow array, a NumPy array or a list.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_SLICE_BYTES = 8 << 20


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with "" and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with cloudpickle, so executors do not need its code installed."""
    pickled = cloudpickle.dumps(value)

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (pickled,)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the columns it yields to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs_df: DataFrame,
    id_col: str,
    text_col: str,
    func: Callable[[pa.StringArray], Columns],
    schema: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's id, its ``carry`` columns and the result of ``func`` on its text.

    ``func`` receives a few megabytes of complete, non-null texts per call.
    """
    input_df = docs_df.select(id_col, *carry, text_or_empty(text_col).alias(text_col))

    def process_partition(batches):
        for chunk in slice_text_batches(batches, text_col):
            *passthrough_columns, texts = chunk.columns
            yield [*passthrough_columns, *func(texts.cast(pa.string()))]

    fields = [*input_df.schema.fields[:-1], *StructType.fromDDL(schema)]
    return map_batches(input_df, process_partition, StructType(fields))


def map_groups(
    df: DataFrame,
    key_col: str,
    sort_cols: Sequence[str | Column],
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the integer ``key_col`` and stream each group to ``func``, sorted by ``sort_cols``.

    Unlike ``applyInArrow``, row order is deterministic, so a retried task gives the same result.
    """

    def process_partition(batches):
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_batch_by_label(batch, batch[key_col].to_numpy())
        )
        for group_key, group in groupby(
            chunks, key=lambda chunk: chunk[key_col][0].as_py()
        ):
            yield from func(group_key, group)

    return map_batches(
        df.repartition(key_col).sortWithinPartitions(key_col, *sort_cols),
        process_partition,
        schema,
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with a few megabytes of ``column`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from _split_batch_by_label(batch, np.cumsum(sizes) // _SLICE_BYTES)


def _split_batch_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    boundaries = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(labels)]):
        if end > start:
            yield batch.slice(start, end - start)
