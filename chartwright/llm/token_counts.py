"""Compute per-document token counts from flat token files that have no index.

Each file is a raw array of token ids in which a separator id ends each document. Blocks of all
files are scanned for separators in parallel. A prefix scan over one summary row per block then
computes the number of preceding documents and the start offset of the block's first document,
which may be any number of blocks earlier. Tokens are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    lit,
    posexplode,
    size,
)

from chartwright.llm.batches import map_batches
from chartwright.llm.ranged_files import split_byte_ranges, open_file
from chartwright.sources.scratch import materialize

_BLOCKS_SCHEMA = "path string, block_start long, file_tokens long, ends array<long>"


def count_tokens(
    files: DataFrame, separator_id: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Count tokens per document in ``files``, a table of ``path`` and ``length`` (``list_files``).

    ``dtype`` is the NumPy type of a token id. The result has ``path``, ``doc_index`` (zero-based
    per file), ``start`` (token offset in the file), ``n_tokens`` (excluding the separator) and
    ``terminated``, which is false for tokens that follow a file's last separator.

    Adjacent separators produce a document of 0 tokens. Document length is unbounded. Trailing
    bytes after a file's last complete id are ignored. Empty files, null paths and empty input
    produce no rows, duplicate paths are read once, and other columns are ignored.
    """
    byte_ranges = split_byte_ranges(files, block_tokens * np.dtype(dtype).itemsize)
    scan_blocks = partial(
        _find_document_ends, separator_id=separator_id, dtype=np.dtype(dtype)
    )
    blocks = materialize(map_batches(byte_ranges, scan_blocks, _BLOCKS_SCHEMA))

    previous_ends = concat(array("previous_end"), F.slice("ends", 1, size("ends") - 1))
    spans = arrays_zip(previous_ends.alias("previous_end"), col("ends").alias("end"))
    start = col("span.previous_end") + 1
    end = col("span.end")
    return (
        blocks.join(_prefix_scan(blocks), ["path", "block_start"])
        .select(
            "path", "file_tokens", "docs_before", posexplode(spans).alias("nth", "span")
        )
        .select(
            "path",
            (col("docs_before") + col("nth")).alias("doc_index"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < col("file_tokens")).alias("terminated"),
        )
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], separator_id: int, dtype: np.dtype
):
    """Yield one row of document end offsets, in tokens, for each block that contains any."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        start, stop, file_tokens = (
            block[name] // dtype.itemsize
            for name in ("range_start", "range_end", "length")
        )
        with open_file(block["path"]) as file:
            data = file.read_at((stop - start) * dtype.itemsize, block["range_start"])
        tokens = np.frombuffer(data, dtype, count=stop - start)
        ends = start + np.flatnonzero(tokens == separator_id)
        if start < stop == file_tokens and tokens[-1] != separator_id:
            ends = np.append(ends, file_tokens)
        if len(ends):
            yield [block["path"]], [start], [file_tokens], [ends]


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Compute the document count and last document end offset before each block in its file.

    Window partitions stay small: a terabyte file has only about 100,000 block rows.
    """
    file_window = Window.partitionBy("path").orderBy("block_start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "path",
        "block_start",
        coalesce(F.sum(size("ends")).over(preceding), lit(0)).alias("docs_before"),
        coalesce(F.max(element_at("ends", -1)).over(preceding), lit(-1)).alias(
            "previous_end"
        ),
    )
