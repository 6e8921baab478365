"""Tests that the separator scan finds the same documents regardless of block boundaries."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from chartwright.llm.ranged_files import list_files
from chartwright.llm.token_counts import count_tokens
from tests.helpers import collect_sorted_rows

SEPARATOR_TOKEN_ID = 0x0102


def reference_scan(tokens):
    documents, start = [], 0
    for i, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            documents.append((len(documents), start, i - start, True))
            start = i + 1
    return documents + [(len(documents), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">i4", 1 << 22)]
)
def test_merges_documents_across_block_boundaries(
    spark, tmp_path, as_if_large, dtype, block_tokens
):
    tokens_by_file = {
        "mixed": np.random.default_rng(0)
        .choice([5, 6, 7, SEPARATOR_TOKEN_ID], 500)
        .tolist(),
        "one long": [9] * 300 + [SEPARATOR_TOKEN_ID],
        "only separators": [SEPARATOR_TOKEN_ID] * 20,
        # A read misaligned by one byte would decode these IDs as separators.
        "no separator é%41": [0x0200, 0x0001] * 14,
        "empty": [],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes() + b"\x02")
    counts_df = count_tokens(
        list_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID, dtype, block_tokens
    )
    result_df = counts_df.withColumn("path", substring_index("path", "/", -1))
    expected = [
        (name, *row)
        for name, tokens in tokens_by_file.items()
        for row in reference_scan(tokens)
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_ignores_duplicate_null_and_empty_file_entries(spark, tmp_path):
    path = str(tmp_path / "tokens.bin")
    np.array([1, SEPARATOR_TOKEN_ID], "<u2").tofile(path)
    rows = [
        (path, 4, 9),
        (path, 4, 9),
        (path, None, 9),
        (None, 4, 9),
        ("unopened", 0, 9),
    ]
    files = spark.createDataFrame(rows, "path string, length long, range_start int")
    assert collect_sorted_rows(count_tokens(files, SEPARATOR_TOKEN_ID)) == [
        (path, 0, 0, 1, True)
    ]
    assert collect_sorted_rows(count_tokens(files.limit(0), SEPARATOR_TOKEN_ID)) == []
