"""Tests that packed sequences contain every token exactly once with little unused capacity."""

import zlib
from collections import defaultdict
from itertools import accumulate
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartwright.llm import differencing, queries
from chartwright.llm.differencing import balance, fill_windows
from chartwright.llm.packing import pack_documents, explode_sequence_pieces
from chartwright.llm.word_cache import resolve_tokenizer_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def encode_texts(tokenizer_path, texts):
    encode = Tokenizer.from_file(tokenizer_path).encode
    return [encode(text or "", add_special_tokens=False).ids + [2] for text in texts]


def test_differencing_matches_textbook_examples():
    assert [load for load, _ in balance([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [(load, sorted(items)) for load, items in balance([8, 7, 6, 5, 4], 3)][
        0
    ] == (8, [0])
    assert [load for load, _ in balance([5, 5, 5, 4, 4, 3, 3, 1], 3)] == [9, 10, 11]


def test_window_count_increases_until_all_items_fit():
    assert len(fill_windows([8, 7, 6, 5, 4], capacity=16, min_gap=16)) == 2
    assert len(fill_windows([8, 7, 6, 5, 4], capacity=15, min_gap=15)) == 3


def test_splits_items_too_large_to_share_a_window():
    assert len(fill_windows([2049] * 100, capacity=4096, min_gap=64)) == 51


@pytest.mark.parametrize(
    ("lengths", "most_tries"),
    [([2049] * 1500, 1), ([1366] * 3000, 1), ([2400] * 600 + [1697] * 600, 25)],
)
def test_repeated_worst_case_lengths_pack_in_few_attempts(
    monkeypatch, lengths, most_tries
):
    attempts = []
    monkeypatch.setattr(
        differencing, "balance", lambda *args: attempts.append(1) or balance(*args)
    )
    windows = fill_windows(lengths, capacity=4096, min_gap=64)
    assert len(attempts) <= most_tries and sum(lengths) > 0.98 * 4096 * len(windows)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), max_size=120), st.integers(1, 30))
def test_windows_contain_every_token_once_with_bounded_waste(lengths, min_gap):
    windows = fill_windows(lengths, 100, min_gap)
    packed_tokens = [
        (c.item, c.skip + n)
        for window in windows
        for c in window
        for n in range(c.length)
    ]
    assert sorted(packed_tokens) == [
        (item, n) for item, size in enumerate(lengths) for n in range(size)
    ]
    assert all(0 < sum(chunk.length for chunk in window) <= 100 for window in windows)
    assert len(windows) <= ceil(sum(lengths) / (101 - min_gap))


def test_documents_can_be_reconstructed_from_sequences(spark, path, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n * 7 % 300, n) for n in range(150)),
        *[generate_prose(60)] * 80,
    ]
    docs = make_documents_df(spark, texts, clashing="group ids start")
    options = {"end_id": 2, "capacity": 500, "pad_id": 7, "group_bytes": 100_000}
    sequences = pack_documents(docs, path, **options)
    reconstructed = defaultdict(list)
    for doc_id, start, ids in collect_sorted_rows(
        explode_sequence_pieces(sequences), "doc_id", "start", "ids"
    ):
        assert start == len(reconstructed[doc_id])
        reconstructed[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(reconstructed.values()) == encode_texts(path, texts)

    rows = collect_sorted_rows(sequences)
    assert len({row[0] for row in rows}) == len(rows)
    assert sum(row[1] for row in rows) > 0.97 * 500 * len(rows)
    for _, n_tokens, ids, pieces in rows:
        boundaries = accumulate((piece.length for piece in pieces), initial=0)
        assert [*(piece.offset for piece in pieces), n_tokens] == list(boundaries)
        assert set(np.frombuffer(ids, "<u4")[n_tokens:]) <= {7}
    assert (
        collect_sorted_rows(pack_documents(docs.repartition(2), path, **options))
        == rows
    )


@pytest.mark.parametrize(("n_docs", "n_ids"), [(0, []), (3, [10]), (4, [4])])
def test_pads_sequence_unless_length_is_power_of_two(spark, path, n_docs, n_ids):
    sequences = pack_documents(
        make_documents_df(spark, [None] * n_docs), path, end_id=2, capacity=10
    )
    assert [len(ids) // 4 for (ids,) in collect_sorted_rows(sequences, "ids")] == n_ids


def test_packs_every_occurrence_of_duplicate_rows(spark, path):
    docs = make_documents_df(spark, [(1, "a")] * 100 + [(None, "a")] * 3)
    sequences = pack_documents(docs, path, end_id=2, capacity=8, group_bytes=1000)
    pieces = collect_sorted_rows(
        explode_sequence_pieces(sequences), "doc_id", "length", "sequence_id", "offset"
    )
    assert [piece[:2] for piece in pieces] == [(None, 2)] * 3 + [(1, 2)] * 100
    assert len({piece[2:] for piece in pieces}) == 103


def test_report_checksums_cover_every_sample_token(spark, sample_dir, path):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = dict(zip(texts, encode_texts(path, texts.values())))
    pieces = collect_sorted_rows(queries.packed_pieces(spark, sample_dir))
    tokens_seen = dict.fromkeys(texts, 0)
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        ids = np.array(expected[doc_id], "<u4")
        assert (start, doc_tokens) == (
            tokens_seen[doc_id],
            len(ids),
        ) and offset + length <= 4096
        assert checksum == zlib.crc32(ids[start : start + length].tobytes())
        tokens_seen[doc_id] += length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert sum(tokens_seen.values()) > 0.98 * 4096 * len({piece[5] for piece in pieces})
