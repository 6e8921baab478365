"""Pack tokenized documents into training sequences with little padding.

Documents are tokenized map-side and split into pieces at multiples of the capacity. A single
shuffle hash-partitions the pieces into groups of a few million tokens, regardless of their source
or how often a text is duplicated. Each group is then packed independently using Karmarkar-Karp
differencing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)
from tokenizers import Tokenizer

from chartwright.llm.batches import (
    map_batches,
    map_groups,
    broadcast_with_code,
    text_or_empty,
    slice_text_batches,
)
from chartwright.llm.differencing import Segment, fill_windows
from chartwright.llm.word_cache import WordCache

_PIECES_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
_ID_TYPE = np.dtype("<u4")
# Per-row overhead added to the text size, which limits the piece count in a group of short texts.
_ROW_BYTES = 256
_PROBE_TEXT = "Two  words,\n\n\tit's 12 345 e.g. at example.com \u00a0e \u0301x."


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_gap: int = 64,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Each document is tokenized and terminated with ``end_id``; every token belongs to exactly one
    piece. ``ids`` holds little-endian 32-bit token ids, padded with ``pad_id`` to ``capacity``
    unless the token count is a power of two. Each piece records its integer ``doc_id``, its
    ``start`` in the document, its ``length``, the document's ``doc_tokens`` and its ``offset`` in
    the sequence. Sequence ids are unique but not consecutive. A group holds about ``group_bytes``
    of text, and the result does not depend on how the input is partitioned.

    A document that fits in one sequence is split only to fill gaps of at least ``min_gap`` tokens,
    and only if that reduces the sequence count. Null and empty texts produce just ``end_id``.
    Duplicate rows and rows with a null id are each packed as a separate document. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    row_size = coalesce(octet_length(text_col), lit(0)) + _ROW_BYTES
    n_groups = ceil((docs.agg(F.sum(row_size)).first()[0] or 1) / group_bytes)

    encoder = _WordEncoder(tokenizer_path)
    packer = _Packer(
        cache=broadcast_with_code(docs.sparkSession, WordCache(encoder)),
        shuffle_type=np.min_scalar_type(max(encoder.highest_id, end_id)),
        end_id=end_id,
        pad_id=pad_id,
        capacity=capacity,
        min_gap=min_gap,
        max_run_bytes=4 * group_bytes,
    )
    pieces = map_batches(texts, packer.cut_documents, _PIECES_SCHEMA)
    grouped = pieces.withColumn("group", pmod(xxhash64(*pieces.columns), n_groups))
    return map_groups(
        grouped, "group", pieces.columns, packer.pack_group, _SEQUENCES_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    byte_offset, n_bytes = (
        col(name).cast("int") * _ID_TYPE.itemsize for name in ("offset", "length")
    )
    return pieces.withColumn("ids", substring("ids", byte_offset + 1, n_bytes))


class _WordEncoder:
    """Encodes words using a tokenizer loaded from a ``tokenizers`` file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if WordCache(self).encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            expected_ids
        ]:
            raise ValueError(f"{path} does not tokenize a text word by word.")

    def __call__(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))


@dataclass(frozen=True)
class _Packer:
    """Executor-side splitting and packing. Token ids are shuffled in the smallest dtype that fits."""

    cache: Broadcast
    shuffle_type: np.dtype
    end_id: int
    pad_id: int
    capacity: int
    min_gap: int
    max_run_bytes: int

    def cut_documents(self, batches: Iterator[pa.RecordBatch]):
        for batch in slice_text_batches(batches, "text"):
            encoded = self.cache.value.encode(batch["text"].cast(pa.string()))
            end_offsets = encoded.offsets.to_numpy()[1:]
            ids = np.insert(
                encoded.values.to_numpy().astype(self.shuffle_type),
                end_offsets,
                self.end_id,
            )
            documents = np.split(ids, end_offsets[:-1] + np.arange(1, len(end_offsets)))
            pieces = [
                (
                    doc_id,
                    start,
                    len(tokens),
                    tokens[start : start + self.capacity].tobytes(),
                )
                for doc_id, tokens in zip(
                    batch["doc_id"].to_pylist(), documents, strict=True
                )
                for start in range(0, len(tokens), self.capacity)
            ]
            yield list(zip(*pieces, strict=True))

    def pack_group(self, group_id: int, batches: Iterator[pa.RecordBatch]):
        next_id = group_id << 32
        for pieces in self._bounded_runs(batches):
            tokens = [
                np.frombuffer(piece["ids"], self.shuffle_type) for piece in pieces
            ]
            sequences = [
                (next_id + i, *self._assemble(window, pieces, tokens))
                for i, window in enumerate(self._windows([len(ids) for ids in tokens]))
            ]
            next_id += len(sequences)
            yield list(zip(*sequences, strict=True))

    def _bounded_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        """Yield the whole group, or size-bounded runs if it is skewed by a heavily duplicated row."""
        run, n_bytes = [], 0
        for piece in chain.from_iterable(batch.to_pylist() for batch in batches):
            if n_bytes > self.max_run_bytes:
                yield run
                run, n_bytes = [], 0
            run.append(piece)
            n_bytes += len(piece["ids"]) + _ROW_BYTES
        yield run

    def _windows(self, lengths: list[int]) -> Iterator[list[Segment]]:
        """Yield each full-length piece as its own window, then bin-pack the shorter pieces."""
        short_indices = [
            i for i, length in enumerate(lengths) if length < self.capacity
        ]
        for i, length in enumerate(lengths):
            if length == self.capacity:
                yield [Segment(i, 0, length)]
        for window in fill_windows(
            [lengths[i] for i in short_indices], self.capacity, self.min_gap
        ):
            yield [
                segment._replace(item=short_indices[segment.item]) for segment in window
            ]

    def _assemble(
        self, window: list[Segment], pieces: list[dict], tokens: list[np.ndarray]
    ) -> tuple:
        *offsets, n_tokens = accumulate(
            (segment.length for segment in window), initial=0
        )
        padded_length = n_tokens if n_tokens.bit_count() == 1 else self.capacity
        ids = np.full(padded_length, self.pad_id, _ID_TYPE)
        piece_metadata = []
        for (piece_idx, piece_offset, length), offset in zip(
            window, offsets, strict=True
        ):
            ids[offset : offset + length] = tokens[piece_idx][
                piece_offset : piece_offset + length
            ]
            piece = pieces[piece_idx]
            start = piece["start"] + piece_offset
            piece_metadata.append(
                (piece["doc_id"], start, length, piece["doc_tokens"], offset)
            )
        return n_tokens, ids.tobytes(), piece_metadata
