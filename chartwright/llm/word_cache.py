"""Cache token ids per word, so tokenization cost scales with the number of distinct words.

A *word* ends before whitespace, or before a full stop or comma that follows a letter. Tokenizers
that never merge across these boundaries produce the same ids word by word as for the whole text.
"""

import os
from collections import deque
from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The second-to-last byte of every non-ASCII whitespace character in UTF-8.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_LETTER_BYTES = tuple(ascii_letters.encode())
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_WORDS_PER_CALL = 8192


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Word-level token cache that calls ``encode_words`` only for cache misses.

    Pass it to tasks as a broadcast variable, so each Python worker reuses one instance and its
    entries across tasks. The oldest entries are evicted when the cache exceeds ``max_bytes``.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 48 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known: deque[pa.RecordBatch] = deque()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(text_offsets), token_ids.values
        )

    def _ids_of(self, distinct_words: pa.StringArray) -> pa.ListArray:
        while sum(batch.nbytes for batch in self._known) > self._max_bytes:
            self._known.popleft()
        # Build the hash table on the few requested words and probe it with the much larger cache.
        cached = pa.Table.from_batches(self._known, _CACHE_SCHEMA)
        hits = cached.filter(pc.is_in(cached["word"], distinct_words))
        # Sort so that words with a common prefix are encoded in the same call.
        misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, hits["word"]))
        ).sort()
        chunks = [
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        encoded = [
            pa.record_batch([x, self._encode_words(x.to_pylist())], _CACHE_SCHEMA)
            for x in chunks
        ]
        self._known += encoded
        lookup = pa.Table.from_batches([*hits.to_batches(), *encoded], _CACHE_SCHEMA)
        return (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_words, lookup["word"]))
        )


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words; return a zero-copy word array and each text's offset into it."""
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data_buffer = data_buffer[bounds[0] : bounds[-1]]
    data = np.frombuffer(data_buffer, np.uint8)
    bounds = bounds - bounds[0]

    is_whitespace = (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    splits = np.flatnonzero(is_whitespace & (data[:-1] > ord(" "))) + 1
    # Skipping a split is always safe, so don't split after a character that may be whitespace.
    is_ambiguous = (data[splits - 1] >= 0x80) & np.isin(
        data[splits - 2], _WIDE_SPACE_BYTES
    )
    punctuation_offsets = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[punctuation_offsets] = np.isin(
        data[punctuation_offsets - 1], _LETTER_BYTES
    )
    is_word_start[splits[~is_ambiguous]] = is_word_start[bounds] = True
    offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data_buffer
    )
    return words, np.searchsorted(offsets, bounds)
