"""Byte-level BPE encoding and decoding.

Token ids match those of the ``tokenizers`` library with no added special tokens, truncation or
padding. That library is used only to pre-tokenize uncached words; ``bpe_trie`` applies the merges.
The vocabulary is read on the submitting machine and broadcast, and no shuffle is required.
"""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from chartwright.llm.batches import map_texts, broadcast_with_code
from chartwright.llm.bpe_trie import TrieEncoder
from chartwright.llm.word_cache import WordCache


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, returning its id and an ``ids`` array of token ids.

    ``with_decoded`` adds a ``decoded`` column, equivalent to calling ``decode_ids`` on the ids but
    computed in the same Python worker.

    Null and empty texts produce no tokens. A special token appearing literally in a text is encoded
    as that token. Runtime is linear in text length, even without spaces. Duplicate rows and null
    ids are encoded normally, other columns are ignored, and empty input returns no rows.
    """
    tokenizer = _read_tokenizer(tokenizer_path)
    tokenizer_bc = broadcast_with_code(
        docs_df.sparkSession,
        (WordCache(_WordEncoder(tokenizer)), _token_bytes(tokenizer)),
    )

    def encode_batch(texts: pa.StringArray) -> list[pa.Array]:
        cache, token_bytes = tokenizer_bc.value
        ids = cache.encode(texts)
        return [ids, _ids_to_bytes(ids, token_bytes)] if with_decoded else [ids]

    if not with_decoded:
        return map_texts(docs_df, id_col, text_col, encode_batch, "ids array<int>")
    encoded_df = map_texts(
        docs_df, id_col, text_col, encode_batch, "ids array<int>, decoded binary"
    )
    return encoded_df.withColumn("decoded", _decode_utf8(col("decoded")))


def decode_ids(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    token_bytes_bc = broadcast_with_code(
        spark, _token_bytes(_read_tokenizer(tokenizer_path))
    )
    ids_to_bytes_udf = arrow_udf(
        lambda id_lists: _ids_to_bytes(id_lists, token_bytes_bc.value), "binary"
    )
    return _decode_utf8(ids_to_bytes_udf(coalesce(ids.cast("array<int>"), array())))


def _ids_to_bytes(
    id_lists: pa.ListArray, token_bytes: pa.BinaryArray
) -> pa.BinaryArray:
    token_ids = id_lists.flatten()
    unknown_id = pa.scalar(len(token_bytes) - 1, token_ids.type)
    is_known = pc.and_(
        pc.greater_equal(token_ids, 0), pc.less(token_ids, unknown_id)
    ).fill_null(False)
    pieces = token_bytes.take(pc.if_else(is_known, token_ids, unknown_id))
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")


def _decode_utf8(data: Column) -> Column:
    return make_valid_utf8(data.cast("string"))


class _WordEncoder:
    """Splits words into special tokens and pre-tokens, then encodes the pre-tokens in one trie."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._trie = TrieEncoder(model["vocab"], merges)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._special = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, words: list[str]) -> pa.ListArray:
        pre_tokenized = [self._cut(word) for word in words]
        ids_by_part = self._trie.encode(
            part for parts in pre_tokenized for part in parts if isinstance(part, str)
        )
        ids_by_part |= {token_id: [token_id] for token_id in self._special.values()}
        encoded = [
            [token_id for part in parts for token_id in ids_by_part[part]]
            for parts in pre_tokenized
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def _cut(self, word: str) -> list[str | int]:
        parts = []
        for segment in self._special_pattern.split(word):
            if segment in self._special:
                parts.append(self._special[segment])
            else:
                parts += [part for part, _ in self._splitter.pre_tokenize_str(segment)]
        return parts


def _read_tokenizer(path: str) -> dict:
    """Load a ``tokenizers`` file, rejecting unsupported options that would change the encoding."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not tokenizer["normalizer"]
        and not any(model.get(option) for option in unsupported_options)
        and all(map(_is_plain_token, tokenizer["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return tokenizer


def _is_plain_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and not re.search(r"[\s.,]", token["content"])


def _token_bytes(tokenizer: dict) -> pa.BinaryArray:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    byte_decoder = {256 + offset: byte for offset, byte in enumerate(non_printable)}
    added_tokens = {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    bytes_by_id = added_tokens | {
        token_id: text.translate(byte_decoder).encode("latin-1")
        for text, token_id in tokenizer["model"]["vocab"].items()
        if token_id not in added_tokens
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)]
    )
