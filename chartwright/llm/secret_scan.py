"""Detect credentials in text using three fixed regexes and formats learned from examples.

The regexes only match secrets with a recognizable context or structure. Their matches serve as
labelled examples: an automaton is inferred for each label, and every token in the corpus that is
far more likely under a format than as an ordinary word is also reported, with the kind ``format``.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import fmean, pstdev
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    make_valid_utf8,
    min_by,
    pmod,
    row_number,
    xxhash64,
)

from chartwright.llm.automata import Automaton, infer_automaton
from chartwright.llm.batches import (
    map_batches,
    map_texts,
    text_or_empty,
    slice_text_batches,
)

SECRET_KINDS = ("assign", "access", "hex", "format")
# Label for negative (non-credential) examples.
ORDINARY_LABEL = "ordinary"

_TOKEN_CHAR = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT = (
    rf"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?({_TOKEN_CHAR}+)"""
)
# Maps each kind to a regex whose only group captures the secret, and that group's minimum length.
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, re.ASCII), 8),
    "access": (re.compile("(AKIA[A-Z0-9]{12,})"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
_ANY_PATTERN = "|".join(pattern.pattern for pattern, _ in _PATTERNS.values())

# Shorter tokens carry too little signal about their format; longer ones are excluded from training.
_MIN_FORMAT_LENGTH, _MAX_EXAMPLE_LENGTH = 16, 512
# A maximal run of token characters, excluding trailing periods.
_TOKEN = re.compile(rf"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{_MIN_FORMAT_LENGTH},}}(?<!\.)")
_TOKEN_PART = re.compile(f"[A-Za-z0-9_-]{{{_MIN_FORMAT_LENGTH},}}")
# Translation table that maps token character bytes to 1 and all other bytes to 0.
_TOKEN_BYTE_MASK = bytes(bool(re.match(_TOKEN_CHAR, chr(code))) for code in range(256))
_CHARACTER_CLASSES = {"9": "[0-9]", "A": "[A-Z]", "a": "[a-z]"}
# Plain numbers or words, optionally joined by separators.
_PLAIN_TOKEN = re.compile(
    r"[0-9+/_.=-]+|[A-Z+/_.=-]+|[A-Z]?[a-z]*(?:[+/_.=-][A-Z]?[a-z]*)*"
)


class Span(NamedTuple):
    """A secret's offsets in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class CredentialFormat:
    label: str
    automaton: Automaton
    lengths: range
    max_bits_per_char: float


@dataclass(frozen=True)
class SecretModel:
    """Learned credential formats and a baseline automaton of ordinary words."""

    formats: tuple[CredentialFormat, ...] = ()
    ordinary: Automaton | None = None
    min_evidence_bits: float = 10.0

    def is_credential(self, token: str) -> bool:
        """Return whether the token fits a format and is far more likely under it than as a word."""
        candidate_formats = [fmt for fmt in self.formats if len(token) in fmt.lengths]
        if not candidate_formats or _PLAIN_TOKEN.fullmatch(token):
            return False
        baseline_bits = self.ordinary.bits(token) if self.ordinary else float("inf")
        return any(
            fmt.automaton.bits(token)
            <= min(
                fmt.max_bits_per_char * len(token),
                baseline_bits - self.min_evidence_bits,
            )
            for fmt in candidate_formats
        )

    def scan(self, texts: pa.StringArray, with_names: bool = False) -> list[list[Span]]:
        """Return each text's spans, sorted by start offset and then in ``SECRET_KINDS`` order."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row_idx, text in _iter_matching_texts(texts, _ANY_PATTERN):
            spans_by_row[row_idx] += _pattern_spans(text, with_names)
        if self.formats:
            # A large corpus yields formats as short as long words, so most long texts will match.
            min_length = min(fmt.lengths.start for fmt in self.formats)
            for row_idx, text in _iter_matching_texts(
                texts, f"{_TOKEN_CHAR}{{{min_length}}}"
            ):
                spans_by_row[row_idx] += self._format_spans(text, spans_by_row[row_idx])
        for spans in spans_by_row:
            spans.sort(key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
        return spans_by_row

    def _format_spans(self, text: str, known_spans: list[Span]) -> list[Span]:
        covered = np.zeros(len(text), bool)
        for span in known_spans:
            covered[span.start : span.end] = True
        bounds = []
        for token in _iter_long_tokens(text):
            if self.is_credential(token[0]):
                bounds.append(token.span())
            else:
                # The credential may be one segment of a path or of a "name=value" pair.
                parts = _TOKEN_PART.finditer(text, *token.span())
                bounds += (part.span() for part in parts if self.is_credential(part[0]))
        return [
            Span("format", start, end)
            for start, end in bounds
            if not covered[start:end].all()
        ]


def label_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Extract training rows (``label``, ``example``) from the corpus.

    Each regex-matched secret is labelled with its length and character classes.
    The first long word of each text is labelled ``ORDINARY_LABEL``.
    """

    def label_batches(batches):
        for batch in slice_text_batches(batches, "text"):
            secrets = {
                text[span.start : span.end].rstrip(".")
                for _, text in _iter_matching_texts(batch["text"], _ANY_PATTERN)
                for span in _pattern_spans(text)
            }
            secrets = [
                x
                for x in secrets
                if _TOKEN.fullmatch(x) and not _PLAIN_TOKEN.fullmatch(x)
            ]
            yield [_format_label(secret) for secret in secrets], secrets
            first_words = pc.extract_regex(batch["text"], " (?P<word>[A-Za-z]{8,}) ")
            words = first_words.drop_null().field("word").unique()
            yield [ORDINARY_LABEL] * len(words), words

    texts = docs.select(text_or_empty(text_col).alias("text"))
    return map_batches(texts, label_batches, "label string, example string")


def learn_formats(
    examples: DataFrame,
    min_examples: int = 5,
    max_per_label: int = 400,
    max_examples: int = 10_000,
) -> SecretModel:
    """Infer one automaton per ``label`` that has at least ``min_examples`` distinct examples.

    The model is fitted on a hash-based sample of at most ``max_per_label`` examples per label and
    ``max_examples`` in total, drawn round-robin across labels. Nulls are ignored. Without
    examples the model has no formats, and a scan returns only the fixed regex matches.
    """
    is_valid = col("label").isNotNull() & length("example").between(
        1, _MAX_EXAMPLE_LENGTH
    )
    # Hash buckets are aggregated map-side, so a frequent label does not skew the shuffle.
    bucket = pmod(xxhash64("example"), max_per_label).alias("slot")
    sample = (
        examples.filter(is_valid)
        .groupBy("label", bucket)
        .agg(min_by("example", xxhash64("example")).alias("example"))
        .withColumn(
            "turn", row_number().over(Window.partitionBy("label").orderBy("slot"))
        )
        .orderBy("turn", "label")
        .limit(max_examples)
    )
    examples_by_label = defaultdict(list)
    for row in sample.collect():
        examples_by_label[row["label"]].append(row["example"])
    ordinary_words = examples_by_label.pop(ORDINARY_LABEL, None)
    formats = (
        _learn_format(label, credentials)
        for label, credentials in examples_by_label.items()
        if len(credentials) >= min_examples
    )
    return SecretModel(
        tuple(formats), infer_automaton(ordinary_words) if ordinary_words else None
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_names: bool = False,
) -> DataFrame:
    """Return the id and secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are code points into the full text, regardless of length. Only spans of different kinds
    can overlap, and ties on start follow ``SECRET_KINDS`` order. Null and empty texts have no
    spans. Duplicate rows and null ids are scanned as usual, other columns are ignored, and empty
    input returns no rows. No shuffle is needed.

    An assignment's span covers its value, or starts at the key name if ``with_names`` is set.
    """
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(
        docs, id_col, text_col, lambda texts: [model.scan(texts, with_names)], schema
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span that ``find_secrets`` detects, preserving all rows and columns.

    Overlapping spans share one placeholder. Null texts stay null.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = model.scan(texts)
        redacted_texts = [
            _replace(texts[row_idx].as_py(), spans, placeholder)
            for row_idx, spans in enumerate(spans_by_row)
            if spans
        ]
        mask = pa.array(map(bool, spans_by_row), pa.bool_())
        return pc.replace_with_mask(texts, mask, pa.array(redacted_texts, texts.type))

    return docs.withColumn(
        text_col, redact(make_valid_utf8(col(text_col).cast("string")))
    )


def _iter_matching_texts(
    texts: pa.StringArray, pattern: str
) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for matching texts, filtered by Arrow's linear-time regex engine."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield row_idx, texts[row_idx].as_py()


def _pattern_spans(text: str, with_names: bool = False) -> Iterator[Span]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(0 if with_names else 1))


def _iter_long_tokens(text: str) -> Iterator[re.Match]:
    """Yield ``_TOKEN`` matches. A substring search locates them much faster than the regex."""
    mask = text.encode("ascii", "replace").translate(_TOKEN_BYTE_MASK) + b"\0"
    min_run, end = b"\1" * _MIN_FORMAT_LENGTH, 0
    while (start := mask.find(min_run, end)) >= 0:
        end = mask.index(0, start)
        if token := _TOKEN.match(text, start):
            yield token


def _format_label(secret: str) -> str:
    classes = (
        name
        for name, pattern in _CHARACTER_CLASSES.items()
        if re.search(pattern, secret)
    )
    return f"{len(secret)} of {''.join(classes)}"


def _learn_format(label: str, credentials: list[str]) -> CredentialFormat:
    """Infer the automaton and calibrate its cost threshold with two-fold cross-validation."""
    folds = credentials[::2], credentials[1::2] or credentials
    costs = []
    for train, held_out in (folds, folds[::-1]):
        automaton = infer_automaton(train)
        costs += (automaton.bits(example) / len(example) for example in held_out)
    lengths = [len(example) for example in credentials]
    length_range = range(min(lengths), max(lengths) + 1)
    max_bits_per_char = fmean(costs) + 4 * pstdev(costs)
    return CredentialFormat(
        label, infer_automaton(credentials), length_range, max_bits_per_char
    )


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], placeholder
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
