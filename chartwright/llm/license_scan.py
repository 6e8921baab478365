"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

A template *occurs* where a text span, at most 25% longer than the template, contains enough of its
word shingles. Words are lowercased runs of letters and digits.

Window sizes are powers of two with 50% overlap, so some window fully contains any such span. This
gives a lower bound on that window's Jaccard similarity to the template, which determines the number
of LSH bands. Candidate templates that collide with a window are then verified by exact containment.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from chartwright.llm.batches import map_texts, broadcast_with_code
from chartwright.llm.license_templates import TEMPLATES
from chartwright.llm.minhash import Shingler, bands_needed, odd_multipliers

_MATCHES_SCHEMA = "matches array<struct<license: string, start: long, end: long, containment: double>>"
_WORD = re.compile(r"[^\W_]+")
_MAX_SPAN_RATIO = 1.25
_SEGMENT_SHINGLES = 4096
_FILTER_BITS = 20


class Match(NamedTuple):
    """A template match, with code point offsets and the fraction of template shingles found."""

    license: str
    start: int
    end: int
    containment: float


@dataclass(frozen=True, eq=False)
class _Template:
    license: str
    shingles: np.ndarray
    min_shared: int
    stretch: int

    @property
    def stride(self) -> int:
        """The smallest power of two such that windows of twice that size fully contain any span."""
        return 1 << max(0, self.stretch - 2).bit_length()

    @property
    def least_similarity(self) -> float:
        """The minimum Jaccard similarity to a window that contains an occurrence."""
        return self.min_shared / (
            2 * self.stride + len(self.shingles) - self.min_shared
        )


class _BandIndex:
    """LSH index of the band keys of all templates with the same window size."""

    def __init__(
        self, signatures: dict[_Template, np.ndarray], n_bands: int, band_rows: int
    ):
        weights = odd_multipliers(n_bands * band_rows, "band").astype(np.uint32)
        self._weights = weights.reshape(band_rows, n_bands)
        self._templates = defaultdict(list)
        for template, signature in signatures.items():
            for key in self._keys(signature[None, :]).tolist():
                self._templates[key].append(template)
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[np.array(list(self._templates)) >> (32 - _FILTER_BITS)] = True

    def colliding(self, signatures: np.ndarray) -> set[_Template]:
        keys = self._keys(signatures)
        keys = keys[self._may_hold.take(keys >> (32 - _FILTER_BITS))]
        return {
            template
            for key in set(keys.tolist())
            for template in self._templates.get(key, ())
        }

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        bands = signatures[:, : self._weights.size].reshape(
            len(signatures), *self._weights.shape
        )
        return (bands * self._weights).sum(axis=1, dtype=np.uint32).ravel()


class LicenseIndex:
    """High-recall MinHash LSH index of (license id, text) templates.

    An occurrence at exactly ``min_containment`` is missed with at most ``miss_probability``. Windows
    are several times larger than templates, so similarities are low and one hash per band is
    cheapest. Increasing ``band_rows`` reduces false-positive candidates but needs far more hashes.
    """

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = TEMPLATES,
        min_containment: float = 0.8,
        shingle_words: int = 3,
        band_rows: int = 1,
        miss_probability: float = 1e-5,
    ):
        self._shingler = Shingler(shingle_words)
        templates_by_stride = defaultdict(list)
        for license_id, text in templates:
            template = self._template(license_id, text, min_containment)
            templates_by_stride[template.stride].append(template)
        n_bands = {
            stride: max(
                bands_needed(t.least_similarity, band_rows, miss_probability)
                for t in group
            )
            for stride, group in templates_by_stride.items()
        }
        n_hashes = band_rows * max(n_bands.values(), default=0)
        self._multipliers = odd_multipliers(n_hashes, "minimum").astype(np.uint32)
        self._indexes = {}
        for stride, group in templates_by_stride.items():
            signatures = {
                template: self._hashes(template.shingles).min(0) for template in group
            }
            self._indexes[stride] = _BandIndex(signatures, n_bands[stride], band_rows)

    def find(self, text: str) -> list[Match]:
        """Return matches sorted by start offset, keeping only the best of any that overlap."""
        shingles = self._shingler(_split_words(text))
        occurrences = sorted(
            (
                -n_shared / len(template.shingles),
                -n_shared,
                template.license,
                first,
                last,
            )
            for template in self._retrieve(shingles)
            for n_shared, first, last in _find_occurrences(template, shingles)
        )
        if not occurrences:
            return []
        word_spans = [word.span() for word in _WORD.finditer(text)]
        matches = []
        is_covered = np.zeros(len(shingles), bool)
        for neg_containment, _, license_id, first, last in occurrences:
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                end = word_spans[last + self._shingler.size - 1][1]
                matches.append(
                    Match(license_id, word_spans[first][0], end, -neg_containment)
                )
        return sorted(matches, key=lambda match: match.start)

    def _template(
        self, license_id: str, text: str, min_containment: float
    ) -> _Template:
        words = _split_words(text)
        if len(words) < self._shingler.size:
            raise ValueError(f"A template of {license_id} is shorter than one shingle.")
        shingles = self._shingler(words)
        unique_shingles = np.unique(shingles)
        min_shared = ceil(round(min_containment * len(unique_shingles), 9))
        return _Template(
            license_id,
            unique_shingles,
            min_shared,
            int(_MAX_SPAN_RATIO * len(shingles)),
        )

    def _hashes(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(32)).astype(np.uint32)[
            :, None
        ] * self._multipliers

    def _retrieve(self, shingles: np.ndarray) -> set[_Template]:
        """Return templates that share a band with any window, scanning long texts in segments."""
        candidates = set()
        max_stride = max(self._indexes, default=0)
        step = max(_SEGMENT_SHINGLES, 4 * max_stride)
        for start in range(0, len(shingles), step):
            blocks = self._hashes(shingles[start : start + step + max_stride])
            stride = 1
            while stride <= max_stride:
                # Each window spans two adjacent blocks, and every second window becomes a block
                # at the next size, so all sizes together cost twice as much as the smallest.
                windows = blocks.copy()
                np.minimum(blocks[:-1], blocks[1:], out=windows[:-1])
                if stride in self._indexes:
                    candidates |= self._indexes[stride].colliding(windows)
                blocks, stride = windows[::2], 2 * stride
        return candidates


def find_licenses(
    docs_df: DataFrame,
    index: LicenseIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and a ``matches`` array of (license, start, end, containment) structs.

    Overlapping matches are resolved by containment, then size, then license name. Texts of any
    length are scanned in full; null and empty texts have no matches. Duplicate rows and null ids
    are scanned normally, other columns are ignored, and empty input returns no rows.
    No shuffle is required, and the size of the broadcast index depends only on the templates.
    """
    index_bc = broadcast_with_code(docs_df.sparkSession, index or LicenseIndex())

    def scan_batch(texts):
        return [[index_bc.value.find(text) for text in texts.to_pylist()]]

    return map_texts(docs_df, id_col, text_col, scan_batch, _MATCHES_SCHEMA)


def _split_words(text: str) -> list[bytes]:
    return " ".join(_WORD.findall(text)).lower().encode().split()


def _find_occurrences(
    template: _Template, shingles: np.ndarray
) -> Iterable[tuple[int, int, int]]:
    """Yield (shared shingle count, first position, last position) for each matching span."""
    template_indices = np.searchsorted(template.shingles, shingles).clip(
        max=len(template.shingles) - 1
    )
    positions = np.flatnonzero(template.shingles[template_indices] == shingles)
    hits = list(
        zip(positions.tolist(), template_indices[positions].tolist(), strict=True)
    )
    window_counts, left = Counter(), 0
    for position, shingle_id in hits:
        window_counts[shingle_id] += 1
        while (
            position - hits[left][0] >= template.stretch
            or window_counts[hits[left][1]] > 1
        ):
            evicted_id = hits[left][1]
            window_counts[evicted_id] -= 1
            if not window_counts[evicted_id]:
                del window_counts[evicted_id]
            left += 1
        if len(window_counts) >= template.min_shared:
            yield len(window_counts), hits[left][0], position
