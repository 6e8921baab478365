"""64-bit word shingle hashing, MinHash signatures and LSH banding."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil, exp, lgamma, log, log1p

import numpy as np
import xxhash

_CHUNK_SHINGLES = 512


def odd_multipliers(count: int, salt: str) -> np.ndarray:
    """Generate deterministic pseudo-random odd 64-bit multipliers for universal multiply-shift hashing."""
    seeds = (xxhash.xxh3_64_intdigest(f"{salt} {n}".encode()) | 1 for n in range(count))
    return np.fromiter(seeds, np.uint64, count)


def bands_needed(similarity: float, band_rows: int, miss_probability: float) -> int:
    """Return the minimum band count that satisfies ``miss_probability`` at this Jaccard similarity."""
    if similarity >= 1:
        return 1
    return ceil(log(miss_probability) / log1p(-(similarity**band_rows)))


class Shingler:
    """Hashes n-grams of ``size`` words. Shorter input yields one shingle; empty input yields none."""

    def __init__(self, size: int):
        self.size = size
        self._weights = odd_multipliers(size, "word position")

    def __call__(self, words: Sequence[bytes]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        size = max(1, min(self.size, len(words)))
        shingles = np.zeros(len(words) - size + 1, np.uint64)
        for position in range(size):
            shingles += (
                hashes[position : position + len(shingles)] * self._weights[position]
            )
        return shingles


@dataclass(frozen=True)
class Banding:
    """LSH parameters for MinHash signatures, band keys and the minimum signature agreement."""

    multipliers: np.ndarray
    key_weights: np.ndarray
    min_agreement: int

    @classmethod
    def for_similarity(cls, similarity: float, band_rows: int, miss_probability: float):
        """Choose parameters with a false negative rate of at most ``miss_probability`` at ``similarity``.

        The error budget is split evenly between band matching and signature verification.
        """
        n_hashes = band_rows * bands_needed(similarity, band_rows, miss_probability / 2)
        return cls(
            odd_multipliers(n_hashes, "minimum"),
            odd_multipliers(n_hashes, "band").reshape(-1, band_rows),
            _binomial_quantile(n_hashes, similarity, miss_probability / 2),
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the minimum of each hash function over the shingles."""
        minima = np.full(len(self.multipliers), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _CHUNK_SHINGLES):
            hashed = (
                self.multipliers[:, None] * shingles[start : start + _CHUNK_SHINGLES]
            )
            np.minimum(minima, hashed.min(axis=1), out=minima)
        return (minima >> np.uint64(32)).astype(np.uint32)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit key per band. Each band is hashed independently."""
        bands = signature.reshape(self.key_weights.shape)
        return (bands * self.key_weights).sum(axis=1).view(np.int64)


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest k such that P(X < k) <= ``tail_prob`` for a binomial variable X."""
    if success_prob >= 1:
        return trials

    def pmf(k: int) -> float:
        log_comb = lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
        return exp(
            log_comb + k * log(success_prob) + (trials - k) * log1p(-success_prob)
        )

    return sum(cdf <= tail_prob for cdf in accumulate(map(pmf, range(trials))))
