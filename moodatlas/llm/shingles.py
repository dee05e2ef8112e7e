"""Word shingle sets as sorted hashes, with b-bit MinHash signatures and exact Jaccard matching."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd 64-bit golden ratio constant, used to mix word hashes into a shingle hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 2048


def shingle_set(text: bytes | None, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a UTF-8 text's ``n_words``-word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``n_words``
    words gives one shingle, and a text with no words gives none.
    """
    words = np.fromiter(
        map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    n_shingles = max(len(words) - n_words + 1, 1)
    hashes = words[:n_shingles]
    for offset in range(1, min(n_words, len(words))):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER + words[
            offset : offset + n_shingles
        ]
    ordered = np.sort(hashes.view(np.int64))
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


class MinHasher:
    """Computes b-bit MinHash signatures: the low 16 bits of a set's minimum per permutation."""

    def __init__(self, length: int, seed: int) -> None:
        coeffs = np.random.default_rng(seed).integers(
            1 << 32, size=(2, length, 1), dtype=np.uint32
        )
        self._multipliers = coeffs[0] | np.uint32(1)
        self._offsets = coeffs[1]

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a ``shingle_set`` result, computed in chunks to bound memory."""
        min_hashes = np.full(len(self._offsets), np.iinfo(np.uint32).max, np.uint32)
        members = shingles.astype(np.uint32)
        for start in range(0, len(members), _SHINGLES_PER_STEP):
            permuted = self._multipliers * members[start : start + _SHINGLES_PER_STEP]
            permuted += self._offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(np.int16)


@dataclass(frozen=True)
class JaccardMatcher:
    """Tests whether exact Jaccard similarity is at least ``threshold``, in integer arithmetic."""

    threshold: Fraction

    def _reaches(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def matches(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty sets meet the similarity threshold."""
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return self._reaches(overlap, len(left) + len(right))

    def searcher(
        self, targets: Sequence[np.ndarray]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a query set to a boolean mask of matching ``targets``."""
        sizes = np.array([len(target) for target in targets])
        members = np.concatenate(targets)
        order = np.argsort(members, kind="stable")
        members, target_ids = (
            members[order],
            np.repeat(np.arange(len(targets)), sizes)[order],
        )

        def search(shingles: np.ndarray) -> np.ndarray:
            ends = members.searchsorted(shingles, "right")
            counts = ends - members.searchsorted(shingles, "left")
            match_indices = np.repeat(ends - counts.cumsum(), counts) + np.arange(
                counts.sum()
            )
            overlap = np.bincount(target_ids[match_indices], minlength=len(targets))
            return self._reaches(overlap, sizes + len(shingles))

        return search
