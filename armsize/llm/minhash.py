"""Executor-side steps of the Jaccard join: shingling, MinHash, Bayesian pruning, verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from armsize.llm.arrays import (
    group_indices,
    lengths_to_offsets,
    pad_segments,
    splitmix64_mix,
    union_components,
)
from armsize.llm.words import hash_strings, split_on_whitespace

_PAIRS_PER_STEP = 1 << 15
_SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts with a Jaccard similarity of at least ``threshold``.

    Texts are lower-cased, split on whitespace and compared as sets of ``ngram``-word shingles.
    A signature has ``hashes`` MinHash values, compared ``step`` at a time. A pair is pruned once
    its posterior probability of reaching the threshold falls below ``tolerance``. Candidate pairs
    come from ``bands`` LSH bands, sized so that the false negative rate at the threshold is at
    most ``band_miss``.
    """

    ngram: int = 5
    threshold: float = 0.8
    hashes: int = 160
    step: int = 32
    tolerance: float = 1e-6
    bands: int = 32
    band_miss: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must be in (0, 1] and tolerance in [0, 1)")
        if min(self.ngram, self.step) < 1 or not 1 <= self.bands <= min(
            self.hashes, 63
        ):
            raise ValueError(
                "ngram and step must be positive, and bands at most hashes and 63"
            )
        if not self.band_size:
            raise ValueError("this threshold needs more bands, or a higher band_miss")

    @cached_property
    def band_size(self) -> int:
        sizes = range(1, self.hashes // self.bands + 1)
        miss_rates = {size: (1 - self.threshold**size) ** self.bands for size in sizes}
        return max(
            (size for size in sizes if miss_rates[size] <= self.band_miss), default=0
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches needed to pass pruning, keyed by the number of hashes compared."""
        min_matches = {}
        for num_compared in [*range(self.step, self.hashes, self.step), self.hashes]:
            cutoff = sum(prob < self.tolerance for prob in self.posterior(num_compared))
            min_matches[num_compared] = min(cutoff, num_compared)
        return min_matches

    def posterior(self, num_compared: int) -> list[float]:
        """Return P(Jaccard >= threshold) for each match count from 0 to ``num_compared``.

        With a uniform prior the posterior is Beta(m + 1, n - m + 1), whose upper tail is the
        probability of at most m successes in n + 1 trials (Satuluri and Parthasarathy, VLDB 2012).
        """
        n, t = num_compared + 1, self.threshold
        return list(
            accumulate(math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n))
        )


def build_shingle_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``ngram`` produces a single shingle.
    """
    words = split_on_whitespace(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    padded, starts = pad_segments(word_hashes, words.offsets, ngram)
    num_windows = len(padded) - ngram
    shingles = sum(
        padded[i : i + num_windows] * coeff
        for i, coeff in enumerate(_odd_multipliers(ngram))
    )
    lengths = np.diff(words.offsets)
    stops = starts + np.maximum(lengths - ngram + 1, np.minimum(lengths, 1))
    return [
        _distinct(shingles[a:b])
        for a, b in zip(starts.tolist(), stops.tolist(), strict=True)
    ]


def signatures(shingle_sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute one row of MinHash values per set, XOR-folded to 16 bits. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    shingle_hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    permuted = np.empty_like(shingle_hashes)
    minhashes = np.zeros((num_hashes, len(shingle_sets)), np.uint32)
    minhashes[:, sizes > 0] = [
        np.minimum.reduceat(np.multiply(shingle_hashes, coeff, out=permuted), starts)
        for coeff in _odd_multipliers(num_hashes).astype(np.uint32)
    ]
    return np.ascontiguousarray((minhashes ^ minhashes >> 16).T, "<u2")


def filter_candidate_pairs(
    pair_mask: np.ndarray,
    minhashes: np.ndarray,
    owned_bands: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Filter the ``pair_mask`` matrix to pairs that pass pruning and are owned by this tile.

    A pair can share many LSH buckets, so only the group that owns the first one verifies it.
    ``owned_bands`` is a per-text bitmask of the buckets this group owns.
    """
    band_size = similarity.band_size
    banded = minhashes[:, : similarity.bands * band_size].reshape(
        len(minhashes), -1, band_size
    )
    buckets = banded.astype(np.uint64) @ _odd_multipliers(band_size)
    filtered_mask = np.zeros_like(pair_mask)
    all_left, all_right = np.nonzero(pair_mask)
    for start in range(0, len(all_left), _PAIRS_PER_STEP):
        batch = slice(start, start + _PAIRS_PER_STEP)
        left, right = prune_by_signature(
            all_left[batch], all_right[batch], minhashes, similarity
        )
        same_bucket = buckets[left] == buckets[right]
        is_owned = same_bucket.any(axis=1) & (
            owned_bands[left] >> same_bucket.argmax(axis=1) & 1 == 1
        )
        filtered_mask[left[is_owned], right[is_owned]] = True
    return filtered_mask


def prune_by_signature(
    left: np.ndarray,
    right: np.ndarray,
    minhashes: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally and drop pairs that are unlikely to reach the threshold."""
    matches, start = np.zeros(len(left), np.int64), 0
    for stop, min_matches in similarity.least_matches.items():
        matches += (minhashes[left, start:stop] == minhashes[right, start:stop]).sum(
            axis=1
        )
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        start = stop
    return left, right


def verify_jaccard(
    shingle_sets: list[np.ndarray], pair_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Filter the ``pair_mask`` matrix to pairs with exact Jaccard similarity >= ``threshold``."""
    verified_mask = np.zeros_like(pair_mask)
    for component in group_indices(
        union_components(np.arange(len(shingle_sets)), *np.nonzero(pair_mask))
    ):
        sizes = np.array([len(shingle_sets[i]) for i in component])
        overlaps = _count_intersections([shingle_sets[i] for i in component])
        block = np.ix_(component, component)
        verified_mask[block] = pair_mask[block] & (
            overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
        )
    return verified_mask


def _count_intersections(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, via incidence matrix products."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])[
        order
    ]
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    # Shingles that occur in only one set need no column.
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)))
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _SHINGLES_PER_STEP):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_STEP]))
        incidence = np.zeros(
            (len(shingle_sets), min(num_columns - start, _SHINGLES_PER_STEP)),
            np.float32,
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _odd_multipliers(count: int) -> np.ndarray:
    """Return fixed pseudorandom odd multipliers. Each permutes integers modulo a power of two."""
    return splitmix64_mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
