"""Task-local MinHash computations: shingling, signatures, LSH banding and candidate verification."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.tasks import find_run_starts, split_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_INITIAL_ATTEMPTS = 4


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    The band count and signature agreement threshold are chosen so that each has a false negative
    rate below ``miss_rate`` at exactly that similarity, and a much lower one for closer pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    rows_per_band: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 50 <= self.percent < 100:
            raise ValueError("percent must be from 50 to 99")

    @cached_property
    def bands(self) -> int:
        band_match_probability = (self.percent / 100) ** self.rows_per_band
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_probability))

    @cached_property
    def min_agreement(self) -> int:
        """The number of signature values that must match: the binomial ``miss_rate`` quantile."""
        n = self.bands * self.rows_per_band
        p = self.percent / 100
        probabilities = (
            math.exp(
                math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            )
            for k in range(n + 1)
        )
        return sum(cdf < self.miss_rate for cdf in accumulate(probabilities))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
        """
        words, word_counts = split_words(pc.ascii_lower(texts))
        encoded = pc.dictionary_encode(words.cast(pa.large_binary()))
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero-pad each text so shingles never span two texts and short texts fill one shingle.
        width = self.shingle_words
        pad_offsets = np.arange(len(word_counts)) * width
        padded = np.zeros(len(words) + width * (len(word_counts) + 1), np.uint64)
        padded[np.arange(len(words)) + np.repeat(pad_offsets, word_counts)] = (
            word_hashes[encoded.indices]
        )
        shingles = _combine_hashes(
            padded[offset : offset - width] for offset in range(width)
        )

        starts = np.cumsum(word_counts) - word_counts + pad_offsets
        ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        )
        return [values[find_run_starts(values)] for values in sorted_shingles]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add hashes. Empty sets get zeros."""
        sizes = np.array([len(values) for values in sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        values = np.concatenate(sets).astype(np.uint32)
        hashed = np.empty_like(values)
        min_hashes = np.zeros((len(self._hash_family), len(starts)), np.uint32)
        for row, (multiplier, increment) in zip(
            min_hashes, self._hash_family, strict=True
        ):
            np.multiply(values, multiplier | 1, out=hashed)
            hashed += increment
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(sets), len(min_hashes)), np.uint32)
        signatures[sizes > 0] = min_hashes.T
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of each signature."""
        banded = signatures.reshape(len(signatures), self.bands, self.rows_per_band)
        band_ids = np.arange(1, self.bands + 1, dtype=np.uint64)
        return _combine_hashes([band_ids, *banded.transpose(2, 0, 1)]).view(np.int64)

    def merge_components(
        self,
        sets: Sequence[np.ndarray],
        signatures: np.ndarray,
        components: np.ndarray,
        sides: np.ndarray,
    ) -> np.ndarray:
        """Return the smallest component id reachable from each set via matches across ``sides``.

        A pair must share a bucket, pass the signature check, and be verified on the full sets.
        Pairs that are already connected are skipped, so near-duplicates cost one check each.
        """
        components = components.copy()
        buckets = self.buckets(signatures)
        sizes = np.array([len(values) for values in sets])
        shared_shingles = _encode_shared_shingles(sets, sizes)
        shared_sizes = np.array([len(codes) for codes in shared_shingles])
        in_current_doc = np.zeros(sizes.sum(), bool)

        def meets_threshold(
            overlap: np.ndarray, doc: int, candidates: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                sizes[doc] + sizes[candidates] - overlap
            )

        for doc in range(1, len(sets)):
            is_eligible = (components[:doc] != components[doc]) & (
                sides[:doc] != sides[doc]
            )
            candidates = np.flatnonzero(is_eligible)
            candidates = candidates[
                meets_threshold(
                    shared_sizes[candidates].clip(max=shared_sizes[doc]),
                    doc,
                    candidates,
                )
            ]
            candidates = candidates[(buckets[candidates] == buckets[doc]).any(axis=1)]
            agreement = (signatures[candidates] == signatures[doc]).sum(axis=1)
            candidates = candidates[
                np.argsort(-agreement)[: (agreement >= self.min_agreement).sum()]
            ]

            in_current_doc[shared_shingles[doc]] = True
            batch_size = _INITIAL_ATTEMPTS
            while len(candidates):
                batch, candidates, batch_size = (
                    candidates[:batch_size],
                    candidates[batch_size:],
                    batch_size * 4,
                )
                starts = np.cumsum(shared_sizes[batch]) - shared_sizes[batch]
                hits = in_current_doc[
                    np.concatenate([shared_shingles[candidate] for candidate in batch])
                ]
                overlap = np.add.reduceat(hits, starts, dtype=np.int64)
                to_merge = {
                    components[doc],
                    *components[batch[meets_threshold(overlap, doc, batch)]],
                }
                min_component = min(to_merge)
                for component in to_merge - {min_component}:
                    components[components == component] = min_component
                candidates = candidates[components[candidates] != min_component]
            in_current_doc[shared_shingles[doc]] = False
        return components

    @cached_property
    def _hash_family(self) -> np.ndarray:
        shape = (self.bands * self.rows_per_band, 2)
        return np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )


def _encode_shared_shingles(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> list[np.ndarray]:
    """Return each set's dense codes for shingles also in another set, as only those can overlap."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return [
        set_codes[counts[set_codes] > 1]
        for set_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]


def _combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine several arrays element-wise into an order-dependent 64-bit hash."""
    state = np.uint64(0)
    for part in parts:
        state = (state ^ part) * _GOLDEN_RATIO
        state ^= state >> np.uint64(32)
    return state
