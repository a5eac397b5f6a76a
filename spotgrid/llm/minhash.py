"""Task-local shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from spotgrid.llm.batches import struct_array
from spotgrid.llm.corpus import WHITESPACE_TOKEN_PATTERN
from spotgrid.llm.texts import (
    Texts,
    lengths_to_offsets,
    build_byte_class_table,
    mix64,
    concat_ranges,
)

# Signatures store 16 bits per MinHash value. Collisions can only keep extra pairs, never prune true matches.
HASH_BYTES = 2
_WORD_BYTES = build_byte_class_table(WHITESPACE_TOKEN_PATTERN)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Counts = int | np.ndarray | Column


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH parameters that define near duplicates and the allowed false negative rate.

    A text's shingle set holds its distinct runs of ``shingle_words`` words, or all its words as one shingle
    if it has fewer. Words are split on ASCII whitespace, with A-Z lowercased. Texts are near duplicates if
    the Jaccard similarity of their sets is at least ``threshold``. ``miss_probability`` is split evenly
    between banding and pruning, which determines the number of bands and the signature length.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    hashes_per_band: int = 5
    hashes_per_batch: int = 32

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must lie in (0, 1] and miss_probability in (0, 1)"
            )

    @cached_property
    def n_bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.hashes_per_band
        return (
            math.ceil(math.log(self.miss_probability / 2, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def n_batches(self) -> int:
        return math.ceil(self.n_bands * self.hashes_per_band / self.hashes_per_batch)

    @cached_property
    def min_agreements(self) -> list[int]:
        """The minimum cumulative number of matching hashes a pair needs after each batch to avoid pruning.

        With a uniform prior, ``m`` matches in ``n`` hashes give the similarity a Beta(m + 1,
        n - m + 1) posterior, whose mass above the threshold equals the probability of at most ``m``
        successes in ``n + 1`` trials (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
        Hashing for Fast Similarity Search", 2012).
        """
        batch_miss_prob = self.miss_probability / 2 / self.n_batches
        p = self._exact_threshold

        def compute_cutoff(trials: int) -> int:
            pmf = (
                math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
                for m in range(trials + 1)
            )
            return min(
                trials - 1,
                next(
                    m for m, cdf in enumerate(accumulate(pmf)) if cdf >= batch_miss_prob
                ),
            )

        return [
            compute_cutoff(batch * self.hashes_per_batch + 1)
            for batch in range(1, self.n_batches + 1)
        ]

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reaches_threshold(self, shared: Counts, total: Counts) -> Counts:
        """Check whether ``shared / total`` is at least the threshold, using integer arithmetic."""
        return (
            shared * self._exact_threshold.denominator
            >= total * self._exact_threshold.numerator
        )

    def shingle_sets(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
        texts = Texts.of(batch).lower()
        words = texts.words(_WORD_BYTES)
        padding = self.shingle_words - 1
        padded_bounds = words.bounds + padding * np.arange(len(batch) + 1)
        padded_hashes = np.zeros(padded_bounds[-1] + padding, np.uint64)
        padded_hashes[concat_ranges(padded_bounds[:-1], words.counts)] = texts.hashes(
            words
        )

        rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
        for step in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * _ODD_MULTIPLIER
                + padded_hashes[step : step + len(rolling_hashes)]
            )
        counts = np.maximum(words.counts - padding, words.counts > 0)
        shingles = rolling_hashes[concat_ranges(padded_bounds[:-1], counts)]
        bounds = lengths_to_offsets(counts)

        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        duplicate_idx = np.setdiff1d(
            np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, bounds
        )
        return np.delete(shingles, duplicate_idx), bounds - np.searchsorted(
            duplicate_idx, bounds
        )

    def sketch(self, batch: pa.Array) -> pa.Array:
        """Compute ``n_shingles`` and the MinHash ``signature`` for each text."""
        shingles, bounds = self.shingle_sets(batch)
        sizes = np.diff(bounds)
        values = (shingles >> 32).astype(np.uint32)
        starts = bounds[:-1][sizes > 0]
        n_hashes = self.n_batches * self.hashes_per_batch
        min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
        for hash_idx, multiplier in enumerate(
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        ):
            min_hashes[hash_idx] = np.minimum.reduceat(values * multiplier, starts)
        signatures = np.zeros((len(batch), n_hashes), "<u2")
        signatures[sizes > 0] = (mix64(min_hashes) >> 48).T
        return struct_array(
            n_shingles=sizes, signature=pa.array(map(bytes, signatures), pa.binary())
        )

    def survivors(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures batch by batch, pruning a candidate pair as soon as it falls below ``min_agreements``."""
        batches = np.frombuffer(Texts.of(signatures).raw, "<u2").reshape(
            len(signatures), self.n_batches, -1
        )
        agreements = np.zeros(len(left), np.int32)
        for batch_idx, cutoff in enumerate(self.min_agreements):
            hashes = np.ascontiguousarray(batches[:, batch_idx])
            agreements += (hashes.take(left, axis=0) == hashes.take(right, axis=0)).sum(
                axis=1, dtype=np.int32
            )
            meets_cutoff = agreements >= cutoff
            left = left[meets_cutoff]
            right = right[meets_cutoff]
            agreements = agreements[meets_cutoff]
        return left, right
