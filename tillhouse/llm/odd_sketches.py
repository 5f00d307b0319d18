"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch flips one bit for each MinHash sample. In the XOR of two sketches the shared samples
cancel, so the Hamming distance estimates how many differ, most precisely when few do (Mitzenmacher,
Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays
from tillhouse.llm.batches import slice_by_size
from tillhouse.llm.words import Words


@dataclass(frozen=True)
class Sketcher:
    """Sketches ``shingle_words``-word shingle sets to find pairs with Jaccard >= ``similarity``.

    LSH banding and the subsequent sketch filter each have a false negative rate of at most
    ``miss_rate`` for a pair exactly at the threshold. The rate falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    samples: int = 384
    sketch_words: int = 16
    miss_rate: float = 5e-6

    @cached_property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``miss_rate``, which minimises false positives."""
        valid_band_sizes = (
            rows
            for rows in range(1, self.samples + 1)
            if (1 - self.similarity**rows) ** (self.samples // rows) <= self.miss_rate
        )
        return max(valid_band_sizes, default=1)

    @cached_property
    def most_odd_bits(self) -> int:
        """The Hamming distance cutoff, which pairs at the threshold exceed only at ``miss_rate``."""
        sketch_bits = 64 * self.sketch_words
        distances = np.arange(sketch_bits + 1)
        pmf = (distances == 0).astype(float)
        for _ in range(self.samples):
            flipped_pmf = pmf
            for _ in range(2):
                flipped_pmf = np.roll(
                    flipped_pmf * (1 - distances / sketch_bits), 1
                ) + np.roll(flipped_pmf * distances / sketch_bits, -1)
            pmf = self.similarity * pmf + (1 - self.similarity) * flipped_pmf
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of non-null texts as a ragged array."""
        hashes, sizes = [], []
        for text_slice in slice_by_size(texts):
            shingles = Words.of(texts[text_slice]).shingles(self.shingle_words)
            unique_hashes, _, offsets = arrays.distinct_in_rows(
                shingles.hashes, shingles.bounds
            )
            hashes.append(unique_hashes)
            sizes.append(np.diff(offsets))
        return np.concatenate(hashes), arrays.sizes_to_offsets(np.concatenate(sizes))

    def min_hashes(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures, with one column per set and one row per permutation."""
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty_idx]
        hashes32 = (hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(hashes32)
        signatures = np.zeros((self.samples, len(offsets) - 1), np.uint32)
        multipliers = arrays.splitmix64(np.arange(self.samples)).astype(np.uint32) | 1
        for row, multiplier in zip(signatures, multipliers, strict=True):
            row[non_empty_idx] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts
            )
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of LSH keys per set. Sets that match on an entire band share its key."""
        band_count = self.samples // self.band_rows
        banded = signatures[: band_count * self.band_rows].reshape(
            self.band_rows, band_count, -1
        )
        return arrays.hash_columns(
            [np.arange(band_count)[:, None], *banded], banded.shape[1:]
        ).T

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each set's odd sketch as a row of ``sketch_words`` 64-bit words."""
        position_hashes = arrays.hash_columns(
            [np.arange(self.samples)[:, None], signatures], signatures.shape
        )
        sketches = np.zeros(signatures.shape[1] * self.sketch_words, np.uint64)
        word_idx = ((position_hashes >> 6) % self.sketch_words).view(np.int64)
        word_idx += np.arange(0, len(sketches), self.sketch_words)
        np.bitwise_xor.at(
            sketches, word_idx.ravel(), (1 << (position_hashes & 63)).ravel()
        )
        return sketches.reshape(-1, self.sketch_words)

    def estimated_similarity(self, hamming_distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        sketch_bits = 64 * self.sketch_words
        if 2 * hamming_distance >= sketch_bits:
            return 0.0
        return max(
            1
            + sketch_bits
            / (4 * self.samples)
            * math.log(1 - 2 * hamming_distance / sketch_bits),
            0.0,
        )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance (popcount of the XOR) for each pair of sketches."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)
