"""Vectorized word tokenization and hashing of text batches, without creating Python strings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
_SPACE_BYTE = ord(" ")
_CHUNK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


def build_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases ASCII letters."""
    alphabet = bytes(range(256))
    separator_table = bytes.maketrans(separators, b" " * len(separators))
    return (alphabet.lower() if lower else alphabet).translate(separator_table)


LOWER_CASE_TABLE = build_translation_table(WHITE_SPACE)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into one byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and is followed by a space. Text ``t`` contains words
    ``bounds[t]:bounds[t + 1]`` and starts at byte offset ``byte_bounds[t]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = LOWER_CASE_TABLE) -> Words:
        """Apply a byte translation table and split on spaces. ``texts`` must not contain nulls."""
        raw, byte_bounds = arrays.arrow_to_bytes(append_space(texts))
        data = np.frombuffer(
            raw.tobytes().translate(translation) + b" " * _CHUNK_BYTES, np.uint8
        )
        edges = np.flatnonzero(np.diff(data != _SPACE_BYTE, prepend=False))
        starts, ends = edges.reshape(-1, 2).T.copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        sizes = self.ends - self.starts
        hashes = arrays.splitmix64(self._chunks(self.starts, sizes)) + sizes.astype(
            np.uint64
        )
        long_idx = np.flatnonzero(sizes > _CHUNK_BYTES)
        n_extra = (sizes[long_idx] - 1) // _CHUNK_BYTES
        idx = np.repeat(long_idx, n_extra)
        offsets = _CHUNK_BYTES * arrays.concat_ranges(1, n_extra)
        chunks = self._chunks(self.starts[idx] + offsets, sizes[idx] - offsets)
        mixed = arrays.splitmix64(chunks ^ arrays.splitmix64(offsets))
        hashes[long_idx] += arrays.row_sums(
            mixed, arrays.sizes_to_offsets(n_extra), np.uint64
        )
        return arrays.splitmix64(hashes)

    def endings(self, size: int) -> np.ndarray:
        """Pack each word's suffix of ``size`` bytes (at most 8) into an integer."""
        starts = np.maximum(self.starts, self.ends - size)
        return self._chunks(starts, self.ends - starts)

    def preceding(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word ``values`` by one within each text, using zero for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` words. Windows may cross text boundaries."""
        count = max(len(self.starts) - width + 1, 0)
        return arrays.hash_columns(
            (self.hashes[i : i + count] for i in range(width)), count
        )

    def shingles(self, width: int) -> Shingles:
        """Return each text's ``width``-word shingles. A shorter, non-empty text yields one."""
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        bounds = arrays.sizes_to_offsets(counts)
        start_idx = arrays.concat_ranges(self.bounds[:-1], counts)
        hashes = np.append(self.window_hashes(width), np.zeros(width, np.uint64))[
            start_idx
        ]
        for short_width in np.unique(widths[(widths > 0) & (widths < width)]):
            shingle_idx = bounds[:-1][widths == short_width]
            columns = (
                self.hashes[start_idx[shingle_idx] + i] for i in range(short_width)
            )
            hashes[shingle_idx] = arrays.hash_columns(columns, len(shingle_idx))
        return Shingles(hashes, start_idx, np.repeat(widths, counts), bounds)

    def phrases(self, start_idx: np.ndarray, widths: np.ndarray) -> pa.Array:
        """Return the bytes of the given word spans, with one space after each word."""
        word_idx = arrays.concat_ranges(start_idx, widths)
        sizes = self.ends[word_idx] - self.starts[word_idx] + 1
        data = self.data[arrays.concat_ranges(self.starts[word_idx], sizes)]
        return arrays.bytes_to_arrow(
            data, arrays.sizes_to_offsets(sizes)[arrays.sizes_to_offsets(widths)]
        )

    def _chunks(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, _CHUNK_BYTES)]


@dataclass(frozen=True)
class Shingles:
    """Each word n-gram's hash, first word index and width, in ragged arrays with a row per text."""

    hashes: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray


def append_space(texts: pa.Array) -> pa.Array:
    """Append a space to each text so that tokens cannot span adjacent texts."""
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
