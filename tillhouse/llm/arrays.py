"""Ragged arrays and hashing in NumPy, for the work that tasks do on one batch of rows.

A ragged array is a flat array of values with *bounds*: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``. Arrow stores lists and strings that way, so nothing is copied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CODE_POINTS = 0x110000
_ALIGNMENT = 128


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers: the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def hash_columns(
    columns: Iterable[np.ndarray], shape: int | tuple[int, ...]
) -> np.ndarray:
    """One 64-bit hash per position of equally shaped integer arrays; their order matters."""
    hashes = np.zeros(shape, np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= GOLDEN_RATIO
    return splitmix64(hashes)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of rows of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """For rows of the given sizes, the row of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each row of a ragged array; zero for an empty row."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values[: bounds[-1]], bounds[filled], dtype=dtype)
    return sums


def aligned_copy(matrix: np.ndarray) -> np.ndarray:
    """A copy that starts on a cache line, so that fetching a row takes as few as it can."""
    space = np.empty(matrix.nbytes + _ALIGNMENT, np.uint8)
    copy = np.ndarray(
        matrix.shape, matrix.dtype.type, space, -space.ctypes.data % _ALIGNMENT
    )
    copy[:] = matrix
    return copy


def last_occurrence_indices(values: np.ndarray, limit: int) -> np.ndarray:
    """For a matrix of whole numbers below ``limit``, where in its row each one occurs last."""
    places = np.arange(values.shape[1], dtype=np.min_scalar_type(values.shape[1]))
    by_value = np.empty(limit, places.dtype)
    lasts = np.empty(values.shape, places.dtype)
    for row, last in zip(values, lasts, strict=True):
        by_value[row] = places
        by_value.take(row, out=last, mode="clip")
    return lasts


def put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``matrix[rows] = values`` for contiguous arrays, a row at a time. The last value stays."""
    whole_row = f"V{matrix.strides[0]}"
    matrix.view(whole_row).put(rows, values.view(whole_row))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A position of each distinct value, and for each position the number of its value."""
    encoded = pa.array(values).dictionary_encode()
    numbers = encoded.indices.to_numpy().astype(np.intp)
    positions = np.empty(len(encoded.dictionary), np.intp)
    positions[numbers] = np.arange(len(values))
    return positions, numbers


def distinct_in_rows(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values of each row of a ragged array, their counts and their bounds."""
    ordered = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        ordered[start:stop].sort()
    starts = run_starts(ordered, sizes_to_row_indices(np.diff(bounds)))
    return (
        ordered[starts],
        np.diff(starts, append=len(ordered)),
        np.searchsorted(starts, bounds),
    )


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted values are among the sorted keys, and the position of each one that is."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.empty(0, np.intp)
    positions = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[positions] == wanted
    return found, positions[found]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """The value stored beside each wanted key in sorted keys, or the default."""
    found, positions = find(keys, wanted)
    result = np.full(len(wanted), default, values.dtype)
    result[found] = values[positions]
    return result


def arrow_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Arrow strings or binaries without nulls, as a ragged array of bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def bytes_to_arrow(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array of bytes as Arrow binaries."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one Arrow binary."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return bytes_to_arrow(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * row_bytes
    )


def unpack_rows(packed: pa.Array, dtype: type, width: int) -> np.ndarray:
    """The matrix that ``packed_rows`` packed."""
    return arrow_to_bytes(packed)[0].copy().view(dtype).reshape(len(packed), width)


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def build_list_array(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], row_count: int
) -> pa.Array:
    """Arrow lists of integers from ``(rows, values)`` parts. A row's values keep their order."""
    nothing = np.empty(0, np.int64)
    rows, values = map(np.concatenate, zip((nothing, nothing), *parts, strict=True))
    in_order = values[np.argsort(rows, kind="stable")].astype(np.int32)
    return lists(in_order, sizes_to_offsets(np.bincount(rows, minlength=row_count)))


class HashIndex:
    """Finds well-spread 64-bit hashes among sorted ones by their leading bits, without a search."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = len(keys).bit_length() + 1
        self._keys, self._shift = keys, 64 - bits
        lowest = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._starts = np.minimum(keys.searchsorted(lowest), len(keys) - 1).astype(
            np.int32
        )

    def positions(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted hash among the keys, or -1."""
        if not len(self._keys):
            return np.full(len(wanted), -1)
        positions = self._starts.take((wanted >> self._shift).view(np.int64)).astype(
            np.intp
        )
        short = np.flatnonzero(self._keys.take(positions) < wanted)
        while len(short := short[positions[short] < len(self._keys) - 1]):
            positions[short] += 1
            short = short[self._keys.take(positions[short]) < wanted[short]]
        return np.where(self._keys.take(positions) == wanted, positions, -1)


class CharacterTable:
    """A function from characters to whole numbers, asked once for each code point that occurs."""

    def __init__(self, value_of: Callable[[str], int]) -> None:
        self._value_of = value_of
        self._values = np.full(_CODE_POINTS, -1, np.int32)

    def of_utf8(self, data: np.ndarray) -> np.ndarray:
        """The value of each character in UTF-8 bytes."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        values = self._values.take(points)
        new = values < 0
        for point in np.unique(points[new]).tolist():
            self._values[point] = self._value_of(chr(point))
        values[new] = self._values[points[new]]
        return values
