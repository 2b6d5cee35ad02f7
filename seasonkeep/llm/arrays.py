"""NumPy utilities for ragged arrays and sparse matrices."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a pseudo-random hash permutation."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than ``numpy.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct pairs and their counts. Inputs must be small non-negative integers."""
    minor_bits = int(minor.max(initial=0)).bit_length()
    dtype = (
        np.uint32
        if minor_bits + int(major.max(initial=0)).bit_length() < 32
        else np.uint64
    )
    keys, counts = np.unique(
        major.astype(dtype) << minor_bits | minor.astype(dtype), return_counts=True
    )
    keys = keys.astype(np.int64)
    return keys >> minor_bits, keys & ((1 << minor_bits) - 1), counts


def to_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into one Arrow list per row. Values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format, sorted by row with no duplicate entries."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix of shape ``(n_columns, n_outputs)``."""
        sums = [
            np.bincount(
                self.rows, self.values * weight_vector[self.columns], self.n_rows
            )
            for weight_vector in weights.T
        ]
        return np.stack(sums, axis=1)

    def __iter__(self):
        """Iterate over the rows as ``(columns, values)`` pairs."""
        split_indices = np.searchsorted(self.rows, np.arange(1, self.n_rows))
        return zip(
            np.split(self.columns, split_indices), np.split(self.values, split_indices)
        )
