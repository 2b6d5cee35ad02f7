"""Vectorised matching of one excerpt against a block of source excerpts.

In a cluster of near-duplicates, the best few sources cover almost everything the others would.
A vectorised upper bound on similarity prunes most candidates, and ``PassageMatchConfig.source``
verifies the rest.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seasonkeep.llm.arrays import segment_offsets, concat_ranges, run_starts
from seasonkeep.llm.compact_windows import PassageMatchConfig

# Sources are processed in batches if their matrices would exceed this many cells.
_MAX_CELLS = 1 << 18
# Tolerance so that floating-point error cannot prune a passage exactly at the similarity threshold.
_ROUNDING = 1e-6


class SourceBlock:
    """An inverted shingle index over source excerpts, which are numbered in input order."""

    def __init__(self, config: PassageMatchConfig, sources: Sequence[np.ndarray]):
        self._rule, self._sources = config, sources
        self._sizes = np.array([len(source) for source in sources])
        self._shingles, self._bounds = np.concatenate(sources), segment_offsets(
            self._sizes
        )
        rows = np.repeat(np.arange(len(sources)), self._sizes)
        order = np.argsort(self._shingles, kind="stable")
        unique_indices = order[run_starts(self._shingles[order], rows[order])]
        self._held = self._shingles[unique_indices]
        self._holders = rows[unique_indices]
        self._is_first = np.zeros(len(rows), dtype=bool)
        self._is_first[unique_indices] = True

    def holding(self, shingles: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the sources that contain any of ``shingles``."""
        low, high = (
            np.searchsorted(self._held, shingles, side) for side in ("left", "right")
        )
        return np.flatnonzero(
            np.bincount(self._holders[concat_ranges(low, high - low)])
        )

    def matches(
        self, query: np.ndarray, rows: np.ndarray, uncovered: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the matches of ``query`` against the sources in ``rows``, prefixed by source index.

        Matches follow ``PassageMatchConfig.matches`` and are chosen greedily by coverage. A passage
        is skipped only if earlier matches already cover all of its ``uncovered`` shingles.
        """
        uncovered = uncovered.copy()
        batch_size = max(1, _MAX_CELLS // self._sizes[rows].max(initial=len(query)))
        for offset in range(0, len(rows), batch_size):
            batch = rows[offset : offset + batch_size]
            overlap = _Overlap(self._rule, query, *self._padded(query, batch))
            spans = overlap.stretches()
            spans = overlap.could_pass(
                spans[overlap.gains(spans, uncovered) > 0], batch_size
            )
            gains = overlap.gains(spans, uncovered)
            while gains.any():
                first, last = spans[best := gains.argmax()]
                gains[best], parts = 0, overlap.parts(first, last)
                row = batch[overlap.owners[first]]
                start = parts[0][0]
                stop = parts[-1][1]
                if source := self._rule.source(query[start:stop], self._sources[row]):
                    for low, high in parts:
                        uncovered[low:high] = False
                        yield row, low, high, start, stop, *source
                    gains = np.minimum(gains, overlap.gains(spans, uncovered))

    def _padded(
        self, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build two padded matrices with one row per source and one column per shingle.

        The first holds each shingle's first position in ``query``, or ``len(query)`` for missing
        shingles and padding. The second flags each shingle's first occurrence in its source.
        """
        sizes = self._sizes[rows]
        indices = concat_ranges(self._bounds[rows], sizes)
        mask = np.arange(sizes.max()) < sizes[:, None]
        positions = np.full(mask.shape, len(query), np.int32)
        is_first = np.zeros_like(mask)
        positions[mask] = _first_positions(self._shingles[indices], query)
        is_first[mask] = self._is_first[indices]
        return positions, is_first


class _Overlap:
    """The runs of shingles that a query excerpt shares with each source in a batch.

    A *span* is a (first, last) pair of runs from one source; ``owners`` maps runs to sources.
    """

    def __init__(
        self,
        config: PassageMatchConfig,
        query: np.ndarray,
        positions: np.ndarray,
        is_first: np.ndarray,
    ):
        self._rule = config
        self._places = positions
        self._is_new = is_first
        indices = np.arange(len(query), dtype=np.int32)
        first_positions = _first_positions(query, query)
        self._new_before = segment_offsets(first_positions == indices)
        self._last_places = np.zeros(len(query) + 1, dtype=np.int32)
        np.maximum.at(self._last_places, first_positions, indices)
        in_source = np.zeros((len(positions), len(query) + 1), dtype=bool)
        np.put_along_axis(in_source, positions, True, axis=1)
        changes = np.diff(
            in_source.take(first_positions, axis=1), prepend=False, append=False
        )
        source_indices, edges = np.divmod(np.flatnonzero(changes), len(query) + 1)
        self.owners = source_indices[::2]
        self._starts = edges[::2]
        self._stops = edges[1::2]
        self._gaps = self._starts[1:] - self._stops[:-1]
        self._is_short = self._gaps + 1 <= config.max_gap

    def stretches(self) -> np.ndarray:
        """Return all spans ``PassageMatchConfig.matches`` could test, each before its sub-spans."""
        run_offsets = np.append(run_starts(self.owners), len(self.owners))
        level = np.stack([run_offsets[:-1], run_offsets[1:] - 1], axis=1)
        levels = []
        while True:
            widths = self._stops[level[:, 1]] - self._starts[level[:, 0]]
            levels.append(level := level[widths >= self._rule.width])
            first, last = level[level[:, 0] < level[:, 1]].T
            if not len(first):
                return np.concatenate(levels)
            gap_indices = concat_ranges(first, last - first)
            bounds = segment_offsets(last - first)
            gaps = self._gaps[gap_indices]
            max_gaps = np.maximum.reduceat(gaps, bounds[:-1])
            widest = np.flatnonzero(gaps == np.repeat(max_gaps, last - first))
            tie_offsets = np.searchsorted(widest, bounds)
            split_at = gap_indices[widest[(tie_offsets[:-1] + tie_offsets[1:]) // 2]]
            level = np.stack([first, split_at, split_at + 1, last], axis=1).reshape(
                -1, 2
            )

    def gains(self, spans: np.ndarray, uncovered: np.ndarray) -> np.ndarray:
        """Count the ``uncovered`` shingles that each span would cover."""
        prefix_sums, (first, last) = segment_offsets(uncovered), spans.T
        in_runs = segment_offsets(prefix_sums[self._stops] - prefix_sums[self._starts])
        in_gaps = segment_offsets(
            (prefix_sums[self._starts[1:]] - prefix_sums[self._stops[:-1]])
            * self._is_short
        )
        return in_runs[last + 1] - in_runs[first] + in_gaps[last] - in_gaps[first]

    def parts(self, first: int, last: int) -> list[tuple[int, int]]:
        """Split a span at its long gaps and return the start and stop of each part."""
        ends = first + np.flatnonzero(~self._is_short[first:last])
        return list(zip(self._starts[[first, *(ends + 1)]], self._stops[[*ends, last]]))

    def could_pass(self, spans: np.ndarray, batch_size: int) -> np.ndarray:
        """Return the spans that may match a passage of their source, testing them in batches.

        Only a shingle's first occurrence counts against a match, so false positives are possible.
        """
        threshold, (first, last) = self._rule.similarity - _ROUNDING, spans.T
        starts = self._starts[first]
        stops = self._stops[last]
        min_overlap = threshold * (self._new_before[stops] - self._new_before[starts])
        cumulative_overlap = segment_offsets(self._stops - self._starts)
        passes = cumulative_overlap[last + 1] - cumulative_overlap[first] >= min_overlap
        candidates = np.flatnonzero(passes)
        for offset in range(0, len(candidates), batch_size):
            batch = candidates[offset : offset + batch_size]
            source_indices = self.owners[first[batch]]
            positions = self._places[source_indices]
            reaches_start = self._last_places.take(positions) >= starts[batch, None]
            is_member = reaches_start & (positions < stops[batch, None])
            prefix_sums = np.where(
                is_member, 1.0, -threshold * self._is_new[source_indices]
            ).cumsum(axis=1)
            running_min = np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=1)
            passes[batch] = (prefix_sums - running_min).max(axis=1) >= min_overlap[
                batch
            ]
        return spans[passes]


def _first_positions(shingles: np.ndarray, query: np.ndarray) -> np.ndarray:
    return pc.index_in(shingles, pa.array(query)).fill_null(len(query)).to_numpy()
