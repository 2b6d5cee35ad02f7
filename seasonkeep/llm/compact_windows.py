"""Batch MinHash computation over all passages of a text, and exact verification of excerpt pairs.

In the Cartesian tree of a sequence of hashes, a node is the minimum of its subtree. So all
subsequences that lie in the subtree and include the node share their min-hash: they form a *compact
window*. Only about two subtrees in every ``width`` are wide enough to hold a passage. See Peng,
Wang and Deng, "Near-Duplicate Sequence Search at Scale" (2023).
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from seasonkeep.llm.arrays import (
    segment_offsets,
    distinct,
    odd_multipliers,
    concat_ranges,
    run_starts,
)
from seasonkeep.llm.words import Words

# Invertible hash of positions. It breaks ties between equal hashes in pseudo-random order, which
# keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
# Prevents floating-point error from rejecting a passage exactly at the similarity threshold.
_EPSILON = 1e-6


def find_wide_subtrees(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return start, root and stop of each subtree with at least ``width`` nodes, sorted by root.

    Each segment of ``hashes`` between two ``bounds`` has its own tree, keyed on the upper 32 bits.
    All trees are built together, level by level.
    """
    sizes = np.diff(bounds)
    segment_starts = np.repeat(bounds[:-1], sizes)
    tiebreaks = (np.arange(len(hashes)) - segment_starts).astype(np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    keys = np.append(hashes >> 32 << 32 | tiebreaks, np.uint64(0))
    spans = np.stack([bounds[:-1], bounds[1:]], axis=1)
    levels = [np.zeros((3, 0), dtype=np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        starts, stops = spans.T
        min_keys = np.minimum.reduceat(keys[: stops[-1] + 1], spans.ravel())[::2]
        roots = segment_starts[starts] + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.stack([starts, roots, stops]))
        spans = np.stack([starts, roots, roots + 1, stops], axis=1).reshape(-1, 2)
    subtrees = np.hstack(levels)
    return subtrees[:, np.argsort(subtrees[1])]


@dataclass(frozen=True)
class PassageMatchConfig:
    """Match thresholds and MinHash settings for near-duplicate passage detection.

    Two passages match if both have at least ``min_words`` words, and their sets of shingles
    (``shingle_words`` consecutive words) have a Jaccard similarity of at least ``similarity``. A
    position is a candidate if ``min_agreeing`` of ``hash_functions`` min-hashes also occur in
    earlier documents. For an exact duplicate they all do; with the defaults, candidate recall is
    99% for a minimum-length passage exactly at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 8
    min_agreeing: int = 4

    def __post_init__(self):
        if (
            self.min_words <= self.shingle_words
            or self.min_agreeing > self.hash_functions
        ):
            raise ValueError(
                "a passage must exceed a shingle, and enough hashes be able to agree"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def max_gap(self) -> float:
        """The maximum distance between shared shingles for the words between to count as matched."""
        return self.shingle_words + (1 - self.similarity) * self.width

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each compact window's min-hash, and the first and last start word of a
        minimum-length passage with that min-hash. Ranges from one hash function do not overlap.
        """
        shingle_starts, shingles = words.ngrams(self.shingle_words)
        bounds = np.searchsorted(shingle_starts, words.bounds)
        results = []
        for multiplier in odd_multipliers(self.hash_functions):
            hashes = shingles * multiplier
            starts, roots, stops = find_wide_subtrees(hashes, bounds, self.width)
            first_starts = shingle_starts[np.maximum(starts, roots - self.width + 1)]
            last_starts = shingle_starts[np.minimum(roots, stops - self.width)]
            run_offsets = run_starts(hashes[roots], words.rows[first_starts])
            last_starts = np.maximum.reduceat(last_starts, run_offsets)
            results.append(
                (hashes[roots[run_offsets]], first_starts[run_offsets], last_starts)
            )
        return tuple(map(np.concatenate, zip(*results)))

    def matches(self, query: np.ndarray, candidate: np.ndarray) -> Iterator[tuple]:
        """Yield, for each matched segment, its start and stop in ``query``, those of the whole
        passage in ``query`` and in ``candidate``, and the passage's similarity.

        Both inputs are shingle sequences. A passage begins and ends with a shared shingle, and long
        unmatched gaps divide it into segments of any length. A span that fails the similarity check
        is split at its widest gap.
        """
        if len(query) >= self.width and np.array_equal(query, candidate):
            yield 0, len(query), 0, len(query), 0, len(query), 1.0
            return
        is_shared = _is_member(query, distinct(candidate))
        padded = np.concatenate([[False], is_shared, [False]])
        edges = np.flatnonzero(padded[1:] != padded[:-1]).tolist()
        starts, stops = edges[::2], edges[1::2]
        gaps = [start - stop for start, stop in zip(starts[1:], stops)]
        unshared = query[~is_shared]
        n_duplicates = len(unshared) - len(set(unshared.tolist()))
        pending = [(0, len(gaps))] if edges else []
        while pending:
            first, last = pending.pop()
            start, stop, span_gaps = starts[first], stops[last], gaps[first:last]
            if stop - start < self.width:
                continue
            # Similarity is highest for a source that contains only the shared shingles.
            upper_bound = (stop - start - sum(span_gaps)) / (
                stop - start - min(n_duplicates, sum(span_gaps))
            )
            could_pass = upper_bound + _EPSILON >= self.similarity
            if could_pass and (source := self.source(query[start:stop], candidate)):
                ends = [
                    run
                    for run, gap in enumerate(span_gaps, first)
                    if gap + 1 > self.max_gap
                ]
                for prev_end, end in zip([first - 1, *ends], [*ends, last]):
                    yield starts[prev_end + 1], stops[end], start, stop, *source
            elif span_gaps:
                widest_gap = max(span_gaps)
                split_points = [
                    run for run, gap in enumerate(span_gaps, first) if gap == widest_gap
                ]
                middle = split_points[len(split_points) // 2]
                pending += [(first, middle), (middle + 1, last)]

    def probes(
        self, query: np.ndarray, doc_freqs: np.ndarray, retained: np.ndarray
    ) -> np.ndarray:
        """Return ``query`` positions of which a text must share one to match a ``retained`` shingle.

        ``doc_freqs`` counts the texts containing each shingle, and is zero if no source has it. The
        most frequent shingles are skipped as long as they cannot produce such a match by themselves.
        """
        by_frequency = np.argsort(-doc_freqs, kind="stable")[
            : np.count_nonzero(doc_freqs)
        ]
        if len(by_frequency) < 2 or np.ptp(by_frequency) + 1 < self.width:
            return by_frequency[:0]
        is_first = np.zeros(len(query), dtype=bool)
        is_first[np.unique(query, return_index=True)[1]] = True

        def prefix_could_match(last: int) -> bool:
            return self._could_match(
                np.sort(by_frequency[: last + 1]), is_first, retained
            )

        if not prefix_could_match(len(by_frequency) - 1):
            return by_frequency[:0]
        return by_frequency[
            bisect_left(range(len(by_frequency)), True, key=prefix_could_match) :
        ]

    def _could_match(
        self, shared: np.ndarray, is_first: np.ndarray, retained: np.ndarray
    ) -> bool:
        """Check whether a text with at most the ``shared`` positions could match a ``retained`` one.

        Other shingles are penalised only at their first occurrence, so false positives are possible.
        """
        spans = np.diff(shared, append=shared[-1] + 1)
        matched = concat_ranges(shared, np.where(spans <= self.max_gap, spans, 1))
        new_matches = np.append(-1, matched[retained[matched]])
        weights = np.where(is_first, -self.similarity, 0.0)
        weights[shared] = 1 - self.similarity + _EPSILON
        prefix_sums = np.append(0, np.cumsum(weights))
        last_matches = new_matches[np.searchsorted(new_matches, shared, "right") - 1]
        starts = np.searchsorted(
            shared, np.minimum(last_matches, shared - self.width + 1), "right"
        )
        running_min = np.minimum.accumulate(np.append(np.inf, prefix_sums[shared]))
        return bool((prefix_sums[shared + 1] >= running_min[starts]).any())

    def source(
        self, query: np.ndarray, candidate: np.ndarray
    ) -> tuple[int, int, float] | None:
        """Find the passage of ``candidate`` that maximises shared minus unshared shingles.

        Return its start, stop and Jaccard similarity, or None if no passage is long enough or the
        similarity is below the threshold.
        """
        if len(candidate) < self.width:
            return None
        query_set = distinct(query)
        prefix_sums = segment_offsets(np.where(_is_member(candidate, query_set), 1, -1))
        last_start = int(
            np.argmax(
                prefix_sums[self.width :]
                - np.minimum.accumulate(prefix_sums[: -self.width])
            )
        )
        start = last_start - int(np.argmin(prefix_sums[last_start::-1]))
        stop = last_start + self.width
        candidate_set = distinct(candidate[start:stop])
        n_shared = _is_member(candidate_set, query_set).sum()
        similarity = n_shared / (len(query_set) + len(candidate_set) - n_shared)
        return (start, stop, similarity) if similarity >= self.similarity else None


def _is_member(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
