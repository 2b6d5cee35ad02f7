"""MinHash sketches of shingle sets, with pruning and exact verification of candidate pairs.

Pruning uses the BayesLSH-Lite sequential test, from Satuluri and Parthasarathy, "Bayesian Locality
Sensitive Hashing for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from seasonkeep.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    distinct,
    odd_multipliers,
    mix64,
)
from seasonkeep.llm.words import Words, hash_ngrams

_POSTERIOR_GRID = 4000


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with a configurable similarity threshold and false negative rate.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent. ``miss_probability`` determines the number of LSH
    bands: it bounds the probability that a pair exactly at the threshold shares no band. It is also
    the posterior below which a candidate is pruned. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch_hashes: int = 32
    batches: int = 8

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie between 0 and 100, miss_probability between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands, each with ``band_rows`` min-hashes."""
        band_match_prob = (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_probability) / math.log1p(-band_match_prob))

    @cached_property
    def min_matches(self) -> list[int]:
        """The cumulative matches needed to avoid pruning after each batch, with a uniform prior."""
        similarity = (np.arange(_POSTERIOR_GRID) + 0.5) / _POSTERIOR_GRID
        # Signatures keep one byte per min-hash, so different hashes collide with probability 1/256.
        match_prob = similarity + (1 - similarity) / 256
        thresholds = []
        for n_hashes in self.batch_hashes * np.arange(1, self.batches + 1):
            matches = np.arange(n_hashes + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_hashes - matches
            ) * np.log1p(-match_prob)
            density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = density[:, 100 * similarity >= self.percent].sum(
                axis=1
            ) / density.sum(axis=1)
            thresholds.append(int(np.argmax(posterior >= self.miss_probability)))
        return thresholds

    def sketch(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[bytes], list[bytes], pa.Array]:
        """Return each text's shingle set size, 128-bit set digest, signature and LSH buckets.

        Signatures and buckets use separate hash functions, so sharing a bucket does not bias the
        sequential test. Neither is meaningful for an empty set.
        """
        shingle_sets = self._hashed_sets(Words(texts))
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        n_band_hashes = self.bands * self.band_rows
        multipliers = odd_multipliers(
            n_band_hashes + self.batches * self.batch_hashes
        ).astype(np.uint32)
        hashes = np.concatenate(shingle_sets).astype(np.uint32)
        nonempty_rows = np.flatnonzero(sizes)
        starts = segment_offsets(sizes)[nonempty_rows]
        min_hashes = np.zeros((len(shingle_sets), len(multipliers)), dtype=np.uint64)
        for hash_index, multiplier in enumerate(multipliers):
            min_hashes[nonempty_rows, hash_index] = np.minimum.reduceat(
                hashes * multiplier, starts
            )

        min_hashes = mix64(
            min_hashes + np.arange(len(multipliers), dtype=np.uint64) * GOLDEN_GAMMA
        )
        band_hashes = min_hashes[:, :n_band_hashes].ravel()
        buckets = hash_ngrams(
            band_hashes, np.arange(0, len(band_hashes), self.band_rows), self.band_rows
        )
        return (
            sizes,
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
            [
                signature.tobytes()
                for signature in min_hashes[:, n_band_hashes:].astype(np.uint8)
            ],
            pa.ListArray.from_arrays(
                self.bands * np.arange(len(shingle_sets) + 1), buckets.view(np.int64)
            ),
        )

    def plausible_pairs(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs whose ``signatures`` pass every batch of the sequential test."""
        matches = np.zeros(len(left), dtype=np.int64)
        for batch, threshold in zip(
            np.hsplit(signatures, self.batches), self.min_matches
        ):
            matches += (batch[left] == batch[right]).sum(axis=1)
            passed = matches >= threshold
            left = left[passed]
            right = right[passed]
            matches = matches[passed]
        return left, right

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the unhashed shingle set. A text shorter than a shingle forms a single shingle."""
        words = text.lower().split()
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(size)))))

    def are_linked(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check the exact Jaccard similarity against the threshold, using integer arithmetic."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _hashed_sets(self, words: Words) -> list[np.ndarray]:
        starts, hashes = words.ngrams(self.shingle_words)
        shingle_sets = list(
            map(distinct, np.split(hashes, np.searchsorted(starts, words.bounds[1:-1])))
        )
        for row in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            shingle_sets[row] = hash_ngrams(
                words.hashes, words.bounds[[row]], words.counts[row]
            )
        return shingle_sets
