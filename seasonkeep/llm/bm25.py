"""BM25 inverted index over a single shard, weighted by corpus-wide statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seasonkeep.llm.arrays import count_pairs, concat_ranges, run_starts
from seasonkeep.llm.words import PUNCTUATION_AND_WHITESPACE, Words

TERM_BITS = 20
# Terms found in more than this fraction of a shard's documents are faster to sum as dense rows.
_DENSE_FRACTION = 1 / 16


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``TERM_BITS``-bit term hashes, flattened in order, and the term count per text."""
    words = Words(texts, PUNCTUATION_AND_WHITESPACE)
    return (words.hashes >> (64 - TERM_BITS)).astype(np.int32), words.counts


@dataclass(frozen=True)
class Bm25Params:
    """Standard BM25 parameters ``k1`` and ``b``. Queries use all terms of the query document."""

    k1: float = 1.2
    b: float = 0.75


@dataclass(frozen=True)
class TermStatistics:
    """Corpus-wide BM25 statistics: IDF per term and mean document length."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, n_docs: float, n_terms: float
    ) -> "TermStatistics":
        """Compute the statistics from document frequencies and total document and term counts."""
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(n_terms, 1) / max(n_docs, 1))


class ShardIndex:
    """Inverted index for one shard, built from the output of ``hash_terms``."""

    def __init__(
        self,
        terms: np.ndarray,
        doc_lengths: np.ndarray,
        corpus: TermStatistics,
        bm25: Bm25Params,
    ):
        self._size = len(doc_lengths)
        doc_indices = np.arange(self._size, dtype=np.min_scalar_type(self._size))
        terms, self._docs, term_freqs = count_pairs(
            terms, np.repeat(doc_indices, doc_lengths)
        )
        length_norm = bm25.k1 * (1 - bm25.b + bm25.b * doc_lengths / corpus.mean_length)
        self._weights = (
            corpus.idf[terms]
            * term_freqs
            * (bm25.k1 + 1)
            / (term_freqs + length_norm[self._docs])
        )
        self._list_starts = run_starts(terms)
        self._list_sizes = np.diff(self._list_starts, append=len(terms))
        self._lists = np.repeat(np.arange(len(self._list_sizes)), self._list_sizes)

        is_dense = self._list_sizes > max(1, _DENSE_FRACTION * self._size)
        self._dense_rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), self._size), dtype=np.float32)
        dense_mask = is_dense[self._lists]
        dense_rows = self._dense_rows[self._lists[dense_mask]]
        self._dense[dense_rows, self._docs[dense_mask]] = self._weights[dense_mask]

        # Forward index for queries: each document's postings for terms found in multiple documents.
        shared_postings = np.flatnonzero(self._list_sizes[self._lists] > 1)
        self._by_doc = shared_postings[
            np.argsort(doc_indices[self._docs[shared_postings]], kind="stable")
        ]
        self._doc_bounds = np.searchsorted(
            self._docs[self._by_doc], np.arange(self._size + 1)
        )

    def scores(self, query_idx: int) -> np.ndarray:
        """Return BM25 scores for all shard documents, using document ``query_idx`` as the query."""
        query_postings = self._by_doc[
            self._doc_bounds[query_idx] : self._doc_bounds[query_idx + 1]
        ]
        list_ids = self._lists[query_postings]
        dense_rows = self._dense_rows[list_ids]
        postings = concat_ranges(
            self._list_starts[list_ids[dense_rows < 0]],
            self._list_sizes[list_ids[dense_rows < 0]],
        )
        sparse_scores = np.bincount(
            self._docs[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)
