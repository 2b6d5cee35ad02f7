"""Vectorised word splitting and hashing for a block of texts, without a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from seasonkeep.llm.arrays import GOLDEN_GAMMA, segment_offsets, mix64
from seasonkeep.llm.corpus import ASCII_WHITESPACE

PUNCTUATION_AND_WHITESPACE = "".join(
    char for char in map(chr, range(128)) if not char.isalnum()
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_LONG_WORD_BYTES = 64


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


class Words:
    """A block of texts split into words on ``separators``, which must be ASCII and include a space.

    Words are indexed across the whole block. Text ``i`` has words ``bounds[i]`` up to
    ``bounds[i + 1]``, and word ``j`` is ``data[starts[j]:ends[j]]``. A-Z are lower-cased, except
    in ``original``.
    """

    def __init__(self, texts: pa.Array, separators: str = ASCII_WHITESPACE):
        encoded_texts = text_bytes(texts)
        # Pad the buffer so that an eight-byte read from any offset in a word stays in bounds.
        self.original = b" ".join([b"", *encoded_texts, b" " * 8])
        self.data = self.original.lower()
        is_word_byte = bytes(chr(byte) not in separators for byte in range(256))
        self._inside = np.frombuffer(self.data.translate(is_word_byte), dtype=bool)
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.text_starts = 1 + segment_offsets(
            [len(text) + 1 for text in encoded_texts]
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, dtype=np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(segment_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.ends - self.starts
        hashes = mix64(
            sizes.astype(np.uint64) * GOLDEN_GAMMA ^ self.load(self.starts, sizes)
        )
        remaining = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = self.load(
                self.starts[remaining] + offset, sizes[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunk)
            remaining = remaining[sizes[remaining] > offset + 8]
        for i in remaining:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def load(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read ``sizes`` bytes (at most eight) from each offset in ``data`` as an integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[offsets] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def ngrams(
        self, size: int, symbols: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``size`` words within a single text.

        ``symbols`` optionally supplies a 64-bit value per word to hash instead of the word itself.
        """
        symbols = self.hashes if symbols is None else symbols
        count = max(0, len(symbols) - size + 1)
        starts = np.flatnonzero(self.rows[:count] == self.rows[size - 1 :])
        return starts, hash_ngrams(symbols, starts, size)


def hash_ngrams(symbols: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of the ``size`` symbols at each of ``starts``."""
    combined = np.full(len(starts), size, dtype=np.uint64)
    for offset in range(size):
        combined = combined * GOLDEN_GAMMA + symbols[offset:][starts]
    return mix64(combined)
