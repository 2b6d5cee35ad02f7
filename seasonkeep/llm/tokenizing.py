"""Token ids from a byte-level BPE vocabulary, encoding each distinct word only once."""

import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seasonkeep.llm.arrays import segment_offsets, concat_ranges

_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 256

_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_ENDS_LETTERS = bytes(byte < 128 and not _IS_LETTER[byte] for byte in range(256))
# Beyond ASCII, white space begins with one of the bytes C2, E1, E2 and E3.
_IS_VISIBLE = bytes(
    byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


def read_vocabulary(path: str) -> str:
    """The contents of a ``tokenizers`` file, which tasks then need not be able to open."""
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    settings = json.loads(vocabulary)
    splitter = settings["pre_tokenizer"] or {}
    is_plain = splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    has_extras = settings["normalizer"] or not all(
        t["special"] for t in settings["added_tokens"]
    )
    if splitter.get("type") != "ByteLevel" or not is_plain or has_extras:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return vocabulary


class WordwiseTokenizer:
    """Gives the ids that ``tokenizers`` gives for whole texts, several times faster.

    Byte-level BPE first splits a text by a fixed pattern and never merges across the splits. Texts
    are cut at places where that pattern is sure to split, and the ids of a bounded number of the
    resulting words are remembered. The spelling of a special token is ordinary text.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spellings = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(spellings.values()) + 1, dtype=np.int64)
        self._token_bytes[list(spellings.values())] = list(map(len, spellings))
        self._words = pa.array([], pa.large_string())
        self._bounds = np.zeros(1, dtype=np.int64)
        self._ids = np.zeros(0, dtype="<u4")

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
        words, text_bounds = _split_into_words(texts)
        numbered = pa.concat_arrays([self._words, words]).dictionary_encode()
        pa.default_memory_pool().release_unused()  # Or Arrow holds on to its hash table's memory.
        numbers = numbered.indices.to_numpy()[len(self._words) :]
        self._learn(numbered.dictionary[len(self._words) :])
        sizes = np.diff(self._bounds)
        ids = [
            self._ids[concat_ranges(self._bounds[text], sizes[text])]
            for text in np.split(numbers, text_bounds[1:-1])
        ]
        # The words met first are the common ones.
        self._words = numbered.dictionary[:_REMEMBERED_WORDS]
        self._bounds = self._bounds[: len(self._words) + 1]
        self._ids = self._ids[: self._bounds[-1]]
        return ids

    def _learn(self, words: pa.Array) -> None:
        spelled = words.to_numpy(zero_copy_only=False).tolist()
        encodings = (
            self._tokenizer.encode_batch_fast(
                [spelled[start : start + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids
            for start in range(0, len(spelled), _WORDS_PER_CALL)
        )
        ids = np.fromiter(itertools.chain.from_iterable(encodings), dtype="<u4")
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        ends = np.searchsorted(segment_offsets(self._token_bytes[ids]), word_ends)
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Cut before a space that precedes something visible, and where ASCII letters plainly end."""
    data = b"".join(texts)

    def where(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), dtype=bool)

    is_cut = np.zeros(len(data) + 1, dtype=bool)
    is_cut[:-2] = (np.frombuffer(data, dtype=np.uint8)[:-1] == ord(" ")) & where(
        _IS_VISIBLE
    )[1:]
    is_cut[1:-1] |= where(_IS_LETTER)[:-1] & where(_ENDS_LETTERS)[1:]
    text_starts = segment_offsets(list(map(len, texts)))
    is_cut[text_starts] = True
    cuts = np.flatnonzero(is_cut)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers)
    return words, np.searchsorted(cuts, text_starts)
