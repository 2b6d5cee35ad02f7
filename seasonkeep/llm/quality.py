"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

The features also include n-grams of *word shapes*: case, digits, punctuation, and whether a word
repeats the previous one. Shapes help the model generalize to vocabulary unseen in training.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col

from seasonkeep.llm.arrays import GOLDEN_GAMMA, SparseRows, count_pairs, mix64
from seasonkeep.llm.corpus import doc_key, lookup_texts, uniform_hash
from seasonkeep.llm.ftrl import Ftrl, fit, margins_to_probabilities
from seasonkeep.llm.tasks import with_text_columns
from seasonkeep.llm.words import Words
from seasonkeep.sources.scratch import stored

# Maps bytes to character classes. Non-ASCII bytes count as lowercase; each symbol is its own class.
_BYTE_KINDS = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"9" * 10 + b"a" * 128,
)
_LENGTH_CLASSES = 8
_VARIETY_CLASSES = 5


@dataclass(frozen=True)
class WordFeatures:
    """Hashes word and word-shape n-grams of up to ``max_words`` words into ``2 ** bits`` columns.

    Each value is the square root of the n-gram's relative frequency, so scores do not scale with
    text length. Extra columns encode the intercept, a length bucket and a lexical diversity bucket.
    """

    max_words: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        """The number of feature columns."""
        return 2**self.bits + 1 + _LENGTH_CLASSES + _VARIETY_CLASSES

    def __call__(self, texts: pa.Array) -> SparseRows:
        words = Words(texts)
        ngrams = [
            words.ngrams(size, token_hashes)
            for token_hashes in (words.hashes, _hash_word_shapes(words))
            for size in range(1, self.max_words + 1)
        ]
        first_word_idx, hashes = map(np.concatenate, zip(*ngrams))
        rows, columns, counts = count_pairs(
            words.rows[first_word_idx], hashes >> (64 - self.bits)
        )
        values = np.sqrt(counts / words.counts[rows])

        all_rows = np.arange(len(texts))
        diversity = np.bincount(rows, minlength=len(texts)) / (
            self.max_words * words.counts + 1
        )
        extra_features = [
            np.zeros(len(texts)),
            1 + np.minimum(np.log2(words.counts + 1), _LENGTH_CLASSES - 1),
            1
            + _LENGTH_CLASSES
            + np.minimum(_VARIETY_CLASSES * diversity, _VARIETY_CLASSES - 1),
        ]
        extra_rows = np.repeat(all_rows, len(extra_features))
        extra_columns = (
            2**self.bits + np.stack(extra_features, axis=1).astype(np.int64).ravel()
        )
        insert_idx = np.searchsorted(rows, extra_rows)
        return SparseRows(
            len(texts),
            np.insert(rows, insert_idx, extra_rows),
            np.insert(columns, insert_idx, extra_columns),
            np.insert(values, insert_idx, 1 / len(extra_features)),
        )


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last byte, plus a repeat flag."""
    char_classes = np.frombuffer(words.original.translate(_BYTE_KINDS), dtype=np.uint8)
    shapes = np.zeros(len(words.starts), dtype=np.uint64)
    shapes[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    for offsets in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | char_classes[offsets]
    return mix64(shapes * GOLDEN_GAMMA)


@dataclass(frozen=True)
class QualityModel:
    """The fitted classifier."""

    features: WordFeatures
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return margins_to_probabilities(self.features(texts).dot(self.weights))[:, 0]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    features: WordFeatures = WordFeatures(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit a model of ``labels.quality`` on a hash-based sample of at most ``max_rows`` documents.

    Labels other than 0 and 1 are ignored, as are those whose ``doc_id`` is null or matches no
    document. Multiple labels for an id are averaged. With no labels, every text scores 0.5.
    """
    target = array(avg("quality")).alias("target")
    targets = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(target)
    labelled = (
        docs.select("doc_id", doc_key().alias("doc")).distinct().join(targets, "doc_id")
    )
    labelled = stored(labelled.select("doc", "target"), "labelled")
    sample_key = uniform_hash("doc", "quality")
    # Downsample first so the top-k input stays small regardless of the number of labelled rows.
    downsampled = labelled.filter(sample_key * labelled.count() < 2 * max_rows + 100)
    train_sample = stored(downsampled.orderBy(sample_key).limit(max_rows), "chosen")
    examples = lookup_texts(docs, train_sample).join(broadcast(train_sample), "doc")
    return QualityModel(
        features, fit(examples, features, (features.size, 1), optimizer)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) to ``docs``.

    The score depends only on the full text; null is treated as an empty string. Rows are scored
    independently, regardless of id. Other columns pass through; empty input gives empty output.
    """
    scored = with_text_columns(
        docs, lambda texts: [model.scores(texts)], "score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
