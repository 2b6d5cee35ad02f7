"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by FTRL with an elastic-net penalty, which leaves most of them at zero.
Probabilities are calibrated by temperature scaling on held-out documents.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, transform, when

from seasonkeep.functions.expressions import string_array_literal
from seasonkeep.llm.arrays import SparseRows, count_pairs
from seasonkeep.llm.corpus import (
    doc_key,
    salted_join,
    lookup_texts,
    uniform_hash,
    text_or_empty,
)
from seasonkeep.llm.ftrl import Ftrl, fit, margins_to_probabilities
from seasonkeep.llm.tasks import (
    Batches,
    Columns,
    map_blocks,
    sum_over_partitions,
    iter_text_blocks,
    with_text_columns,
)
from seasonkeep.sources.scratch import stored

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class CharacterFeatures:
    """Lower-cased n-grams of up to ``max_chars`` code points, hashed into ``2 ** bits`` columns."""

    max_chars: int = 3
    bits: int = 17

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count n-grams as (row, column, count) arrays, padding each text with a space at each end."""
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), dtype=np.uint32
        )
        row_ids = np.repeat(
            np.arange(len(padded), dtype=np.uint32), list(map(len, padded))
        )
        rows, columns = [], []
        hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
        for offset in range(self.max_chars):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
            ) * _HASH_MULTIPLIER
            within_text = row_ids[: len(hashes)] == row_ids[offset:]
            rows.append(row_ids[offset:][within_text])
            columns.append(hashes[within_text] >> (32 - self.bits))
        return count_pairs(np.concatenate(rows), np.concatenate(columns))

    def tf_idf(self, idf: np.ndarray, texts: pa.Array) -> SparseRows:
        """Compute L2-normalised TF-IDF vectors with logarithmic term frequency."""
        rows, columns, counts = self.counts(texts)
        values = (1 + np.log(counts)) * idf[columns]
        norms = np.sqrt(np.bincount(rows, values**2))
        return SparseRows(len(texts), rows, columns, values / norms[rows])


@dataclass(frozen=True)
class LanguageIdentifier:
    """The fitted classifier; ``weights`` has a column for each of ``languages``."""

    languages: list[str]
    features: CharacterFeatures
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated logit for each text and language."""
        return self.features.tf_idf(self.idf, texts).dot(self.weights)

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language and its calibrated probability for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = margins_to_probabilities(self.margins(texts) / self.temperature)
        return pa.array(self.languages).take(probs.argmax(axis=1)), probs.max(axis=1)


def train_language_identifier(
    docs: DataFrame,
    max_rows_per_language: int = 4000,
    features: CharacterFeatures = CharacterFeatures(),
    ftrl: Ftrl = Ftrl(),
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    Document frequencies are computed over all remaining rows. Up to ``max_rows_per_language``
    documents per language are sampled by hash; every fifth is held out to fit the temperature, and
    the rest are used to fit the weights. A document with two labels is an example of both.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    idf = _inverse_document_frequencies(labelled.select("text"), features)
    sampled = _sample_per_language(labelled, max_rows_per_language)
    languages = sorted(row.lang for row in sampled.select("lang").distinct().collect())
    if not languages:
        return LanguageIdentifier(languages, features, idf, np.zeros((len(idf), 0)))

    target = transform(
        string_array_literal(languages),
        lambda name: (name == col("lang")).cast("double"),
    )
    examples = (
        lookup_texts(labelled, sampled)
        .join(sampled, "doc")
        .withColumn("target", target)
    )
    is_holdout = col("rank") % _CALIBRATE_EVERY == 0
    shape = (len(idf), len(languages))
    weights = fit(
        examples.filter(~is_holdout), partial(features.tf_idf, idf), shape, ftrl
    )
    return _calibrate(
        LanguageIdentifier(languages, features, idf, weights),
        examples.filter(is_holdout),
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability, ``score``, to ``docs``.

    Predictions use only the text, without truncation. A text that is null or has no letters gets
    ``und`` and score 0, as does every text if the model has no languages. Ties go to the first
    language in sorted order. Rows are scored independently, other columns pass through, and empty
    input returns no rows.
    """
    predicted = with_text_columns(docs, model.predict, "lang_pred string, score double")
    return predicted.withColumns(
        {
            "lang_pred": when(_has_letter(), col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(_has_letter(), col("score")).otherwise(0.0),
        }
    )


def fit_temperature(margins: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy on held-out examples.

    As in Platt scaling, labels are smoothed with a pseudo-count of one error, so that a perfectly
    classified sample does not drive the temperature to zero.
    """
    smoothing = 1 / (len(targets) + 2)
    smoothed = (1 - smoothing) * targets + smoothing / targets.shape[1]
    losses = [
        -(
            smoothed * np.log(margins_to_probabilities(margins / temperature) + 1e-300)
        ).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _inverse_document_frequencies(
    texts: DataFrame, features: CharacterFeatures
) -> np.ndarray:
    n_features = 2**features.bits

    def count_doc_freqs(batches: Batches) -> np.ndarray:
        counts = np.zeros(n_features + 1)
        for block in iter_text_blocks(batches):
            np.add.at(counts, features.counts(block["text"])[1], 1.0)
            counts[n_features] += block.num_rows
        return counts

    counts = sum_over_partitions(texts, count_doc_freqs, n_features + 1)
    return 1 + np.log((1 + counts[n_features]) / (1 + counts[:n_features]))


def _sample_per_language(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc``, ``lang`` and ``rank`` for up to ``max_rows`` documents per language.

    Each language is downsampled first to bound the size of its window partition.
    """
    keys = stored(
        labelled.select(doc_key().alias("doc"), "lang").distinct(), "labelled"
    )
    sample_key = uniform_hash("doc", "language")
    downsampled = salted_join(keys, keys.groupBy("lang").count(), "lang").filter(
        sample_key * col("count") < 2 * max_rows + 100
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "doc"))
    ranked = downsampled.select("doc", "lang", rank.alias("rank"))
    return stored(ranked.filter(col("rank") <= max_rows), "chosen")


def _calibrate(model: LanguageIdentifier, examples: DataFrame) -> LanguageIdentifier:
    scored = map_blocks(
        examples.select("text", "target"),
        lambda block: [list(model.margins(block["text"])), block["target"]],
        "margins array<double>, target array<double>",
    ).toArrow()
    if not scored.num_rows:
        return model
    margins, targets = (np.array(column.to_pylist()) for column in scored.columns)
    return replace(model, temperature=fit_temperature(margins, targets))
