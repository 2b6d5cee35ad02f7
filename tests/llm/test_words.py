import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonkeep.llm.tasks import sum_over_partitions, iter_text_blocks
from seasonkeep.llm.words import PUNCTUATION_AND_WHITESPACE, Words

FRAGMENTS = [*"aB é\n\x0b\x00,_ ", "12345678", "x" * 60]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_split_without_hash_collisions(texts):
    block = Words(pa.array(texts))
    expected = [
        (n, word)
        for n, text in enumerate(texts)
        for word in text.encode().lower().split()
    ]
    tokens = block.strings.to_pylist()
    assert list(zip(block.rows, tokens)) == expected
    assert (
        len(set(zip(tokens, block.hashes)))
        == len(set(tokens))
        == len(set(block.hashes))
    )

    alphanumeric = re.findall(rb"[a-z0-9\x80-\xff]+", " ".join(texts).encode().lower())
    assert (
        Words(pa.array(texts), PUNCTUATION_AND_WHITESPACE).strings.to_pylist()
        == alphanumeric
    )


def test_blocks_are_bounded_without_splitting_texts():
    batch = pa.record_batch(
        {"text": ["a" * 1000] * 3000 + ["b" * 5_000_000] + [""] * 20_000}
    )
    blocks = list(iter_text_blocks([batch, batch.slice(0, 0)]))
    assert pa.concat_batches(blocks) == batch
    assert max(block.num_rows for block in blocks) <= 4096


def test_sums_vectors_across_partitions(spark):
    def compute_histogram(batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        return np.bincount(ids % 5000 * 3, minlength=30_000)

    total = sum_over_partitions(
        spark.range(20_000, numPartitions=7), compute_histogram, 30_000
    )
    assert total.tolist() == [4, 0, 0] * 5000 + [0] * 15_000
