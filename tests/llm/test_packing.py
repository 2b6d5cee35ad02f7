import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seasonkeep.llm import queries, tokenizing
from seasonkeep.llm.bm25 import (
    TERM_BITS,
    Bm25Params,
    ShardIndex,
    TermStatistics,
    hash_terms,
)
from seasonkeep.llm.packing import (
    PackingConfig,
    assemble_sequences,
    fill_windows,
    pack_documents,
)
from seasonkeep.llm.tokenizing import WordwiseTokenizer, read_vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [*"ab1.'é你😀 \n\t\x00\x1c\x85  　", " ", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise(tokenizer_path):
    return WordwiseTokenizer(read_vocabulary(tokenizer_path))


def sequence_lengths(pieces) -> list[int]:
    """Return the sorted sequence lengths, asserting that no sequence has gaps or overlaps."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def test_query_assigns_every_token_to_exactly_one_piece(spark, small_dir, encode):
    pieces = queries.retrieval_packing(spark, small_dir).collect()
    docs = queries.read_corpus_table(spark, small_dir).collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*encode(doc.text), 1], dtype="<u4") for doc in docs
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert set(sequence_lengths(pieces)[1:]) == {2048}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_wordwise_encoding_matches_full_text_encoding(wordwise, encode, texts):
    encoded = wordwise.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [encode(text) for text in texts]


def test_full_word_cache_does_not_affect_encoding(wordwise, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 30)
    for text in (generate_text(0, 50), generate_text(1, 50), generate_text(0, 80)):
        assert wordwise.encode([text.encode()])[0].tolist() == encode(text)


def test_rejects_non_byte_level_vocabulary(tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(
            os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json")
        )


def test_index_scores_match_bm25_formula():
    texts = ["a b b c", "b c c c d", "", "d e", "A, a e"]
    bags = [Counter(text.lower().replace(",", "").split()) for text in texts]
    terms, lengths = hash_terms(pa.array(texts))
    doc_freqs = Counter(word for bag in bags for word in bag)
    counts = np.zeros(2**TERM_BITS)
    counts[hash_terms(pa.array(list(doc_freqs)))[0]] = list(doc_freqs.values())
    index = ShardIndex(terms, lengths, TermStatistics.of(counts, 5, 14), Bm25Params())

    def score(word, bag):
        idf = math.log(1 + (5 - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
        return (
            idf
            * bag[word]
            * 2.2
            / (bag[word] + 1.2 * (0.25 + 0.75 * bag.total() / 2.8))
        )

    for seed, query in enumerate(bags):
        expected = [sum(score(word, bag) for word in query) for bag in bags]
        assert index.scores(seed) == pytest.approx(expected)


@pytest.mark.parametrize("unrelated", [0, 100])
def test_bm25_query_uses_all_terms_of_seed_document(unrelated):
    high_tf_terms = generate_text(0, 32).split()
    low_tf_text = generate_text(1, 60)
    texts = [
        " ".join([*high_tf_terms * 3, low_tf_text]),
        " ".join(high_tf_terms[:16]),
        " ".join(high_tf_terms[16:]),
        low_tf_text,
    ]
    texts += [generate_text(2 + n, 40) for n in range(unrelated)]
    terms, lengths = hash_terms(pa.array(texts))
    statistics = TermStatistics(np.ones(2**TERM_BITS), mean_length=60)
    scores = ShardIndex(terms, lengths, statistics, Bm25Params()).scores(0)
    assert scores[3] == pytest.approx(60) and scores[3] == scores[1:].max()


def test_packs_best_unused_neighbour_and_seeds_next_window_with_overflow():
    scores = np.array(
        [[9, 0, 1, 5], [0, 9, 0, 0], [1, 0, 9, 2], [5, 0, 2, 9]], dtype=float
    )
    assert list(fill_windows([3, 2, 1, 8], lambda seed: scores[seed], 5)) == [
        (0, 0, 3, 0, 0),
        (3, 0, 2, 0, 3),
        (3, 2, 5, 1, 0),
        (3, 7, 1, 2, 0),
        (2, 0, 1, 2, 1),
        (1, 0, 2, 2, 2),
    ]


def test_documents_on_same_topic_share_a_sequence(spark, tokenizer_path):
    topics = ["ski snow lift", "bread flour oven", "ship sail wind", "tax law court"]
    rows = [(n, f"the {topics[n % 4]}") for n in range(24)]
    pieces = pack_documents(
        corpus(spark, rows), tokenizer_path, PackingConfig(window=30)
    ).collect()
    assert len({(piece.sequence_id, piece.doc_id % 4) for piece in pieces}) == 4


def test_duplicates_are_spread_across_shards_regardless_of_input_layout(
    spark, tokenizer_path
):
    rows = [(n, generate_text(n if n % 3 else 0, 20)) for n in range(300)]
    config = PackingConfig(window=64, shard_bytes=20_000)
    pieces = pack_documents(corpus(spark, rows), tokenizer_path, config)
    assert_same_rows(
        pieces, pack_documents(corpus(spark, rows[::-1], 5), tokenizer_path, config)
    )
    shard_sizes = Counter(
        piece.sequence_id >> 32 for piece in pieces.filter("start = 0").collect()
    )
    assert len(shard_sizes) >= 7 and max(shard_sizes.values()) < 70


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer_path, encode):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(corpus(spark, rows))
    pieces = pack_documents(
        docs, tokenizer_path, PackingConfig(end_id=50256, shard_bytes=100_000)
    )
    assert max(sequence_lengths(pieces.drop("ids").collect())) == 2048
    tokens_by_shard = defaultdict(list)
    for sequence in sorted(assemble_sequences(pieces, pad_id=7).collect()):
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (2048 - n_tokens)
        )
        tokens_by_shard[sequence.sequence_id >> 32] += ids[:n_tokens]
    all_tokens = np.concatenate(list(tokens_by_shard.values()))
    unpacked = np.split(all_tokens, np.flatnonzero(all_tokens == 50256)[:-1] + 1)
    assert sorted(ids[:-1].tolist() for ids in unpacked) == sorted(
        encode(text) for _, text in rows
    )


def test_empty_table_and_null_text(spark, tokenizer_path):
    assert pack_documents(corpus(spark, []), tokenizer_path).collect() == []
    pieces = pack_documents(corpus(spark, [(1, None)]), tokenizer_path).collect()
    assert pieces == [(1, 0, 1, 1, 0, 0, b"\x01\0\0\0")]
