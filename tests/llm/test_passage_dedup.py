import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from seasonkeep.llm import passage_dedup, queries, source_block
from seasonkeep.llm.arrays import odd_multipliers
from seasonkeep.llm.compact_windows import PassageMatchConfig
from seasonkeep.llm.corpus import keyed_texts
from seasonkeep.llm.passage_dedup import drop_repeated_passages, find_repeated_passages
from seasonkeep.llm.words import Words
from seasonkeep.sources import filesystem
from seasonkeep.sources.scratch import get_checkpoint_dir, stored
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
    words,
)


def word_ngrams(text: bytes, size: int) -> list[tuple]:
    tokens = text.lower().split()
    return list(zip(*(tokens[offset:] for offset in range(size))))


def get_deduplicated_texts(spark, rows) -> dict:
    return dict(
        drop_repeated_passages(corpus(spark, rows)).select("doc_id", "text").collect()
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from("abcdef"), max_size=80).map(" ".join), min_size=1)
)
def test_windows_assign_each_min_length_passage_its_minhash_once(texts):
    config = PassageMatchConfig(
        min_words=6, shingle_words=2, hash_functions=1, min_agreeing=1
    )
    block = Words(pa.array(texts))
    starts, shingles = block.ngrams(2)
    hashes = dict(zip(starts, shingles * odd_multipliers(1)[0]))
    expected = [
        (n, min(hashes[n + offset] for offset in range(5))) for n in block.ngrams(6)[0]
    ]
    windows = zip(*config.windows(block))
    assert [
        (n, minhash) for minhash, first, last in windows for n in range(first, last + 1)
    ] == expected


def test_finds_all_exact_duplicates_without_false_positives(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir)
    texts = {doc.doc_id: doc.text.encode() for doc in docs.orderBy("doc_id").collect()}
    covered = defaultdict(set)
    for match in find_repeated_passages(docs).collect():
        target = word_ngrams(texts[match.doc_id][match.start : match.stop], 5)
        source = word_ngrams(
            texts[match.source_id][match.source_start : match.source_stop], 5
        )
        similarity = len(set(target) & set(source)) / len(set(target) | set(source))
        assert match.similarity == pytest.approx(similarity) and similarity >= 0.8
        assert min(len(target), len(source)) >= 46 and match.source_id < match.doc_id
        start_word = len(texts[match.doc_id][: match.start].split())
        covered[match.doc_id].update(range(start_word, start_word + len(target) + 4))

    first_doc_by_hash, repeated = {}, defaultdict(set)
    for doc_id, text in texts.items():
        for pos, ngram in enumerate(word_ngrams(text, 50)):
            if first_doc_by_hash.setdefault(hash(ngram), doc_id) != doc_id:
                repeated[doc_id].update(range(pos, pos + 50))
    assert len(repeated) > 50
    assert [
        doc_id for doc_id in repeated if not repeated[doc_id] <= covered[doc_id]
    ] == []
    flagged = queries.passage_dedup(spark, medium_dir).filter("has_repeats").collect()
    assert {row.doc_id for row in flagged} == set(covered)


def test_removes_near_duplicate_passages_and_preserves_other_text(spark):
    passage = words(0, 120)
    edited = [*passage[:40], "ädded", *passage[40:80], *passage[81:]]
    reworded = [word if n % 9 else "other" for n, word in enumerate(passage)]
    rows = [
        (1, f"{generate_text(1, 30)} {generate_text(0, 120)}"),
        (
            2,
            f"é {generate_text(2, 70)}\n{' '.join(edited).upper()}\n{generate_text(3, 9)}",
        ),
        (3, f"{generate_text(4, 60)} {generate_text(0, 49)} {generate_text(5, 60)}"),
        (
            4,
            f"{generate_text(6, 60)} {generate_text(0, 50)} {generate_text(7, 20)} {' '.join(passage[60:])}",
        ),
        (5, " ".join(reworded)),
        (6, f"{generate_text(8, 60)} {generate_text(8, 60)}"),
    ]
    assert get_deduplicated_texts(spark, rows) == dict(rows) | {
        2: f"é {generate_text(2, 70)}\n\n{generate_text(3, 9)}",
        4: f"{generate_text(6, 60)}  {generate_text(7, 20)} ",
    }


def test_finds_duplicate_when_earlier_documents_contain_all_its_fragments(spark):
    passage = words(0, 60)
    rows = enumerate(
        map(" ".join, [words(1, 40) + passage[:45], passage[15:] + words(2, 40)])
    )
    rows = [*rows, (2, " ".join(passage)), (3, " ".join(passage))]
    assert get_deduplicated_texts(spark, rows) == dict(rows) | {3: ""}


def test_finds_duplicate_when_intervening_documents_contain_its_fragments(spark):
    passage = words(0, 60)
    # Pad with a single repeated word so that the padding rarely supplies the MinHash value.
    fragments = [
        [str(n)] * 46 + passage[n % 2 * 20 :][:40] + [str(n)] * 46 for n in range(8)
    ]
    texts = [*fragments[:4], passage, *fragments[4:], ["é", *passage]]
    rows = list(enumerate(map(" ".join, texts)))
    matches = find_repeated_passages(corpus(spark, rows)).collect()
    assert [(x.doc_id, x.source_id, x.start - x.source_start) for x in matches] == [
        (9, 4, 3)
    ] * 11


def test_finds_exact_duplicate_of_edited_span_in_near_duplicate(spark, monkeypatch):
    original_search = passage_dedup._hidden_candidates
    # Disable the near-duplicate search: the exact-match pass must find these on its own.
    monkeypatch.setattr(
        passage_dedup,
        "_hidden_candidates",
        lambda *args: original_search(*args).limit(0),
    )
    rows = []
    for n in range(100):
        text = words(n, 300)
        edited = [
            f"edit{pos}" if pos in (115, 135) else word for pos, word in enumerate(text)
        ]
        rows += enumerate(map(" ".join, [text, edited, text, edited[100:150]]), 4 * n)
    cleaned = get_deduplicated_texts(spark, rows)
    assert [n for n, text in rows if cleaned[n] != ("" if n % 4 else text)] == []


def test_finds_near_duplicates_of_any_template_instance(spark):
    def fill_template(n):
        return [
            {10: f"a{n}", 25: f"b{n}"}.get(pos, word)
            for pos, word in enumerate(words(0, 50))
        ]

    rows = [(n, " ".join(fill_template(n))) for n in range(200)]
    rows += [
        (200 + n, " ".join([*fill_template(n)[:40], f"c{n}", *fill_template(n)[41:]]))
        for n in range(200)
    ]
    matches = find_repeated_passages(corpus(spark, rows)).collect()
    assert {x.doc_id - x.source_id for x in matches} == {200}

    config = PassageMatchConfig()
    hashes = [set(config.windows(Words(pa.array([text])))[0]) for _, text in rows]
    candidate_ids = {
        n for n in range(200) if len(hashes[n] & hashes[200 + n]) >= config.min_agreeing
    }
    assert (
        len(candidate_ids) == 188
        and candidate_ids - {x.source_id for x in matches} == set()
    )


def test_tiles_cover_every_pair_once_with_far_fewer_rows_than_pairs(spark):
    spans = spark.range(300).selectExpr(
        "struct(id, 0L AS text_hash)", "0", "4000", "0L"
    )
    spans = spans.toDF("doc", "start", "stop", "first_id")
    shingles = spans.withColumn("shingle", expr("explode(array(1L, 2L))"))
    tiles = passage_dedup._build_tiles(shingles, shingles, stored).collect()
    sources = defaultdict(list)
    for x in tiles:
        sources[x.tile] += [] if x.probes else [x.doc.id]
    targets = [(x.tile, x.doc.id) for x in tiles if x.probes]
    pairs = [(tile, n, m) for tile, n in targets for m in sources[tile] if m < n]
    assert sorted(x[1:] for x in pairs) == [
        (n, m) for n in range(300) for m in range(n)
    ]
    assert {(tile, source) for tile, _, source in pairs} <= {
        (x.tile, x.doc.id) for x in tiles
    }
    assert {tuple(sorted(x.probes)) for x in tiles if x.probes} == {(1, 2)}
    assert len(tiles) < len(pairs) / 10
    assert max(Counter(x.tile for x in tiles).values()) < 200


def test_deduplicates_cluster_like_brute_force_without_enumerating_all_pairs(spark):
    rng, base = random.Random(0), words(0, 200)
    texts = [
        [
            f"edit{n}x{pos}" if rng.random() < 0.025 else word
            for pos, word in enumerate(base)
        ]
        for n in range(120)
    ]
    # A shared prefix and suffix make each full text a candidate span.
    rows = [
        (n, " ".join(words(1, 5) + text + words(2, 5))) for n, text in enumerate(texts)
    ]
    config = PassageMatchConfig(hash_functions=16, min_agreeing=1)
    cleaned = (
        drop_repeated_passages(corpus(spark, rows), config).orderBy("doc_id").collect()
    )
    shingles = [Words(pa.array([text])).ngrams(5)[1] for _, text in rows]
    for n, text in rows:
        matches = [
            match
            for source in shingles[1:n]
            for match in config.matches(shingles[n], source)
        ]
        repeated = {
            word
            for start, stop, *_ in matches
            for word in text.split()[start : stop + 4]
        }
        assert repeated.isdisjoint(cleaned[n].text.split())
    assert max(len(row.source_ids) for row in cleaned) < 20


@pytest.mark.parametrize("cells", [100, 100_000])
def test_source_block_skips_only_redundant_sources(monkeypatch, cells):
    monkeypatch.setattr(source_block, "_MAX_CELLS", cells)
    config = PassageMatchConfig(min_words=12, shingle_words=2)
    rng = np.random.default_rng(0)
    match_count = 0
    for _ in range(300):
        target = rng.integers(0, rng.choice([15, 60, 1000]), 60)
        sources = [
            np.where(rng.random(60) < 0.8, target, -rng.integers(1, 9, 60))
            for _ in range(12)
        ]
        sources = [
            np.roll(source, rng.choice([0, 20]))[rng.integers(55) :]
            for source in sources
        ]
        uncovered = rng.random(60) < rng.choice([0.05, 1])
        actual = list(
            source_block.SourceBlock(config, sources).matches(
                target, np.arange(12), uncovered
            )
        )
        all_matches = [
            (n, *match)
            for n in range(12)
            for match in config.matches(target, sources[n])
        ]
        assert set(actual) <= set(all_matches)
        removed = [
            {pos for x in matches for pos in range(*x[1:3]) if uncovered[pos]}
            for matches in (actual, all_matches)
        ]
        assert removed[0] == removed[1]
        assert len({x[0] for x in actual}) <= len(removed[0])
        match_count += len(all_matches)
    assert match_count > 500


def test_search_cleans_up_intermediate_checkpoints(spark):
    def list_checkpoints():
        return set(filesystem.glob(spark, get_checkpoint_dir(spark), "*"))

    docs = stored(
        corpus(spark, [(1, generate_text(0, 60)), (2, generate_text(0, 60))]),
        "documents",
    )
    before = list_checkpoints()
    assert [
        (x.doc_id, x.source_id) for x in find_repeated_passages(docs).collect()
    ] == [(2, 1)]
    assert {
        path.rpartition("/")[2].split("-")[0] for path in list_checkpoints() - before
    } == {"passages"}
    assert docs.count() == 2


def test_source_matching_uncovered_words_always_contains_a_probe():
    config = PassageMatchConfig(min_words=12, shingle_words=2)
    rng = np.random.default_rng(0)
    match_count = 0
    for _ in range(2000):
        target = rng.integers(0, rng.choice([15, 1000]), 40)
        source = np.where(rng.random(40) < 0.85, target, -1)
        doc_freqs = rng.integers(0, 9, 1000)[target] + np.isin(target, source)
        uncovered = rng.random(40) < 0.1
        if any(
            uncovered[start:stop].any()
            for start, stop, *_ in config.matches(target, source)
        ):
            match_count += 1
            assert np.isin(
                target[config.probes(target, doc_freqs, uncovered)], source
            ).any()
    assert match_count > 500


def test_removes_passage_split_by_insertion_into_halves_below_min_length(spark):
    passage, inserted = words(0, 90), words(1, 10)
    rows = list(
        enumerate(map(" ".join, [passage, passage[:45] + inserted + passage[45:]]))
    )
    assert get_deduplicated_texts(spark, rows) == dict(rows) | {
        1: f" {generate_text(1, 10)} "
    }
    matches = find_repeated_passages(corpus(spark, rows)).collect()
    assert matches == [(1, 0, len(rows[1][1]), 0, 0, len(rows[0][1]), 0.82)]


def test_finds_most_min_length_passages_with_one_changed_word(spark):
    rows = [
        (
            n,
            f"{generate_text(1000 + n, 40)} {generate_text(n, 50)} {generate_text(2000 + n, 40)}",
        )
        for n in range(100)
    ]
    rows += [
        (100 + n, generate_text(n, 50).replace(words(n, 25)[-1], "changed"))
        for n in range(100)
    ]
    assert find_repeated_passages(corpus(spark, rows)).count() >= 95


def test_keeps_one_copy_of_passage_shared_by_all_documents(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(passage_dedup, "_PROBED_SHARE", 1.0)
    rows = [
        (n, f"{generate_text(0, 50)} {n}")
        for n in random.Random(0).sample(range(300), 300)
    ]
    config = PassageMatchConfig(hash_functions=2, min_agreeing=2)
    cleaned = drop_repeated_passages(corpus(spark, rows), config).collect()
    assert {
        row.doc_id: row.text for row in cleaned if row.text != f" {row.doc_id}"
    } == {0: f"{generate_text(0, 50)} 0"}
    assert max(len(row.source_ids) for row in cleaned) <= 1 + config.hash_functions


def test_windows_of_heavily_duplicated_row_are_shuffled_once_per_partition(spark):
    rows = [(1, generate_text(0, 60))] * 30_000 + [
        (1, generate_text(1, 60)),
        (2, generate_text(0, 60)),
    ]
    windows = passage_dedup._compute_windows(
        keyed_texts(corpus(spark, rows, 2)), PassageMatchConfig()
    )
    window_counts = (
        windows.groupBy(windows.columns).count().select("id", "count").distinct()
    )
    assert sorted(window_counts.collect()) == [(1, 1), (1, 2), (2, 1)]


def test_edge_case_rows_and_clashing_columns(spark):
    rows = [*make_edge_case_rows(), (10, "spam " * 50_000)]
    duplicates = [
        (11, dict(rows)[8]),
        (None, generate_text(4, 80)),
        (12, " ".join(["spam"] * 9_000)),
    ]
    cleaned = drop_repeated_passages(
        with_clashing_columns(corpus(spark, rows + duplicates))
    )
    assert clashing_columns_preserved(cleaned)
    expected = corpus(spark, rows + [(doc_id, "") for doc_id, _ in duplicates])
    assert_same_rows(cleaned.select("doc_id", "text"), expected)
    removal_stats = cleaned.filter("doc_id = 11").select(
        "n_cuts", "cut_bytes", "source_ids"
    )
    assert removal_stats.collect() == [(1, len(duplicates[0][1]), [8])]


def test_empty_table(spark):
    assert drop_repeated_passages(corpus(spark, [])).collect() == []
