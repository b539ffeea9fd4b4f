"""Tests for repeated passage detection, using a reference n-gram index and synthetic near-duplicates."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_text,
    random_words,
)
from throttlescope.llm import (
    passage_checks,
    passage_tiles,
    passage_variants,
    passages,
    queries,
)
from throttlescope.llm.compact_windows import PassageRule, compact_windows
from throttlescope.llm.shingles import Words, mix, sequence_hashes


def find_verbatim_repeats(
    texts: dict[int, bytes], ngram_size: int
) -> list[tuple[int, int, int]]:
    """Return the document ID and byte range of each word n-gram that also occurs under a lower ID."""
    first_doc_ids, repeats = {}, []
    for doc_id in sorted(texts):
        matches = list(re.finditer(rb"\S+", texts[doc_id].lower()))
        tokens = [match[0] for match in matches]
        for n in range(len(matches) - ngram_size + 1):
            if (
                first_doc_ids.setdefault(tuple(tokens[n : n + ngram_size]), doc_id)
                != doc_id
            ):
                repeats.append(
                    (doc_id, matches[n].start(), matches[n + ngram_size - 1].end())
                )
    return repeats


def assert_sound_and_complete(rows: list, corpus: dict, rule: PassageRule) -> None:
    texts = {doc_id: (text or "").encode() for doc_id, text in corpus.items()}
    reported = {doc_id: np.zeros(len(text), bool) for doc_id, text in texts.items()}

    def get_shingles(doc_id: int, start: int, end: int) -> set:
        tokens = texts[doc_id][start:end].lower().split()
        return set(zip(*(tokens[n:] for n in range(rule.shingle_words)), strict=False))

    for doc_id, start, end, *source, similarity in rows:
        left = get_shingles(doc_id, start, end)
        right = get_shingles(*source)
        assert (
            source[0] < doc_id
            and len(texts[doc_id][start:end].split()) >= rule.min_words
        )
        assert (
            similarity == len(left & right) / len(left | right) >= rule.min_similarity
        )
        reported[doc_id][start:end] = True
    repeats = find_verbatim_repeats(texts, rule.min_words)
    assert repeats and all(
        reported[doc_id][start:end].all() for doc_id, start, end in repeats
    )


def test_corpus_passages_match_reference(spark, corpus, corpus_folder):
    rows = queries.repeated_passages(spark, corpus_folder).collect()
    assert_sound_and_complete(rows, corpus, PassageRule())


@pytest.mark.parametrize("vocabulary", [2, 3])
def test_handles_texts_sharing_every_shingle(spark, without_broadcasts, vocabulary):
    rng = random.Random(vocabulary)
    rule = PassageRule(min_words=18 - 3 * vocabulary, shingle_words=3)
    corpus = {
        n: "".join(
            rng.choice(["a", "é", "long-word"][:vocabulary]) + rng.choice([" ", "\r\n"])
            for _ in range(rng.randint(0, 90))
        )
        for n in range(-20, 40)
    }
    rows = passages.repeated_passages(make_documents_df(spark, corpus), rule).collect()
    assert_sound_and_complete(rows, corpus, rule)


def test_earlier_partial_matches_do_not_mask_duplicates(spark):
    passage = random_words(50, "passage")
    corpus = {1: " ".join([*passage[:49], "else"]), 2: " ".join(["else", *passage[1:]])}
    corpus |= {
        n: " ".join([*random_words(60, n), *passage, *random_words(60, -n)])
        for n in (3, 4, 5)
    }
    rule = PassageRule(min_similarity=1.0)
    rows = passages.repeated_passages(make_documents_df(spark, corpus), rule).collect()
    assert_sound_and_complete(rows, corpus, rule)
    assert sorted((row.doc_id, row.source_id) for row in rows) == [(4, 3), (5, 3)]


def make_scattered_shingle_text(passage: list[str], starts: range, seed: object) -> str:
    """Build a text containing individual shingles of a passage, separated by random filler."""
    return " ".join(
        " ".join([*passage[n : n + 5], random_text(50, (seed, n))]) for n in starts
    )


def test_finds_duplicates_when_most_shingles_occur_in_earlier_docs(spark):
    corpus = {}
    for n in range(40):
        passage = random_words(50, n)
        corpus[n] = make_scattered_shingle_text(passage, range(35), n)
        corpus[1000 + n] = corpus[2000 + n] = " ".join(passage)
    rows = passages.repeated_passages(make_documents_df(spark, corpus)).collect()
    assert sorted((row.source_id, row.doc_id) for row in rows) == [
        (1000 + n, 2000 + n) for n in range(40)
    ]


def test_finds_near_duplicates_when_all_shingles_occur_in_earlier_docs(
    spark, without_broadcasts
):
    corpus = {}
    for n in range(100):
        passage = random_words(60, n)
        corpus[n] = make_scattered_shingle_text(passage, range(56), n)
        corpus[1000 + n] = " ".join(
            [*random_words(40, f"a{n}"), *passage, *random_words(40, f"b{n}")]
        )
        corpus[2000 + n] = " ".join(
            [*passage[:30], "changed", *passage[31:], *random_words(40, f"c{n}")]
        )
    rows = passages.repeated_passages(make_documents_df(spark, corpus)).collect()
    assert all(row.doc_id == row.source_id + 1000 >= 2000 for row in rows)
    assert len({row.doc_id for row in rows}) >= 93


def test_finds_near_duplicates_and_ignores_rewrites(spark):
    corpus = {}
    for n in range(200):
        passage = random_words(60, n)
        corpus[n] = " ".join(
            [*random_words(40, f"a{n}"), *passage, *random_words(40, f"b{n}")]
        )
        variant = [*passage[:30], "changed", *passage[31:]]
        corpus[1000 + n] = " ".join(
            [*random_words(40, f"c{n}"), *variant, *random_words(40, f"d{n}")]
        )
        corpus[2000 + n] = " ".join(
            f"new{n}" if k % 10 == 5 else w for k, w in enumerate(passage)
        )
    rows = passages.repeated_passages(make_documents_df(spark, corpus)).collect()
    assert all(
        row.doc_id == row.source_id + 1000 and row.similarity == 51 / 61 for row in rows
    )
    assert len(rows) >= 190


def replace_words(passage: list[str], replacements: dict[int, str]) -> list[str]:
    return [replacements.get(n, word) for n, word in enumerate(passage)]


def find_similar_pairs(corpus: dict[int, str]) -> set[tuple[int, int]]:
    """Brute-force all (later, earlier) ID pairs with document-level Jaccard similarity >= 0.8."""
    tokens = {doc_id: text.split() for doc_id, text in corpus.items()}
    shingles = {
        n: {tuple(t[k : k + 5]) for k in range(len(t) - 4)} for n, t in tokens.items()
    }
    pairs = ((a, b) for a in shingles for b in shingles if b < a)
    return {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    }


def max_minhash_matches(left: str, right: str, rule: PassageRule) -> int:
    """Return the highest MinHash match count between any minimum-length passages of two texts."""

    def compute_minhashes(text: str) -> np.ndarray:
        shingles = sequence_hashes(
            Words.of(pa.array([text.encode()])).hashes, rule.shingle_words
        )
        windows = np.lib.stride_tricks.sliding_window_view(shingles, rule.min_shingles)
        return np.array(
            [mix(windows, n).min(axis=1) for n in range(rule.hash_functions)]
        )

    return (
        (compute_minhashes(left)[:, :, None] == compute_minhashes(right)[:, None])
        .sum(axis=0)
        .max()
    )


def assert_equal_to_brute_force(rows: list, corpus: dict[int, str]) -> None:
    rule = PassageRule()
    similar = find_similar_pairs(corpus)
    required = {
        (a, b)
        for a, b in similar
        if max_minhash_matches(corpus[a], corpus[b], rule) >= rule.min_votes
    }
    actual = {(row.doc_id, row.source_id) for row in rows}
    assert required - actual == set() and actual <= similar
    assert len(actual) >= 0.95 * len(similar)


def test_third_revision_matches_second(spark):
    corpus = {}
    for n in range(100):
        revisions = [{}, {20: "second"}, {20: "second", 40: "third"}]
        for k, replacements in enumerate(revisions):
            corpus[1000 * k + n] = " ".join(
                replace_words(random_words(60, n), replacements)
            )
    rows = passages.repeated_passages(make_documents_df(spark, corpus)).collect()
    assert_equal_to_brute_force(rows, corpus)


def test_finds_single_similar_variant_among_many(spark, without_broadcasts):
    template = random_words(60, "template")
    corpus = {
        n: " ".join(replace_words(template, {20: f"a{n}", 40: f"b{n}"}))
        for n in range(200)
    }
    for n in range(100, 200):
        corpus[1000 + n] = " ".join(replace_words(template, {20: f"a{n}", 40: f"c{n}"}))
    # Every shingle shared by the last two documents occurs in more documents than the first pass checks.
    for n in range(60):
        replacements = {8: f"d{n}", 20: "late", 32: f"e{n}", 40: f"f{n}", 50: f"g{n}"}
        corpus[2000 + n] = " ".join(replace_words(template, replacements))
    for n in (3000, 3001):
        corpus[n] = " ".join(replace_words(template, {20: "late", 40: f"h{n}"}))
    rows = passages.repeated_passages(make_documents_df(spark, corpus)).collect()
    assert_equal_to_brute_force(rows, corpus)


@pytest.fixture
def compared_variants(monkeypatch) -> list[int]:
    """Record the number of variant pairs that each pass verifies by text comparison."""
    counts = []
    original_verify = passage_variants.verify_candidates

    def count_and_verify(pairs_df, rule):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, rule)

    monkeypatch.setattr(passage_variants, "verify_candidates", count_and_verify)
    return counts


def test_repetitive_texts_avoid_all_pairs_comparison(spark, compared_variants):
    corpus = {
        n: " ".join([*["ha"] * 40, *[f"own{n}"] * 3, *["ho"] * 40]) for n in range(100)
    }
    corpus[100] = corpus[99]
    rows = passages.repeated_passages(make_documents_df(spark, corpus)).collect()
    assert [(row.doc_id, row.source_id) for row in rows] == [(100, 99)]
    assert sum(compared_variants) < len(corpus)


def test_prunes_candidates_with_only_one_of_two_adjacent_passages(
    spark, compared_variants
):
    head = random_words(30, "head")
    body = random_words(80, "body")
    corpus = {n: " ".join([*head, *body, f"own{n}"]) for n in range(60)}
    for n in range(20):
        notice = random_words(80, f"notice{n}")
        corpus[100 + n] = corpus[200 + n] = " ".join(notice)
        corpus[300 + n] = " ".join([*head, *notice, *body])
    rows = passages.repeated_passages(make_documents_df(spark, corpus)).collect()
    assert_sound_and_complete(rows, corpus, PassageRule())
    assert sum(compared_variants) == 0


def test_finds_pairs_across_tile_boundaries(spark, monkeypatch):
    monkeypatch.setattr(passage_tiles, "_TILE_BYTES", 100)
    corpus = {}
    for n in range(100):
        for k, replacements in enumerate(
            [{}, {20: "second"}, {20: "second", 40: "third"}]
        ):
            corpus[1000 * k + n] = " ".join(
                replace_words(random_words(60, n), replacements)
            )
    assert_equal_to_brute_force(
        passages.repeated_passages(make_documents_df(spark, corpus)).collect(), corpus
    )


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_pruning_keeps_every_word_of_a_match(shingle_words):
    rng, match_count = random.Random(shingle_words), 0
    rule = PassageRule(min_words=16, shingle_words=shingle_words)
    for _ in range(500):
        runs = (
            random_words(rng.choice([1, 2, 9]), rng.randrange(12)) for _ in range(16)
        )
        words = [word for run in runs for word in run * rng.choice([1, 1, 2, 8])]
        edited_words = replace_words(
            words, {rng.randrange(len(words)): "other" for _ in range(8)}
        )
        texts = pa.array(
            [" ".join(tokens).encode() for tokens in (words, edited_words)]
        )
        query, source = passage_checks._build_excerpts(
            pa.array([2, 1]), pa.array([0, 0]), texts, rule
        )
        in_source = np.isin(query.shingles, source.shingles)
        hashes = Words.of(texts[:1]).hashes
        matchable = passage_variants._matchable_word_mask(
            hashes, query.shingles, in_source, rule
        )
        unique_shingles, inverse = np.unique(query.shingles, return_inverse=True)
        ranks = passage_tiles._ranks(unique_shingles, source.shingles)[inverse, None]
        for (start, stop, *_), _ in passage_checks._find_similar_spans(
            query, source, rule
        ):
            assert matchable[start:stop].all()
            for word_idx in (start, rng.randrange(start, stop), stop - 1):
                assert passage_tiles.QueryVariant(
                    query.shingles, np.array([word_idx]), rule
                ).could_match(ranks)
            match_count += 1
    assert match_count > 300


def test_each_passage_maps_to_one_window_with_its_minhash(spark):
    text = f"{random_text(400, 0)} {'ab ' * 300}".encode()
    rule = PassageRule()
    encoded_df = spark.createDataFrame(pa.table({"doc_id": [1], "text": [text]}))
    words = Words.of(pa.array([text]))
    shingles = sequence_hashes(words.hashes, rule.shingle_words)
    windows = defaultdict(list)
    for row in compact_windows(encoded_df, rule).collect():
        windows[row.function].append(row)
    for hash_idx in range(rule.hash_functions):
        assert len(windows[hash_idx]) < 3 * len(shingles) / rule.min_shingles
        for n in range(len(shingles) - rule.min_shingles + 1):
            minhash = (
                mix(shingles[n : n + rule.min_shingles], hash_idx).min().view(np.int64)
            )
            covering_windows = [
                w
                for w in windows[hash_idx]
                if 0 <= words.starts[n] - w.start <= w.slack
            ]
            assert [window.signature for window in covering_windows] == [minhash]


def test_dedup_keeps_first_occurrence_and_unique_text(spark, without_broadcasts):
    shared = "é " + random_text(70, "shared")
    self_repeat = random_text(60, "twice")
    rows = [
        (n, f"é {random_text(20, n)}{n}\n{shared}\n{n}{random_text(20, -n)}")
        for n in range(1, 700)
    ]
    rows += [(800, shared.replace(" ", "\n")), (801, None), (802, ""), (None, shared)]
    rows += [
        (803, f"{self_repeat} {self_repeat}"),
        (804, f"{shared} {random_text(30, 804)} {shared}"),
    ]
    actual = collect_by_id(
        passages.remove_repeated_passages(make_documents_df(spark, rows))
    )
    assert actual.keys() == {doc_id for doc_id, _ in rows} - {800}
    assert all(actual[n].text == dict(rows)[n] for n in (1, 801, 802, 803, None))
    for n in range(2, 700):
        assert (
            actual[n].text == f"é {random_text(20, n)}{n}\n\n{n}{random_text(20, -n)}"
        )
    assert actual[804].text == f" {random_text(30, 804)} " and actual[2].n_chars == len(
        actual[2].text
    )


def test_deduplicates_all_texts_sharing_a_doc_id(spark):
    passage_a = random_text(70, "one")
    passage_b = random_text(70, "two")
    rows = [
        (1, "a"),
        (1, f"z {passage_a}"),
        (2, f"a {passage_b}"),
        (2, f"bb {passage_a}"),
        (2, f"ccc {passage_b}"),
    ]
    assert sorted(
        passages.repeated_passages(make_documents_df(spark, rows)).collect()
    ) == [
        (2, 3, 3 + len(passage_a), 1, 2, 2 + len(passage_a), 1.0),
        (2, 4, 4 + len(passage_b), 2, 2, 2 + len(passage_b), 1.0),
    ]
    deduped = (
        passages.remove_repeated_passages(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(deduped) == [*rows[:3], (2, "bb "), (2, "ccc ")]


def test_span_removal_does_not_affect_other_texts_sharing_a_doc_id(spark):
    shared = f"a {random_text(70, 'shared')}"
    unrelated = "é" * 2000
    rows = [
        (1, shared),
        (1, "z"),
        (2, f"{shared} rest"),
        (2, f"{shared} rest"),
        (2, unrelated),
    ]
    rows += [(2, None), (3, f"{shared} more")]
    matches = passages.repeated_passages(make_documents_df(spark, rows)).collect()
    assert sorted(matches) == [
        (n, 0, len(shared), 1, 0, len(shared), 1.0) for n in (2, 3)
    ]
    deduped = (
        passages.remove_repeated_passages(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        *rows[:2],
        (2, " rest"),
        (2, " rest"),
        (2, unrelated),
        (2, None),
        (3, " more"),
    ]
    assert Counter(map(tuple, deduped)) == Counter(expected)
