"""Tests that passage search optimisations limit shuffled and staged data without losing matches."""

import random
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from tests.llm.corpora import make_documents_df, random_words
from tests.llm.test_passages import replace_words
from throttlescope.llm import passage_tiles, passage_variants, passages
from throttlescope.llm.compact_windows import PassageRule
from throttlescope.llm.passage_checks import Excerpts, compare_excerpts
from throttlescope.llm.tasks import stable_argsort, rebatch_by_key
from throttlescope.operators.frames import with_columns, project


def test_near_duplicate_cluster_yields_one_pair_per_duplicate(spark):
    template = random_words(100, "cloud")
    texts = [
        " ".join(replace_words(template, {50: f"own{n}"})).encode() for n in range(80)
    ]
    rows = [(n, n, 0, text, len(text)) for n, text in enumerate(texts)]
    schema = "variant bigint, doc_id bigint, start int, excerpt binary, size int"
    variants_df = spark.createDataFrame(rows, schema).coalesce(1).localCheckpoint()
    queries_df = with_columns(
        variants_df, probes="array(1L, 2L, 3L)", sought="array(50L)"
    )
    sources_df = project(
        variants_df, "variant", "doc_id", "size", circle="explode(array(1L, 2L, 3L))"
    )

    def collect_pairs(sources_df) -> list:
        with passage_tiles.promising_pairs(
            queries_df, sources_df, variants_df, PassageRule()
        ) as pairs_df:
            return sorted(pairs_df.select("doc_id", "source_id").collect())

    first_doc_pairs = [(n, 0) for n in range(1, 80)]
    assert collect_pairs(sources_df) == first_doc_pairs
    # A candidate group (`circle`) without the first document contributes its own best source.
    second_doc_pairs = [(n, 1) for n in range(2, 80)]
    partial_sources_df = sources_df.filter("variant % 3 != circle - 1")
    assert collect_pairs(partial_sources_df) == sorted(
        first_doc_pairs + second_doc_pairs
    )


def test_replicates_text_only_to_tiles_with_its_pairs(
    spark, monkeypatch, without_broadcasts
):
    row_counts = []
    original_copies = passage_tiles._copies

    def spy_on_copies(*args):
        row_counts.append((replicated_df := original_copies(*args)).count())
        return replicated_df

    monkeypatch.setattr(passage_tiles, "_copies", spy_on_copies)
    template = random_words(100, "cloud")
    texts = [
        " ".join(replace_words(template, {50: f"own{n}"})).encode() for n in range(80)
    ]
    rows = [(n, n, 0, text, len(text)) for n, text in enumerate(texts)]
    schema = "variant bigint, doc_id bigint, start int, excerpt binary, size int"
    variants_df = spark.createDataFrame(rows, schema).coalesce(1).localCheckpoint()
    # The last candidate group contains all variants, so it covers every pair in the smaller groups.
    groups_expr = "array(variant % 4, 10 + variant % 5, 99L)"
    queries_df = with_columns(variants_df, probes=groups_expr, sought="array(50L)")
    sources_df = project(
        variants_df, "variant", "doc_id", "size", circle=f"explode({groups_expr})"
    )
    with passage_tiles.promising_pairs(
        queries_df, sources_df, variants_df, PassageRule()
    ) as pairs_df:
        actual = sorted(pairs_df.select("doc_id", "source_id").collect())
    assert sum(row_counts) == len(texts)
    assert actual == [(n, 0) for n in range(1, 80)]


def test_does_not_stage_windows_of_unrelated_texts(spark, monkeypatch):
    row_counts, original_staged = [], passages.staged

    @contextmanager
    def spy_on_staged(df):
        with original_staged(df) as staged_df:
            row_counts.append(staged_df.count())
            yield staged_df

    monkeypatch.setattr(passages, "staged", spy_on_staged)
    corpus = {n: " ".join(random_words(200, n)) for n in range(20)}
    assert passages.repeated_passages(make_documents_df(spark, corpus)).isEmpty()
    assert set(row_counts) == {0}


def test_variant_search_retains_only_required_staged_data(spark, monkeypatch):
    active_schemas = []
    retained_columns = set()
    ids_with_candidates = set()
    original_staged = passages.staged

    @contextmanager
    def spy_on_staged(df):
        with original_staged(df) as staged_df:
            if "older" in staged_df.columns:
                retained_columns.update(*active_schemas)
                ids_with_candidates.update(
                    row.doc_id for row in staged_df.collect() if row.older
                )
            active_schemas.append(staged_df.columns)
            yield staged_df
            active_schemas.remove(staged_df.columns)

    for module in (passages, passage_variants):
        monkeypatch.setattr(module, "staged", spy_on_staged)
    template = random_words(200, "template")
    corpus = {n: " ".join(replace_words(template, {100: f"own{n}"})) for n in range(20)}
    corpus[20] = " ".join([*template[:150], *random_words(50, "ending")])
    result_df = passages.repeated_passages(make_documents_df(spark, corpus)).select(
        "doc_id", "source_id"
    )
    assert sorted(result_df.collect()) == [(n, 0) for n in range(1, 21)]
    # Only the last document has unmatched words that another source could match.
    assert ids_with_candidates == {20}
    assert "variant" in retained_columns and "place" not in retained_columns


def test_batched_comparison_matches_per_pair_comparison():
    rng = random.Random(0)
    rule = PassageRule(min_words=12, shingle_words=3)
    texts = [" ".join(rng.choices("aaab", k=rng.randint(12, 60))) for _ in range(20)]
    texts = pa.array([text.encode() for text in [*texts, texts[0]]])
    excerpts = Excerpts.of(pa.array(range(21)), pa.array([7] * 21), texts, rule)

    def find_matches(pairs: np.ndarray) -> list[tuple]:
        result = compare_excerpts(*map(excerpts.take, pairs), pairs[0] % 3 > 0, rule)
        return list(
            zip(
                *pairs[:, result.spans[0]],
                *result.spans[1:],
                result.similarity,
                strict=True,
            )
        )

    pairs = np.array(np.tril_indices(21))
    per_pair_matches = [
        match for pair in pairs.T for match in find_matches(pair[:, None])
    ]
    assert len(per_pair_matches) > 100 and sorted(find_matches(pairs)) == sorted(
        per_pair_matches
    )


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [4])]
    actual = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert actual == [[1], [2, 2, 2, 2], [3, 4]]


def test_stable_argsort_orders_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(-50, 50, 1000)
    for values in (hashes, hashes.view(np.uint64), hashes[:0]):
        assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
