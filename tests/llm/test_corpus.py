"""Tests that rows are deduplicated on id and text without shuffling the other texts."""

import pytest

from tests.llm.corpora import make_documents_df, physical_plan, random_text
from throttlescope.llm import simhash
from throttlescope.llm.corpus import DistinctTexts


@pytest.mark.parametrize("broadcasts", [True, False])
def test_deduplicates_on_id_and_text(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rows = [
        (1, "b"),
        (1, None),
        (1, "a"),
        (2, "c"),
        (3, None),
        (3, None),
        (None, "d"),
        (None, "d"),
    ]
    distinct = DistinctTexts(make_documents_df(spark, rows + [(4, "e")] * 500))
    actual = distinct.rows.select("doc_id", "text").collect()
    expected = [(1, "a"), (1, "b"), (1, None), (2, "c"), (3, None), (4, "e")]
    assert sorted(map(tuple, actual), key=str) == [*expected, (None, "d"), (None, "d")]
    texts_by_key = dict(distinct.numbered().collect())
    assert [texts_by_key[key] for key in sorted(texts_by_key)] == [
        text for _, text in expected
    ]


def test_dropping_few_duplicates_avoids_shuffling_other_texts(spark):
    rows = [(n, random_text(40, n % 8)) for n in (*range(10), 3)]
    deduped_df = simhash.drop_near_duplicates(make_documents_df(spark, rows))
    assert "hashpartitioning" not in physical_plan(deduped_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(8))


def test_clusters_sharing_an_id_each_keep_one_document(spark):
    text_a = f"a {random_text(40, 1)}"
    text_b = f"b {random_text(40, 2)}"
    rows = [(1, text_a), (2, text_a), (2, text_b), (3, text_b)]
    actual = (
        simhash.drop_near_duplicates(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(actual) == [(1, text_a), (2, text_b)]


def test_keeps_distinct_texts_with_same_id(spark):
    rows = [(2**63 - 1, random_text(40, n)) for n in range(3)]
    near_duplicate = (2**63 - 1, f"{random_text(40, 0)} ")
    deduped_df = simhash.drop_near_duplicates(
        make_documents_df(spark, [near_duplicate, *rows])
    )
    assert sorted(deduped_df.select("doc_id", "text").collect()) == sorted(rows)
