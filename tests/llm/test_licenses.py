"""Tests for license scanning, using a reference phrase search and reworded notices."""

import re

import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    physical_plan,
    random_text,
)
from throttlescope.llm import licenses, queries
from throttlescope.llm.license_templates import NOTICES, LicenseTemplate

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BSD = " ".join(next(notice.text for notice in NOTICES if notice.label == "bsd").split())


def plain_base(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (n, label)
        for phrase, label in PHRASES.items()
        for n in range(len(words))
        if words[n : n + len(phrase.split())] == phrase.split()
    ]
    starts = [n for n, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_corpus_labels_match_reference(spark, corpus, corpus_folder):
    result_df = queries.license_labels(spark, corpus_folder)
    plan = physical_plan(result_df)
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("FileScan") == 1
    rows_by_id = collect_by_id(result_df)
    assert rows_by_id.keys() == corpus.keys() and any(
        row.n_base for row in rows_by_id.values()
    )
    for doc_id, row in rows_by_id.items():
        *stats, labels = plain_base(corpus[doc_id])
        assert row[1:6] == (*stats, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_counts_every_phrase_occurrence(spark):
    texts = [
        "cc by nc",
        "CC-BY-NC cc_by_nc CC BY NC cc by",
        "under the MIT the MIT license under the mit",
        "under the under the MIT\nLicense; Apache License, Version 2.0",
        "under the MİT license, apache license version 20, cc by nc, écc by nc",
        "cc by nc " * 5000,
    ]
    rows_by_id = collect_by_id(
        licenses.scan_licenses(
            make_documents_df(spark, [*enumerate(texts), *enumerate(texts)])
        )
    )
    assert [rows_by_id[n][1:6] for n in range(len(texts))] == list(
        map(plain_base, texts)
    )


def test_alignment_tolerates_small_insertions_and_deletions(spark):
    texts = [
        f"{random_text(10, 0)} {BSD} {random_text(10, 1)}",
        BSD.replace("binary forms", "binary or other forms").replace(
            "provided that", "provided"
        ),
        f"{BSD} {BSD}",
        BSD.replace("modification", f"modification {random_text(30, 2)}"),
        " ".join(BSD.split()[11:] + BSD.split()[:11]),
    ]
    spans_df = licenses.license_spans(make_documents_df(spark, enumerate(texts)))
    assert sorted(spans_df.collect()) == [
        (0, "bsd", 10, 30, 1.0),
        (1, "bsd", 0, 21, pytest.approx(20 / 22)),
        (2, "bsd", 0, 20, 1.0),
        (2, "bsd", 21, 41, 1.0),
    ]


def test_each_notice_matches_its_own_template(spark):
    docs_df = make_documents_df(spark, enumerate(notice.text for notice in NOTICES))
    rows_by_id = collect_by_id(licenses.scan_licenses(docs_df))
    for doc_id, notice in enumerate(NOTICES):
        assert (
            notice.label in rows_by_id[doc_id].labels and rows_by_id[doc_id].score == 1
        )


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(Exception, match="under 3 words"):
        licenses.license_spans(
            make_documents_df(spark, {1: "a b c"}), [LicenseTemplate("x", "two words")]
        ).collect()
