"""Tests for text metrics against a pure-Python reference and boilerplate removal on synthetic sites."""

import re
from collections import Counter
from hashlib import sha256

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    physical_plan,
    random_text,
)
from throttlescope.llm import queries
from throttlescope.llm.quality_rules import QualityLimits, apply_quality_rules

FOOTER = "Copyright 2020 by the Example Site. Write to us!"


def plain_measures(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_corpus_metrics_match_reference(spark, corpus, corpus_folder):
    result_df = queries.quality_rule_verdicts(spark, corpus_folder)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    actual = collect_by_id(result_df)
    assert actual.keys() == corpus.keys()
    assert [actual[n][1:7] for n in corpus] == list(
        map(plain_measures, corpus.values())
    )
    assert not any(row.kept for row in actual.values() if row.base_failed)
    kept_flags = [row.kept for row in actual.values() if not row.base_failed]
    assert sum(kept_flags) > 0.98 * len(kept_flags)


def test_metrics_match_reference_at_boundaries(spark):
    repeated_phrase = random_text(9, "twice")
    texts = [
        *(random_text(count, 0) for count in (7, 8, 19, 20)),
        *("a " * count for count in (8, 9)),
        *(
            f"{repeated_phrase} {random_text(count, 1)} {repeated_phrase}"
            for count in (41, 42)
        ),
        "x\nx\n x\nx\r\n\n\n \n \nx",
    ]
    actual = collect_by_id(
        apply_quality_rules(make_documents_df(spark, enumerate(texts)))
    )
    assert [actual[n][1:7] for n in range(len(texts))] == list(
        map(plain_measures, texts)
    )


def test_removes_frequent_lines_per_host(spark, without_broadcasts):
    rows = [
        (
            n,
            f"{random_text(40, n)}\n---\n{FOOTER.replace('2020', str(n)).upper()}",
            "en",
            "busy",
        )
        for n in range(30)
    ]
    rows += [(50, f"{random_text(40, 50)}\n{FOOTER}", "en", "quiet")]
    rows += [(51, "\n".join([FOOTER] * 2 + [random_text(4, 51)]), "en", "busy")]
    rows += [(None, f"{FOOTER}\n{random_text(40, 52)}", "en", "busy")]
    lenient_limits = QualityLimits(max_repeat_percent=100)
    actual = collect_by_id(
        apply_quality_rules(make_documents_df(spark, rows), limits=lenient_limits)
    )
    assert all(
        actual[n].kept and actual[n].clean_text == f"{random_text(40, n)}\n---"
        for n in range(30)
    )
    assert actual[50].kept and actual[50].clean_text.endswith(FOOTER)
    assert (actual[51].base_failed, actual[51].n_removed_lines, actual[51].kept) == (
        False,
        2,
        False,
    )
    assert actual[None].clean_text == random_text(40, 52)


def test_report_hashes_cleaned_text(spark, tmp_path):
    rows = [(n, f"{random_text(40, n)}\n{FOOTER}") for n in range(5)] + [
        (5, random_text(40, 5)),
        (6, None),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(queries.quality_rule_verdicts(spark, str(tmp_path)))
    for n, clean_text in enumerate([*(random_text(40, n) for n in range(6)), ""]):
        assert actual[n].clean_sha256 == sha256(clean_text.encode()).hexdigest()


def test_small_hosts_use_relative_line_frequency(spark):
    rows = [(n, f"{random_text(40, n)}\n{FOOTER}", "en", None) for n in range(5)]
    rows += [
        (10 + n, f"{random_text(40, n)}\n{FOOTER}", "en", "four") for n in range(4)
    ]
    rows += [
        (100 + n, f"{random_text(40, n)}\n{FOOTER * (n < 6)}", "en", "sixty")
        for n in range(60)
    ]
    actual = collect_by_id(apply_quality_rules(make_documents_df(spark, rows)))
    assert {n for n, row in actual.items() if row.n_removed_lines} == set(range(5))


def test_duplicates_do_not_inflate_line_frequency(spark):
    rows = [(n // 2, random_text(40, "copied")) for n in range(100)]
    actual = apply_quality_rules(make_documents_df(spark, rows)).collect()
    assert len(actual) == 100 and all(
        row.kept and not row.n_removed_lines for row in actual
    )
