"""Tests for secret scanning. All keys, passwords and digests here are dummy values."""

import hashlib
import random
import re
import string

import pytest

from tests.llm.corpora import collect_by_id, make_documents_df
from throttlescope.llm import queries, secret_scans
from throttlescope.llm.tokenizing import read_vocabulary, get_vocabulary_path

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "zQ8xK2vN9pLw4RtY7bHc3MjF"


@pytest.fixture(scope="module")
def ranks() -> str:
    return get_vocabulary_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def scanner(ranks) -> secret_scans.SecretScanner:
    return secret_scans.SecretScanner(
        read_vocabulary(ranks), secret_scans.RandomnessTest()
    )


def reference_pattern_scan(text: str) -> list[tuple[str, int, int]]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_corpus_spans_match_reference(spark, corpus, corpus_folder):
    actual = collect_by_id(queries.secret_spans(spark, corpus_folder))
    assert actual.keys() == corpus.keys() and any(row.spans for row in actual.values())
    for doc_id, row in actual.items():
        spans = reference_pattern_scan(corpus[doc_id] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    make_documents_df(spark, [(1, f"é Token = '{'0a' * 12}'")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    serialized = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(serialized.encode()).hexdigest()
    assert queries.secret_spans(spark, str(tmp_path)).collect() == [
        (1, 1, 0, 1, digest, serialized)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "😀 é PassWord : 'hunter22' passwd=short",
        "token:token:abcdefgh ſecret=abcdefgh toKen=abcdefgh",
        f"apikey=AKIA{'X' * 16} AKIA{'X' * 15} token = \"{'0a' * 12}\" {'f' * 23}",
        "secret" + " " * 100_000,
    ],
    ids=["code points", "failing matches", "ties", "long"],
)
def test_fixed_patterns_match_reference_on_edge_cases(scanner, text):
    assert scanner.spans(text) == reference_pattern_scan(text)


def test_detects_high_entropy_strings(scanner):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(1000)]
    num_detected = sum(
        ("random", 4, 4 + len(key)) in scanner.spans(f"use {key} here") for key in keys
    )
    assert num_detected >= 985
    blob = "".join(rng.choices(alphabet, k=200_000))
    assert ("random", 0, len(blob)) in scanner.spans(blob)


@pytest.mark.parametrize(
    "harmless",
    [
        "123e4567-e89b-12d3-a456-426614174000",
        "9E107D9D372BB6826BD81D3542A419D6",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "DE00123456780000001234",
        "XMLHttpRequestUploadFactory",
        "MAX_RETRY_COUNT_PER_HOST_V2",
        "/usr/lib/x86_64-linux-gnu/libssl",
        "files/123e4567-e89b-12d3-a456-426614174000/raw",
        "Donaudampfschifffahrtsgesellschaft",
        "2015-07-20T00-00-00Z_0001",
    ],
)
def test_digests_and_identifiers_are_not_flagged(scanner, harmless):
    assert scanner.spans(f"see {harmless} there") == []


def test_masking_replaces_overlapping_secrets_once(spark, ranks):
    rows = [
        (1, f"é token={'ab12' * 8}-x and {RANDOM_KEY}."),
        (2, None),
        (None, "nothing here"),
    ]
    masked = collect_by_id(
        secret_scans.mask_secrets(make_documents_df(spark, rows), ranks)
    )
    assert (
        masked[1].text == "é token=[SECRET] and [SECRET]." and masked[1].n_chars == 30
    )
    assert (masked[2].text, masked[2].n_chars, masked[None].text) == (
        None,
        None,
        "nothing here",
    )
