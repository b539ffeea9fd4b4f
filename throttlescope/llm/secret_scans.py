"""Detect and mask credentials using regex patterns and a token-efficiency test.

A BPE vocabulary encodes natural text as multi-character tokens, but has no long tokens for random
strings. A long key-like string with few characters per token is therefore reported as `random`,
unless it matches a known digest or identifier format.
"""

import base64
import re
from dataclasses import dataclass
from functools import partial

import tiktoken
from pyspark.sql import DataFrame

from throttlescope.llm.corpus import select_texts, with_edited_text
from throttlescope.llm.tasks import WorkerSingleton, map_text_bytes
from throttlescope.llm.tokenizing import read_vocabulary
from throttlescope.operators.frames import repartition_if_small

MASK = "[SECRET]"

# Secret kind -> (regex that captures the secret in group 1, minimum secret length).
PATTERN_KINDS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"

# Known false positives: strings that tokenize poorly but are not secrets.
_ALLOWLIST_PATTERNS = (
    r"(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}))",  # MD5 to SHA-256
    r"(?i:[0-9a-f]{96}|[0-9a-f]{128})",  # SHA-384 and SHA-512
    r"(?i:md5|sha1|sha256|sha384|sha512)[-=].+",  # digest with an algorithm prefix
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUID
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULID
    r"[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,30}",  # IBAN
    r"[0-9TZ+/_=-]*",  # numbers, dates and separator lines
    r"(?:[A-Z]+|[A-Z]?[a-z]+)[0-9]{0,4}",  # single word
    r"[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+[0-9]{0,3}+)++[A-Z]{0,5}",  # camelCase identifier
)

# Pre-tokenization pattern for byte-level rank files, applied before the BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so longer candidates are tokenized in chunks.
_TOKEN_COUNT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class RandomnessTest:
    """Thresholds for the token-efficiency test.

    A key-like string of at least `min_length` characters is considered random if it averages fewer
    than `chars_per_token` characters per token.
    """

    min_length: int = 20
    chars_per_token: float = 2.0


def find_secrets(
    documents: DataFrame, ranks_path: str, test: RandomnessTest = RandomnessTest()
) -> DataFrame:
    """Return `doc_id` and `secrets` for every row, using the tiktoken rank file at `ranks_path`.

    Each secret has a `kind`, and `start` and exclusive `end` offsets in code points. An assignment
    span covers both the keyword and the value. Secrets are sorted by start, then by kind in
    `PATTERN_KINDS` order with `random` last. Different kinds may overlap. Empty text has no secrets.

    All rows are scanned, including duplicates and rows with a null id. Null text is treated as
    empty and long text is not truncated. Extra columns are ignored. Empty input returns no rows.
    """
    scanner = WorkerSingleton(
        documents.sparkSession,
        partial(SecretScanner, test=test),
        read_vocabulary(ranks_path),
    )
    secrets = map_text_bytes(
        lambda text: scanner.get().spans(text.decode(errors="replace")),
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return select_texts(documents).select("doc_id", secrets.alias("secrets"))


def mask_secrets(
    documents: DataFrame,
    ranks_path: str,
    test: RandomnessTest = RandomnessTest(),
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with `mask`, keeping all rows.

    For assignments, only the value is replaced. Null texts and texts without secrets are unchanged.
    Other columns are preserved, except `n_chars`, which is updated to match the text.
    """
    scanner = WorkerSingleton(
        documents.sparkSession,
        partial(SecretScanner, test=test),
        read_vocabulary(ranks_path),
    )

    def mask_text(data: bytes) -> str | None:
        text = data.decode(errors="replace")
        parts = []
        position = 0
        for _, start, end in scanner.get().spans(text, values_only=True):
            if start >= position:
                parts += [text[position:start], mask]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None

    return with_edited_text(
        repartition_if_small(documents), map_text_bytes(mask_text, "string")
    )


class SecretScanner:
    """Per-worker secret scanner that holds the compiled patterns and the BPE vocabulary."""

    def __init__(self, ranks_text: str, test: RandomnessTest):
        entries = map(str.split, ranks_text.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._vocabulary = tiktoken.Encoding(
            "secrets", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._test = test
        self._patterns = {
            kind: (re.compile(pattern, re.ASCII), min_length)
            for kind, (pattern, min_length) in PATTERN_KINDS.items()
        }
        self._runs = re.compile(rf"[A-Za-z0-9+/_-]{{{test.min_length},}}={{0,2}}")
        self._harmless = re.compile("|".join(_ALLOWLIST_PATTERNS), re.ASCII).fullmatch

    def spans(self, text: str, values_only: bool = False) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) per match. `values_only` narrows assignments to their value."""
        matches = [
            (kind, match)
            for kind, (pattern, min_length) in self._patterns.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        secrets = [
            (kind, *match.span(1 if values_only else 0)) for kind, match in matches
        ]
        matched_spans = {match.span(1) for _, match in matches}
        secrets += [
            (RANDOM_KIND, *candidate.span())
            for candidate in self._runs.finditer(text)
            if candidate.span() not in matched_spans
            and self._is_random(candidate[0].rstrip("="))
        ]
        return sorted(secrets, key=lambda span: span[1])

    def _is_random(self, candidate: str) -> bool:
        # Skip paths and snake_case or kebab-case names whose segments are all allowlisted.
        if self._harmless(candidate) or all(map(self._is_name, candidate.split("/"))):
            return False
        chunks = (
            candidate[i : i + _TOKEN_COUNT_BATCH_SIZE]
            for i in range(0, len(candidate), _TOKEN_COUNT_BATCH_SIZE)
        )
        num_tokens = sum(
            len(self._vocabulary.encode_ordinary(chunk)) for chunk in chunks
        )
        return len(candidate) < self._test.chars_per_token * num_tokens

    def _is_name(self, segment: str) -> bool:
        return bool(self._harmless(segment)) or all(
            map(self._harmless, re.split("[+_-]", segment))
        )
