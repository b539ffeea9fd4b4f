"""Encode text with a `tokenizers` file, caching the token ids of each word per worker.

Token ids are passed around as *packed* bytes: little-endian unsigned 32-bit integers.
"""

import codecs
import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from throttlescope.llm.tasks import WorkerSingleton

TOKEN_ID_BYTES = 4

# Maps UTF-8 text to packed token ids.
Encoder = Callable[[bytes], bytes]

# Vocabularies are broadcast, so their size is limited.
MAX_VOCABULARY_BYTES = 64 * 2**20

# A full cache uses about 100 MB per worker.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 48

# UTF-8 lead bytes that never start a whitespace character.
_PRINTABLE_LEAD_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Fast path: most words are ASCII, Latin-1 or basic Cyrillic letters with optional trailing
# punctuation. No tokenizer splits or composes these letters, so they only need the BPE merge step.
_LETTER_PATTERN = (
    rb"[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|\xd0[\x90-\xbf]|\xd1[\x80-\x8f]"
)
_match_plain_word = re.compile(
    rb"((?:%s)++)([!-&(-/:;?]*+)" % _LETTER_PATTERN
).fullmatch

# Vocabularies map visible Latin-1 bytes to themselves, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Tokenizers with an end-of-word suffix lowercase the text, split it into words and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def get_vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file as text. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_text(encoding="utf-8")


def broadcast_encoder(spark: SparkSession, path: str) -> WorkerSingleton[Encoder]:
    """Broadcast an encoder that gives the same ids as `tokenizers`, adding no special tokens."""
    return WorkerSingleton(spark, build_encoder, read_vocabulary(path))


def build_encoder(definition: str) -> Encoder:
    """Build a cached per-word encoder if that preserves the ids, or else a whole-text encoder."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)
    model = tokenizer.model

    def encode(text: bytes) -> bytes:
        return pack(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def apply_merges(word: bytes) -> bytes:
        byte_chars, _ = codecs.charmap_decode(word, "strict", BYTE_CHARACTERS)
        return pack([token.id for token in model.tokenize(byte_chars)])

    def encode_word(word: bytes) -> bytes:
        if not (match := _match_plain_word(word)):
            return encode(word)
        letters, punctuation = match.groups()
        lowered = letters.decode().lower().encode()
        return (
            apply_merges(word)
            if lowered == word
            else cache[lowered] + cache[punctuation]
        )

    if is_byte_level(config):
        return CachedByteLevelEncoder(encode, apply_merges, config).encode
    if _uses_end_of_word_suffix(config):
        cache = WordCache(encode_word)
        return lambda text: b"".join(map(cache.__getitem__, text.split()))
    return encode


def pack(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache(dict):
    """A bounded cache that maps words to their packed token ids."""

    def __init__(self, encode: Encoder, capacity: int = _MAX_CACHED_WORDS):
        self._encode = encode
        self._capacity = capacity

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                # Evict the newest entries, since frequent words tend to be cached early.
                for _ in range(1 + self._capacity // 8):
                    self.popitem()
            self[word] = ids
        return ids


class CachedByteLevelEncoder:
    """A byte-level encoder with a per-word cache.

    A space before a visible character starts a new pre-token, so text can safely be split there.
    `encode` accepts any text, while `apply_merges` requires a single word.
    """

    def __init__(self, encode: Encoder, apply_merges: Encoder, config: dict):
        reserved_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        lead_bytes = re.escape(_PRINTABLE_LEAD_BYTES.translate(None, reserved_bytes))
        self._split = re.compile(b" (?=[" + lead_bytes + b"])").split
        self._encode, self._merge = encode, apply_merges
        self._words = WordCache(self._encode_after_space)
        self._punctuation = WordCache(apply_merges, _MAX_CACHED_WORDS // 100)

    def encode(self, text: bytes) -> bytes:
        first, *rest = self._split(text)
        return self._encode(first) + b"".join(map(self._words.__getitem__, rest))

    def _encode_after_space(self, word: bytes) -> bytes:
        if not (match := _match_plain_word(word)):
            return self._encode(b" " + word)
        letters, punctuation = match.groups()
        if punctuation:
            return self._words[letters] + self._punctuation[punctuation]
        return self._merge(b" " + word)


def is_byte_level(config: dict) -> bool:
    """Return whether a tokenizer splits unnormalized text with the standard byte-level pattern."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        _has_plain_tokens(config)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _uses_end_of_word_suffix(config: dict) -> bool:
    return (
        _has_plain_tokens(config)
        and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
    )


def _has_plain_tokens(config: dict) -> bool:
    """Return whether encoding is deterministic and added tokens are context-independent tags."""
    return not config["model"].get("dropout") and all(
        re.fullmatch(r"<\S+>", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
