"""Byte-level BPE encoding and decoding, with token IDs matching the `tokenizers` library.

Encoding merges the symbols of each word in rank order, using a priority queue over a doubly linked
list. It requires no shuffle, and every input row produces an output row, even if `doc_id` is null.
"""

import json
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from throttlescope.llm.corpus import select_texts
from throttlescope.llm.tasks import WorkerSingleton, split_batches
from throttlescope.llm.tokenizing import (
    BYTE_CHARACTERS,
    TOKEN_ID_BYTES,
    CachedByteLevelEncoder,
    WordCache,
    is_byte_level,
    pack,
    read_vocabulary,
)
from throttlescope.operators.frames import project

# Sentinel for word boundaries and for symbols merged into their left neighbour.
_NO_SYMBOL = -1

# Cache size for words without a leading space, such as those at the start of a line.
_UNSPACED_CACHE_SIZE = 80_000


def encode(
    documents: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, plus the decoded `text` if `decoded` is set.

    Empty text yields no tokens. Special tokens are never added, but are recognised in the input.
    """
    codec = WorkerSingleton(
        documents.sparkSession, Codec, _load_validated_vocabulary(tokenizer_path)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_ids = codec.get().encode(batch["text"])
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})
            yield (
                encoded.append_column("text", codec.get().decode(token_ids))
                if decoded
                else encoded
            )

    schema = "doc_id bigint, ids array<int>" + (", text string" if decoded else "")
    return select_texts(documents).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    Null and unknown token IDs are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = WorkerSingleton(
        encoded_df.sparkSession, Codec, _load_validated_vocabulary(tokenizer_path)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "text", codec.get().decode(batch["ids"])
            )

    ids_expr = "coalesce(CAST(ids AS array<int>), array())"
    tokens_df = project(encoded_df, doc_id="CAST(doc_id AS bigint)", ids=ids_expr)
    return tokens_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class Codec:
    """Encodes and decodes Arrow arrays using a tokenizer's vocabulary and merge rules."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        char_to_byte = {
            character: byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        self._byte_ids = [vocab[character] for character in BYTE_CHARACTERS]
        rules = [
            r.split(" ") if isinstance(r, str) else r for r in config["model"]["merges"]
        ]
        self._rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in rules
        ]
        # Merge ranks, indexed by left symbol and then by right symbol.
        self._ranks = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right, _) in enumerate(self._rules):
            self._ranks[left][right] = rank
        self._special = {t["content"].encode(): t["id"] for t in config["added_tokens"]}
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = b"|".join(map(re.escape, longest_first)) or b"(?!)"
        self._around_special = re.compile(b"(" + special_pattern + b")").split
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._words = CachedByteLevelEncoder(self._encode_stretch, self._merge, config)
        self._other_words = WordCache(self._merge, _UNSPACED_CACHE_SIZE)
        id_to_bytes = {token_id: token for token, token_id in self._special.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        # All unknown token IDs map to an extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [
            self._words.encode(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // TOKEN_ID_BYTES
        token_ids = np.frombuffer(b"".join(packed), "<i4")
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), token_ids)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        unknown_id = len(self._spellings) - 1
        token_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.minimum(token_ids.view(np.uint32), unknown_id)
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_stretch(self, segment: bytes) -> bytes:
        """Pre-tokenize into special tokens and words, and encode each. Merges never cross words."""
        if segment in self._special:
            return pack([self._special[segment]])
        if len(parts := self._around_special(segment)) > 1:
            return b"".join(map(self._encode_stretch, parts))
        text = segment.decode(errors="replace")
        words = [
            text[start:end].encode()
            for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]
        return b"".join(map(self._other_words.__getitem__, words))

    def _merge(self, word: bytes) -> bytes:
        """Apply the lowest-ranked merge, leftmost first, until none remain. Runs in O(n log n)."""
        ranks = self._ranks
        rules = self._rules
        size = len(word)
        # The trailing sentinel marks both word boundaries, at index `size` and index -1.
        symbols = [*map(self._byte_ids.__getitem__, word), _NO_SYMBOL]
        prev_links = [*range(-1, size)]
        next_links = [*range(1, size + 2)]
        # Pack rank and position into one integer, which compares faster than a tuple.
        heap = [
            rank * size + pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            left, right, merged = rules[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue  # Stale heap entry: one of the two symbols has already been merged.
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank * size + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank * size + pos)
        return pack([symbol for symbol in symbols if symbol != _NO_SYMBOL])


def _load_validated_vocabulary(path: str) -> str:
    definition = read_vocabulary(path)
    config = json.loads(definition)
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        not is_byte_level(config)
        or "merges" not in model
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition
