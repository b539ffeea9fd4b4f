"""Tests that packed sequences contain every token exactly once, with little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, physical_plan, random_text
from throttlescope.llm import packing, queries
from throttlescope.llm.tokenizing import pack, get_vocabulary_path


def covered(parts: list[tuple[int, int]]) -> int:
    """Return the total span length, asserting that spans run from 0 with no gaps or overlaps."""
    end = 0
    for start, length in sorted(parts):
        assert start == end and length > 0
        end += length
    return end


def make_blank_documents(lengths: list[int]) -> list[packing.Piece]:
    return [
        packing.Piece(n, length, 0, pack([0] * length))
        for n, length in enumerate(lengths)
    ]


def test_packed_pieces_cover_every_corpus_token_once(spark, corpus, corpus_folder):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.WORD_TOKENIZER))
    ids = {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in corpus.items()
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for row in queries.packed_pieces(spark, corpus_folder).collect():
        token_ids = np.array(ids[row.doc_id], "<u4")
        assert row.doc_tokens == len(token_ids)
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start : row.start + row.length].tobytes()
        )
        spans_by_doc[row.doc_id].append((row.start, row.length))
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert {n: covered(spans) for n, spans in spans_by_doc.items()} == {
        n: len(ids[n]) for n in ids
    }
    sequence_lengths = [covered(spans) for spans in spans_by_sequence.values()]
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.97 * 2048 * len(
        sequence_lengths
    )


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(1)
    documents = make_blank_documents([rng.randint(1, 20) for _ in range(600)])
    fill_levels = {}

    def compute_cost(sequence_id: int | None, length: int) -> int:
        new_levels = fill_levels | {
            sequence_id: fill_levels.get(sequence_id, 0) + length
        }
        return sum(
            count**2
            for level, count in Counter(new_levels.values()).items()
            if level < 20
        )

    for sequence_id, offset, piece in packing.Packer(20, min_filled_gap=20).pack(
        documents
    ):
        candidates = [
            None,
            *(n for n in fill_levels if fill_levels[n] + piece.length <= 20),
        ]
        min_cost = min(
            compute_cost(candidate, piece.length) for candidate in candidates
        )
        assert piece.length == piece.doc_tokens and offset == fill_levels.get(
            sequence_id, 0
        )
        assert compute_cost(sequence_id, piece.length) == min_cost
        fill_levels[sequence_id] = offset + piece.length


@pytest.mark.parametrize(
    "lengths", [[1025] * 9000, [2048, 4096, 2049, 1] * 50, [700] * 999]
)
def test_padding_is_bounded_for_edge_case_lengths(lengths):
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for sequence_id, offset, piece in packing.Packer(2048, 16).pack(
        make_blank_documents(lengths)
    ):
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[sequence_id].append((offset, piece.length))
    assert [covered(spans_by_doc[n]) for n in range(len(lengths))] == lengths
    sequence_lengths = sorted(map(covered, spans_by_sequence.values()))
    assert sequence_lengths[1] > 2048 - 16 and sequence_lengths[-1] <= 2048


def test_most_documents_are_not_split():
    rng = random.Random(2)
    lengths = [min(1 + int(rng.expovariate(1 / 600)), 2048) for _ in range(20_000)]
    pieces = list(packing.Packer(2048, 16).pack(make_blank_documents(lengths)))
    assert len(pieces) < 1.02 * len(lengths)


def test_sequences_are_assembled_and_padded(spark):
    rows = [(1, random_text(30, 1)), (2, None), (2, None), (None, "no id")]
    path = get_vocabulary_path(queries.WORD_TOKENIZER)
    pieces_df = packing.pack_documents(
        make_documents_df(spark, rows, parts=1), path, end_id=1, context_length=32
    )
    assert "Exchange" not in physical_plan(pieces_df)
    sequences = packing.assemble_sequences(
        pieces_df, pad_id=70_000, context_length=32
    ).collect()
    token_counts = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (
            ids[row.n_tokens :] == [70_000] * (32 - row.n_tokens)
            and row.offsets[0] == 0
        )
        token_counts.update(ids[: row.n_tokens])
    tokenizer = Tokenizer.from_file(path)
    assert token_counts == Counter(
        n for _, text in rows for n in [*tokenizer.encode(text or "").ids, 1]
    )
