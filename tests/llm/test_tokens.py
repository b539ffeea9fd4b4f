"""Tests for encoding, decoding and token statistics against the `tokenizers` library."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import collect_by_id, make_documents_df, physical_plan
from throttlescope.llm import bpe, queries, token_counts, tokenizing

# Fragments that exercise pre-tokenization boundaries when concatenated.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "the",
    "The",
    "'s",
    ".",
    ",",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)
FUZZ_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizing.get_vocabulary_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path) -> bpe.Codec:
    return bpe.Codec(tokenizing.read_vocabulary(path))


@pytest.fixture(scope="module")
def lengths(corpus, library) -> list[int]:
    return sorted(len(library.encode(text or "").ids) for text in corpus.values())


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def encoders(request):
    tokenizer_json = tokenizing.read_vocabulary(
        tokenizing.get_vocabulary_path(request.param)
    )
    return tokenizing.build_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@FUZZ_SETTINGS
@given(TEXTS)
def test_cached_encoder_matches_reference(encoders, text):
    cached_encoder, reference = encoders
    assert (
        np.frombuffer(cached_encoder(text.encode()), "<u4").tolist()
        == reference.encode(text).ids
    )


def test_cache_evicts_entries_at_capacity():
    cache = tokenizing.WordCache(bytes.upper, capacity=16)
    assert all(cache[b"w%d" % n] == b"W%d" % n and len(cache) <= 16 for n in range(100))
    assert b"w0" in cache


@FUZZ_SETTINGS
@given(TEXTS)
def test_bpe_encode_matches_reference_and_round_trips(codec, library, text):
    ids = codec.encode(pa.array([text], pa.string()))
    assert ids.to_pylist() == [library.encode(text).ids]
    assert codec.decode(ids).to_pylist() == [text]


@FUZZ_SETTINGS
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=8))
def test_decode_matches_reference_for_arbitrary_ids(codec, library, ids):
    decoded = codec.decode(pa.array([[7], ids], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_corpus_digests_match_reference(spark, corpus, corpus_folder, library):
    actual = collect_by_id(queries.bpe_round_trip(spark, corpus_folder))
    for doc_id, text in corpus.items():
        ids = library.encode(text or "").ids
        assert actual[doc_id][1:] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text or ""),
        )


def test_encode_decode_round_trips_without_shuffle(spark, corpus, path):
    decoded_df = bpe.decode(bpe.encode(make_documents_df(spark, corpus), path), path)
    assert "Exchange" not in physical_plan(decoded_df)
    assert dict(decoded_df.collect()) == {
        doc_id: text or "" for doc_id, text in corpus.items()
    }


def test_decode_skips_null_and_unknown_ids(spark, path):
    ids_df = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -1, 99999, 65)) AS t(doc_id, ids)"
    )
    assert dict(bpe.decode(ids_df, path).collect()) == {1: "", 2: "ab"}


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, []),
            tokenizing.get_vocabulary_path(queries.WORD_TOKENIZER),
        )


def test_corpus_histogram_matches_reference(spark, corpus_folder, lengths):
    expected = []
    for limit, count in Counter(lengths).items():
        over_limit = [n for n in lengths if n > limit]
        cdf = 1 - len(over_limit) / len(lengths)
        kept_tokens = sum(min(n, limit) for n in lengths)
        totals = len(lengths), sum(lengths)
        tail_totals = len(over_limit), sum(over_limit)
        expected.append(
            (limit, count, *tail_totals, *totals, pytest.approx(cdf), kept_tokens)
        )
    assert (
        sorted(queries.token_length_histogram(spark, corpus_folder).collect())
        == expected
    )


def test_length_quantiles_and_truncation_stats(spark, corpus, path, lengths):
    histogram_df = token_counts.compute_length_histogram(
        make_documents_df(spark, corpus), path
    )
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    limits = [0, 1, 513, 2048, 10**9]
    quantiles_df = token_counts.compute_length_quantiles(
        histogram_df, probabilities
    ).drop("subset")
    ranks = {p: max(math.ceil(p * len(lengths)), 1) for p in probabilities}
    assert dict(quantiles_df.collect()) == {
        p: lengths[rank - 1] for p, rank in ranks.items()
    }
    stats = token_counts.compute_truncation_stats(histogram_df, limits).collect()
    assert {
        row.context_limit: (row.cut_documents, row.kept_tokens) for row in stats
    } == {
        limit: (sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    }


def test_subset_histograms_count_duplicates_and_nulls(spark, path):
    rows = [(1, "a b", "en"), (1, "a b", "en"), (None, "a", "en"), (2, None, None)]
    histogram_df = token_counts.compute_length_histogram(
        make_documents_df(spark, rows), path, subset="lang"
    )
    actual = histogram_df.select(
        "subset", "n_tokens", "n_documents", "total_tokens"
    ).collect()
    assert set(actual) == {("en", 2, 2, 5), ("en", 1, 1, 5), (None, 0, 1, 0)}
