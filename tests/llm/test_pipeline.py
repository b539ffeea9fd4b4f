"""Tests for the corpus pipeline stages and for each operator on edge-case inputs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import collect_by_id, make_documents_df, random_text
from throttlescope.llm import queries
from throttlescope.llm.tokenizing import get_vocabulary_path
from throttlescope.runtime import materialize

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "fingerprint component_id listed_id copy_number edited_text owner_id spans start end content "
    "words lines host path features blank kept score quality label n_words n_tokens subset ids "
    "length secrets copies number _salt _key"
).split()

# Expected row count of each report on the edge-case table.
REPORTS = {
    queries.simhash_groups: 5,
    queries.token_length_histogram: 3,
    queries.quality_rule_verdicts: 7,
    queries.license_labels: 6,
    queries.packed_pieces: 7,
    queries.quality_scores: 7,
    queries.repeated_passages: 1,
    queries.bpe_round_trip: 7,
    queries.secret_spans: 7,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Write an empty dataset and one with nulls, duplicate rows and conflicting column names."""
    text = random_text(80, "repeated")
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} {random_text(80, 2)}", None, None),
        (3, None),
        (4, ""),
    ]
    rows += [(None, text), (None, None, None, None)]
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd name.1"]
    }
    edge_case_df = make_documents_df(spark, rows).withColumns(
        extra_columns | {"tags": expr("map('a', 1)")}
    )
    labels_df = spark.sql(
        "VALUES (1, 1), (1, 1), (2, 1), (3, NULL), (NULL, 0) AS t(doc_id, quality)"
    )
    paths = {}
    for name, limit in (("awkward", 100), ("empty", 0)):
        paths[name] = str(tmp_path_factory.mktemp(name))
        edge_case_df.limit(limit).write.parquet(f"{paths[name]}/documents.parquet")
        labels_df.limit(limit).write.parquet(f"{paths[name]}/labels.parquet")
    return paths


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_handle_edge_case_and_empty_tables(spark, folders, report):
    edge_case_df = report(spark, folders["awkward"])
    empty_df = report(spark, folders["empty"])
    assert len(edge_case_df.collect()) == REPORTS[report]
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes


def test_stages_preserve_extra_columns(spark, folders):
    docs_df = queries.read_table(spark, folders["awkward"])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folders["awkward"]))
        assert docs_df.dtypes == input_dtypes
    rows = docs_df.collect()
    assert Counter(row.doc_id for row in rows) == {1: 1, 2: 1, None: 2}
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, folders["awkward"]).count() == 4
    )


def test_empty_corpus_produces_no_sequences(spark, folders, tmp_path):
    corpus_pipeline.main([folders["empty"], str(tmp_path / "packed")])
    assert (
        spark.read.parquet(str(tmp_path / "packed"))
        .select("sequence_id", "ids")
        .isEmpty()
    )


def test_each_stage_applies_its_transformation(spark, corpus_folder):
    shared = random_text(60, "shared")
    original = random_text(4000, "original")
    # The password is a dummy value.
    injected = {
        1001: "BUY!! NOW!! " * 60,
        1002: original,
        1003: f"{original} postscript",
        1004: f"{random_text(200, 4)} {shared}",
        1005: f"{random_text(200, 5)} {shared} password=not-a-real-one",
    }
    docs_df = queries.read_table(spark, corpus_folder).union(
        make_documents_df(spark, injected)
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_folder))
        stage_outputs[name] = {
            doc_id: row.text for doc_id, row in collect_by_id(docs_df).items()
        }
    assert stage_outputs["quality_classifier"].keys() & injected.keys() == {
        1002,
        1003,
        1004,
        1005,
    }
    assert stage_outputs["simhash_near_dedup"].keys() & injected.keys() == {
        1002,
        1004,
        1005,
    }
    assert (
        stage_outputs["substring_dedup"][1005]
        == f"{random_text(200, 5)}  password=not-a-real-one"
    )
    final_texts = stage_outputs["secret_scans"]
    assert final_texts[1005] == f"{random_text(200, 5)}  password=[SECRET]"
    assert (final_texts[1002], final_texts[1004]) == (injected[1002], injected[1004])
    packed_ids = {}
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, corpus_folder).collect()
    for row in sorted(pieces, key=lambda row: row.start):
        packed_ids.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.WORD_TOKENIZER))
    assert packed_ids == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in final_texts.items()
    }
