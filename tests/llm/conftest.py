"""Fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="session")
def corpus(data_root) -> dict[int, str | None]:
    """Return the sf0.001 sample texts plus the edge-case texts, keyed by document id."""
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    return dict(enumerate([*table["text"].to_pylist(), *EDGE_CASE_TEXTS]))


@pytest.fixture(scope="session")
def corpus_folder(spark, corpus, data_root, tmp_path_factory) -> str:
    """Return a directory with `corpus` as its `documents` table, plus the sample `labels`."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, corpus).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = pq.read_table(data_root / "sf0.001" / "labels.parquet")
    pq.write_table(labels, corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
