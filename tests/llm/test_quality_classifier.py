"""Tests for quality classifier accuracy on held-out labels and score shrinkage on simulated sites."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_id, make_documents_df, random_text
from throttlescope.llm import quality_classifier, queries
from throttlescope.llm.quality_classifier import classify_quality, shrink_by_site
from throttlescope.llm.quality_model import FEATURE_NAMES, fit_quality_model


def make_evidence_df(spark, rows: list[tuple[str | None, str | None, float]]):
    columns = [list(range(len(rows))), *map(list, zip(*rows, strict=True))]
    return spark.createDataFrame(
        pa.table(columns, ["doc_id", "host", "path", "log_odds"])
    )


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    docs_df = queries.read_table(spark, data_dir)
    train_df = labels_df.filter("doc_id % 2 = 0")
    predictions = collect_by_id(
        classify_quality(
            docs_df, train_df, max_training_rows=150, **queries.SITE_COLUMNS
        )
    )
    held_out = labels_df.filter("doc_id % 2 = 1").collect()
    assert len(predictions) == docs_df.count()
    assert (
        np.mean([predictions[row.doc_id].kept == row.quality for row in held_out])
        >= 0.98
    )


def test_training_deduplicates_rows_and_labels(spark):
    def fit_model(num_rows: int):
        ids_df = spark.range(num_rows).selectExpr("least(id, 9) AS doc_id")
        features_expr = (
            f"array_repeat(float(doc_id / 10), {len(FEATURE_NAMES)}) AS features"
        )
        labels_df = ids_df.selectExpr("doc_id", "int(doc_id > 4) AS quality")
        return fit_quality_model(ids_df.selectExpr("doc_id", features_expr), labels_df)

    assert fit_model(200_000) == fit_model(10)


def test_site_shrinkage_improves_noisy_scores(spark, without_broadcasts):
    rng = np.random.default_rng(0)
    rows, labels = [], []
    for host in range(150):
        host_rate = rng.beta(1.5, 1.5)
        for path in range(300 if host == 0 else 4):
            path_rate = rng.beta(6 * host_rate, 6 * (1 - host_rate))
            for label in rng.random(rng.integers(1, 16)) < path_rate:
                rows.append((f"h{host}", f"p{path}", rng.normal(label - 0.5)))
                labels.append(label)
    predictions = collect_by_id(shrink_by_site(make_evidence_df(spark, rows)))

    def compute_brier_score(score_col: str) -> float:
        return np.mean(
            [(predictions[n][score_col] - label) ** 2 for n, label in enumerate(labels)]
        )

    assert compute_brier_score("score") < 0.93 * compute_brier_score("text_score")


def test_sparse_sites_shrink_toward_corpus_prior(spark):
    rows = [
        ("spam", "a", 0.5),
        ("fine", "a", 0.5),
        ("new", "a", 0.5),
        (None, None, 0.5),
    ]
    rows += [("once", None, -3.0), ("fine", "forum", 0.5)]
    rows += [("spam", "ab"[n % 2], 3.0 if n % 9 == 0 else -3.0) for n in range(200)]
    rows += [("fine", "forum", 3.0 if n % 5 == 0 else -3.0) for n in range(50)]
    for host in ("fine", "h1", "h2", "h3"):
        rows += [(host, "abcd"[n % 4], -3.0 if n % 9 == 0 else 3.0) for n in range(200)]
    predictions = sorted(shrink_by_site(make_evidence_df(spark, rows)).collect())
    spam, fine, new, unknown, singleton, forum = predictions[:6]
    text_score = 1 / (1 + math.exp(-0.5))
    assert max(spam.score, forum.score) < 0.5 < text_score < fine.score
    assert new.score == pytest.approx(text_score) and unknown.score == pytest.approx(
        text_score
    )
    assert spam.host_score < singleton.host_score < unknown.host_score


@pytest.mark.parametrize(
    "labelled", ["(1, 1), (1, 1), (2, NULL), (NULL, 0), (77, 0)", "(77, 1)"]
)
def test_drops_only_blank_texts_without_negative_examples(spark, labelled):
    labels_df = spark.sql(f"VALUES {labelled} AS labels(doc_id, quality)")
    rows = [(n, random_text(30, n)) for n in range(6)] + [
        (6, None),
        (7, " \n"),
        (None, ""),
    ]
    filtered_df = quality_classifier.drop_low_quality(
        make_documents_df(spark, rows), labels_df, **queries.SITE_COLUMNS
    )
    assert collect_by_id(filtered_df).keys() == {*range(6), None}


def test_extracts_host_and_path_from_url(spark):
    urls = "('https://A.example.org/blog/1?x=2'), ('http://b.example.org/top'), ('no url'), (NULL)"
    site_exprs = f"{quality_classifier.URL_HOST}, {quality_classifier.URL_PATH}"
    actual = spark.sql(
        f"SELECT {site_exprs} FROM VALUES {urls} AS pages(url)"
    ).collect()
    assert actual == [
        ("a.example.org", "blog"),
        ("b.example.org", ""),
        (None, None),
        (None, None),
    ]
