"""Logistic regression model of document quality, using language-independent text features."""

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame

from throttlescope.functions.syntax import number, sum_of
from throttlescope.llm.corpus import hash_sample
from throttlescope.llm.tasks import map_text_bytes
from throttlescope.operators.frames import aggregate

# Maximum number of labelled documents used for training.
MAX_TRAINING_ROWS = 100_000

_BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "markup": b"<>[]{}|\\",
    "line_ends": b"\n",
}
_CLASS_MEMBERS = np.array(
    [np.isin(range(256), list(b)) for b in _BYTE_CLASSES.values()], float
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "doubled_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    "long_words",
)

# Smoothing terms added to the byte, word and line denominators, so that a single anomaly does not
# cause a short text to be rejected.
_PLAIN_BYTES = 100
_PLAIN_WORDS = 20
_PLAIN_LINES = 4
_LONG_WORD_BYTES = 24

_L2_PENALTY = 1.0
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log-odds that a document is good, with weights in `FEATURE_NAMES` order."""

    intercept: float
    weights: tuple[float, ...]

    def log_odds(self, features: str) -> str:
        terms = (
            f"{number(weight)} * {features}[{i}]"
            for i, weight in enumerate(self.weights)
        )
        return sum_of([number(self.intercept), *terms])


def text_features() -> Column:
    """Return the `FEATURE_NAMES` ratios of the full `text`, each in [0, 1]; all 0 for empty text."""
    return map_text_bytes(_extract_features, "array<float>")


def fit_quality_model(
    features_df: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Train on the `features` of at most `max_rows` labelled documents, sampled by id hash.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other values are ignored, and
    multiple labels for a document are averaged. With no labels, every document is predicted good.
    """
    valid_labels = labels.selectExpr(
        "doc_id", "CAST(quality AS double) AS good"
    ).filter("good IN (0, 1)")
    # Aggregate to one label per id so that duplicate rows and labels do not cause join fan-out.
    labelled = features_df.join(
        aggregate(valid_labels, ["doc_id"], good="avg(good)"), "doc_id"
    )
    examples = aggregate(labelled, ["doc_id", "good"], features="min(features)")
    sample = hash_sample(examples, "doc_id", max_rows, examples.count())
    if not sample.num_rows:
        return QualityModel(1.0, (0.0,) * len(FEATURE_NAMES))
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    return _fit_logistic(
        features.reshape(-1, len(FEATURE_NAMES)), sample["good"].to_numpy()
    )


def _extract_features(text: bytes) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    word_counts = Counter(words)
    trigrams = set(zip(words, words[1:], words[2:]))
    repetition_counts = (
        len(words) - len(word_counts),
        sum(map(eq, words, words[1:])),
        max(word_counts.values(), default=1) - 1,
        max(len(words) - 2, 0) - len(trigrams),
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        *(_CLASS_MEMBERS @ byte_counts / (len(text) + _PLAIN_BYTES)).tolist(),
        *(count / (len(words) + _PLAIN_WORDS) for count in repetition_counts),
        (len(lines) - len(set(lines))) / (len(lines) + _PLAIN_LINES),
        sum(map(_LONG_WORD_BYTES.__lt__, map(len, word_counts)))
        / (len(word_counts) + _PLAIN_WORDS),
    ]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit a logistic regression on standardised features using Newton's method.

    The L2 penalty keeps the weights finite when the classes are separable.
    """
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    penalty = _L2_PENALTY * np.eye(design.shape[1])

    def loss(beta: np.ndarray) -> float:
        log_odds = design @ beta
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + beta @ penalty @ beta / 2
        )

    beta = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = (1 + np.tanh(design @ beta / 2)) / 2
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - penalty @ beta
        )
        while loss(beta + step) > loss(beta):
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    weights = beta[1:] / scale
    return QualityModel(float(beta[0] - weights @ mean), tuple(weights.tolist()))
