"""A decision tree that predicts a test's ISP from its verdicts and capacities.

A tree only splits a capacity at one of a few hundred quantiles. The tests are therefore counted
per ISP and combination of quantile bins, and the tree is trained on these weighted cells, whose
count is bounded regardless of the number of tests.

Greedy training can use up the maximum depth on small, pure nodes. The most accurate single split
is therefore also computed, and is used instead if it classifies more tests correctly.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import Bucketizer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, lit

from throttlescope.models.features import TEST_FEATURES
from throttlescope.operators.frames import (
    aggregate,
    conform_to_schema,
    with_columns,
    create_empty_df,
    project,
)
from throttlescope.runtime import checkpoint
from throttlescope.schemas import CAPACITY_FIELDS, VERDICT_FIELDS

PREDICTION_SCHEMA = {
    "test_id": "bigint",
    "isp_name": "string",
    "leaf_id": "int",
    "predicted_isp_name": "string",
}

_NUM_BINS = 256
_BIN_COLUMNS = [f"{name}_bin" for name in CAPACITY_FIELDS]
_FEATURE_COLUMNS = [*VERDICT_FIELDS, *_BIN_COLUMNS]


@dataclass(frozen=True)
class IspTree:
    """Each test's leaf and predicted ISP, and the tree's decision rules as indented text."""

    predictions: DataFrame
    rules: str

    def write_rules(self, path: str) -> None:
        spark = self.predictions.sparkSession
        spark.range(1, numPartitions=1).select(lit(self.rules)).write.text(path)


def fit_isp_tree(tests: DataFrame, max_depth: int = 5, seed: int = 0) -> IspTree:
    """Train a tree on the full output of `filter_large_isp_tests` and predict on the same rows."""
    edges = _compute_bin_edges(tests)
    if not edges:
        return IspTree(
            create_empty_df(tests.sparkSession, PREDICTION_SCHEMA),
            "No tests to learn from.",
        )
    binned_df = _bucketize(tests, edges)
    cells = checkpoint(
        aggregate(binned_df, ["isp_name", *_FEATURE_COLUMNS], weight="count(*)")
    )
    # The extra class for unseen labels allows training even when there is only one ISP.
    indexer = StringIndexer(
        inputCol="isp_name", outputCol="label", handleInvalid="keep"
    ).fit(cells)
    labels = list(indexer.labelsArray[0])
    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=_NUM_BINS,
        seed=seed,
        weightCol="weight",
        leafCol="leaf_id",
        rawPredictionCol="",
        probabilityCol="",
    )
    labeled_df = indexer.transform(cells)
    model = classifier.fit(assembler.transform(labeled_df))
    split = _find_best_single_split(labeled_df)
    if split.correct > _count_correct_predictions(
        model, assembler.transform(labeled_df)
    ):
        model = classifier.fit(
            assembler.transform(_binarize_by_split(labeled_df, split))
        )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_isp_name", labels=labels
    )
    predictions_df = label_decoder.transform(
        model.transform(assembler.transform(binned_df))
    )
    return IspTree(
        conform_to_schema(predictions_df, PREDICTION_SCHEMA),
        _format_tree(model.toDebugString, labels, edges),
    )


def _count_correct_predictions(
    model: DecisionTreeClassificationModel, cells: DataFrame
) -> int:
    correct_count_df = aggregate(
        model.transform(cells), [], n="sum(if(prediction = label, weight, 0))"
    )
    return correct_count_df.first().n


def _find_best_single_split(cells: DataFrame) -> Row:
    """Return the feature index (`input`) and last left bin (`last_bin`) that maximize `correct`."""
    unpivot_expr = f"posexplode(array({', '.join(_FEATURE_COLUMNS)})) AS (input, bin)"
    unpivoted_df = project(cells, "label", "weight", unpivot_expr)
    bin_counts_df = aggregate(unpivoted_df, ["input", "bin", "label"], n="sum(weight)")
    candidates_df = with_columns(
        bin_counts_df, last_bin=f"explode(sequence(0, {_NUM_BINS - 1}))"
    )
    split_keys = ["input", "last_bin"]
    branch_counts_df = aggregate(
        with_columns(candidates_df, side="bin <= last_bin"),
        [*split_keys, "side", "label"],
        n="sum(n)",
    )
    majority_counts_df = aggregate(branch_counts_df, [*split_keys, "side"], n="max(n)")
    return (
        aggregate(majority_counts_df, split_keys, correct="sum(n)")
        .orderBy(desc("correct"), *split_keys)
        .first()
    )


def _binarize_by_split(cells: DataFrame, split: Row) -> DataFrame:
    """Binarize the split feature at its threshold and set all other features to zero."""
    feature = _FEATURE_COLUMNS[split.input]
    binarize_expr = (
        f"if({feature} <= {split.last_bin}, {split.last_bin}D, {split.last_bin + 1}D)"
    )
    return project(
        cells,
        "label",
        "weight",
        **dict.fromkeys(_FEATURE_COLUMNS, "0D") | {feature: binarize_expr},
    )


def _compute_bin_edges(tests: DataFrame) -> dict[str, list[float]]:
    """Return the edges of each capacity's left-closed quantile bins, or {} for empty input."""
    probabilities = ", ".join(f"{k / _NUM_BINS}D" for k in range(1, _NUM_BINS))
    quantile_exprs = {
        name: f"percentile_approx({name}, array({probabilities}))"
        for name in CAPACITY_FIELDS
    }
    quantiles = aggregate(tests, [], **quantile_exprs).first().asDict()
    return {
        name: [-math.inf, *sorted(set(values)), math.inf]
        for name, values in quantiles.items()
        if values
    }


def _bucketize(tests: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    binned_df = Bucketizer(
        splitsArray=list(edges.values()), inputCols=list(edges), outputCols=_BIN_COLUMNS
    ).transform(tests)
    # Clear the Bucketizer metadata so the tree does not treat the bins as unordered categories.
    for name in _BIN_COLUMNS:
        binned_df = binned_df.withMetadata(name, {})
    return binned_df


def _format_tree(
    debug_string: str, labels: Sequence[str], edges: Mapping[str, Sequence[float]]
) -> str:
    """Replace the indices in MLlib's debug string with feature names, bin edges and class labels."""

    def format_condition(match: re.Match) -> str:
        feature = TEST_FEATURES[int(match[1])]
        is_left_branch = match[2] == "<="
        if feature not in edges:
            return f"not {feature}" if is_left_branch else feature
        edge = edges[feature][math.floor(float(match[3])) + 1]
        return f"{feature} {'<' if is_left_branch else '>='} {edge}"

    rules = re.sub(
        r"feature (\d+) (<=|>) ([\d.]+)",
        format_condition,
        debug_string.partition("\n")[2],
    )
    return re.sub(
        r"Predict: (\d+)\.0", lambda match: f"Predict: {labels[int(match[1])]}", rules
    )
