"""K-means clustering of tests by verdict and capacity.

K-means needs many iterations and several initializations, so it runs on the weighted cells of a
fine grid. The grid is built in one pass, and its cell count grows slowly with the number of tests.

The grid is refined while its quantization error is too high. That only happens if nearly all tests
lie within a few cells of a centroid, so even the finest grid has about sqrt(n) non-empty cells.
"""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from throttlescope.functions.syntax import number, sum_of
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    create_empty_df,
    project,
)
from throttlescope.runtime import checkpoint, run_concurrently
from throttlescope.schemas import CAPACITY_FIELDS, VERDICT_FIELDS

CLUSTER_SCHEMA = {
    "test_id": "bigint",
    "z_upcapacity": "double",
    "z_downcapacity": "double",
    "cluster": "int",
}

_Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in CAPACITY_FIELDS)
_FEATURE_COLUMNS = (*VERDICT_FIELDS, *_Z_SCORE_COLUMNS)

# Initial cell width, in standard deviations.
_GRID_CELL_SIZE = 0.1
# Maximum within-cell sum of squares, as a fraction of the within-cluster sum of squares.
_MAX_QUANTIZATION_ERROR = 0.05
_GRID_REFINEMENT_FACTOR = 8
# k-means|| favors the many sparse cells in the tails, so also try random initialization.
_INIT_MODES = ("k-means||", "random") * 3


def cluster_tests(tests: DataFrame, clusters: int = 5) -> DataFrame:
    """Cluster the output of `filter_large_isp_tests` by verdicts and standardized capacities."""
    scaled_df = _standardize(tests)
    model = _fit_on_grid(scaled_df, clusters)
    if model is None:
        return create_empty_df(tests.sparkSession, CLUSTER_SCHEMA)
    distances = (
        sum_of(
            f"pow({name} - {number(coord)}, 2)"
            for name, coord in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in sorted(map(tuple, model.clusterCenters()))
    )
    distances_df = with_columns(scaled_df, distances=f"array({', '.join(distances)})")
    nearest_cluster = "int(array_position(distances, array_min(distances)) - 1)"
    return project(distances_df, "test_id", *_Z_SCORE_COLUMNS, cluster=nearest_cluster)


def _standardize(tests: DataFrame) -> DataFrame:
    """Add a z-score column for each capacity, set to 0 if the capacity is constant."""
    moments = {
        name: f"struct(avg({name}), if(min({name}) < max({name}), stddev_samp({name}), NULL))"
        for name in CAPACITY_FIELDS
    }
    z_scores = {}
    for name, (mean, stddev) in (
        aggregate(tests, [], **moments).first().asDict().items()
    ):
        z_scores[f"z_{name}"] = (
            f"({name} - {number(mean)}) / {number(stddev)}" if stddev else "0D"
        )
    return with_columns(tests, **z_scores)


def _fit_on_grid(scaled_df: DataFrame, clusters: int) -> KMeansModel | None:
    """Return the best model on the first sufficiently fine grid, or None for empty input."""
    cell_size = _GRID_CELL_SIZE
    while True:
        cells = _aggregate_grid_cells(scaled_df, cell_size)
        n_cells, quantization_error = aggregate(
            cells, [], n="count(*)", blur="sum(scatter)"
        ).first()
        if not n_cells:
            return None
        if n_cells > clusters or not quantization_error:
            model = _best_fit(cells, clusters)
            if (
                quantization_error
                <= _MAX_QUANTIZATION_ERROR * model.summary.trainingCost
            ):
                return model
        cell_size /= _GRID_REFINEMENT_FACTOR


def _aggregate_grid_cells(scaled_df: DataFrame, side: float) -> DataFrame:
    """Compute the centroid, row count and sum of squares per verdict pair and grid cell."""
    x, y = (f"rint({score} / {number(side)})" for score in _Z_SCORE_COLUMNS)
    binned_df = with_columns(scaled_df, cell_x=x, cell_y=y)
    # Floating-point error can give identical values a nonzero variance.
    variances = (
        f"if(min({score}) < max({score}), var_pop({score}), 0)"
        for score in _Z_SCORE_COLUMNS
    )
    cells = aggregate(
        binned_df,
        [*VERDICT_FIELDS, "cell_x", "cell_y"],
        weight="count(*)",
        scatter=f"count(*) * {sum_of(variances)}",
        **{score: f"avg({score})" for score in _Z_SCORE_COLUMNS},
    )
    assembler = VectorAssembler(inputCols=list(_FEATURE_COLUMNS), outputCol="features")
    return checkpoint(assembler.transform(cells))


def _best_fit(cells: DataFrame, clusters: int) -> KMeansModel:
    # The block solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(k=clusters, weightCol="weight", solver="row", initMode=mode, seed=seed)
        for seed, mode in enumerate(_INIT_MODES)
    ]
    models = run_concurrently(
        cells.sparkSession, *[partial(kmeans.fit, cells) for kmeans in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
