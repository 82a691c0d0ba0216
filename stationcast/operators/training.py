"""Boosted regression trees: cross-validated grid search, refit and reports.

The model is a Spark ML pipeline: the encoding stages of
:mod:`stationcast.operators.encoding` followed by a ``GBTRegressor`` with
squared-error loss, 32 bins and no subsampling.

Cross-validation keeps preprocessing inside each fold: the encoding and
scaling stages are fitted on the fold's own training rows, and the fold's
encoded rows are cached once and shared by every grid point of that fold.
Without subsampling, boosting is deterministic and sequential, so a model
with fewer iterations is exactly the first trees of a longer one; each
(fold, depth, step) therefore trains once with the largest ``maxIter`` of the
grid and the validation error of every smaller ``maxIter`` is read from
``evaluateEachIteration``, which scores every prefix of the ensemble in one
pass. The fits themselves run concurrently from a small thread pool, the
way ``CrossValidator(parallelism=...)`` does.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators import encoding
from stationcast.schemas import TARGET_COL


METRIC_LOSSES = {"mae": "absolute", "rmse": "squared"}
"""Tuning metric -> the loss that Spark averages for it."""


@dataclass(frozen=True)
class TuningSpec:
    """Grid, folds, metric and fixed settings of the boosted-tree search.

    The grid is ordered by maxIter, then maxDepth, then stepSize ascending;
    ties of the mean validation error go to the earliest grid point. The error
    is measured by ``metric``, ``mae`` or ``rmse``.
    """

    max_iters: tuple[int, ...] = (50, 100)
    max_depths: tuple[int, ...] = (5, 7, 10)
    step_sizes: tuple[float, ...] = (0.05, 0.1)
    num_folds: int = 3
    max_bins: int = 32
    seed: int = 20240101
    parallelism: int = 18
    metric: str = "mae"

    def __post_init__(self) -> None:
        if self.metric not in METRIC_LOSSES:
            raise ValueError(f"unknown tuning metric {self.metric!r}, expected one of {', '.join(METRIC_LOSSES)}")

    def grid(self) -> list[tuple[int, int, float]]:
        return [
            (i, d, s)
            for i, d, s in product(sorted(self.max_iters), sorted(self.max_depths), sorted(self.step_sizes))
        ]


DEFAULT_TUNING = TuningSpec()


TREES_BETWEEN_CHECKPOINTS = 2
"""The residuals' lineage carries every tree since the last checkpoint, and each task of each
tree level has to load it. This does not change the model."""


def gbt_regressor(max_iter: int, max_depth: int, step_size: float, spec: TuningSpec = DEFAULT_TUNING,
                  label: str = TARGET_COL) -> GBTRegressor:
    """The boosted-tree estimator with the fixed settings of ``spec``."""
    return GBTRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=spec.max_bins,
        lossType="squared",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=spec.seed,
        checkpointInterval=TREES_BETWEEN_CHECKPOINTS,
    )


ROWS_PER_TRAINING_PARTITION = 10_000
"""Tree training runs one small distributed job per tree level, so a
partition per ~10k rows balances per-task work against per-task overhead."""


def training_partitions(rows: int, side_by_side: int = 1) -> int:
    """Partitions for ``rows`` training rows: their size stays the same as the rows grow.

    Fits that run ``side_by_side`` fill the cores together, so each is cut into
    that many times fewer, larger partitions and starts fewer tasks.
    """
    return max(1, -(-rows // (ROWS_PER_TRAINING_PARTITION * side_by_side)))


def spread_for_training(df: DataFrame, rows: int | None = None, side_by_side: int = 1) -> DataFrame:
    """``df`` redistributed into :func:`training_partitions` partitions."""
    rows = df.count() if rows is None else rows
    return df.repartition(training_partitions(rows, side_by_side))


ENCODED_PARTITIONS_TOGETHER = 4
"""Encoded rows are cheaper to read than raw ones, so the trees grow on fewer, larger partitions."""


def fit_gbt(train: DataFrame, max_iter: int, max_depth: int, step_size: float, spec: TuningSpec = DEFAULT_TUNING,
            layout: encoding.SlotLayout = encoding.LAYOUT, side_by_side: int = 1) -> PipelineModel:
    """Encoding, scaling and boosted trees fitted on ``train``, as one model; ``side_by_side`` is the
    number of fits that run at once.

    The rows are encoded once and kept while the trees grow, as every tree level reads them.
    """
    rows = train.count()
    spread = spread_for_training(train, rows, side_by_side)
    prep = Pipeline(stages=layout.stages()).fit(spread)
    partitions = training_partitions(rows, side_by_side * ENCODED_PARTITIONS_TOGETHER)
    encoded = prep.transform(spread).select("features", TARGET_COL).coalesce(partitions)
    encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees = gbt_regressor(max_iter, max_depth, step_size, spec).fit(encoded)
    finally:
        encoded.unpersist()
    return PipelineModel([*prep.stages, trees])


def cross_validate(spark: SparkSession, train: DataFrame, fold_col: str = "fold",
                   spec: TuningSpec = DEFAULT_TUNING, label: str = TARGET_COL) -> DataFrame:
    """Validation error of every grid point on every fold (one row each).

    Each fit trains on the other folds and is scored on its own fold. The error's
    column is named for the metric, such as validation_mae.
    """
    longest = max(spec.max_iters)
    grid = list(product(sorted(spec.max_depths, reverse=True), sorted(spec.step_sizes)))
    at_once = max(1, min(spec.parallelism, len(grid) * spec.num_folds))
    prepared = []
    try:
        for fold in range(spec.num_folds):
            fit_rows = train.filter(F.col(fold_col) != fold)
            val_rows = train.filter(F.col(fold_col) == fold)
            prep = encoding.fit_preprocessing(fit_rows)
            n_fit, n_val = fit_rows.count(), val_rows.count()
            fit_data = spread_for_training(prep.transform(fit_rows).select("features", label), n_fit, at_once)
            val_data = spread_for_training(prep.transform(val_rows).select("features", label), n_val, at_once)
            fit_data = fit_data.persist(StorageLevel.MEMORY_AND_DISK)
            val_data = val_data.persist(StorageLevel.MEMORY_AND_DISK)
            prepared.append((fold, fit_data, val_data, n_fit, n_val))

        def run(task):
            (fold, fit_data, val_data, n_fit, n_val), depth, step = task
            model: GBTRegressionModel = gbt_regressor(longest, depth, step, spec, label).fit(fit_data)
            errors = model.evaluateEachIteration(val_data, METRIC_LOSSES[spec.metric])
            if spec.metric == "rmse":
                errors = [math.sqrt(e) for e in errors]
            return [
                (it, depth, float(step), fold, n_fit, n_val, float(errors[it - 1]))
                for it in sorted(spec.max_iters)
            ]

        # The deepest trees take longest and go first, so that no long fit is left to run alone.
        tasks = [(fold, *point) for point in grid for fold in prepared]
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            rows = [row for result in pool.map(run, tasks) for row in result]
    finally:
        for _, fit_data, val_data, _, _ in prepared:
            fit_data.unpersist()
            val_data.unpersist()
    rows.sort(key=lambda r: (r[0], r[1], r[2], r[3]))
    return spark.createDataFrame(
        rows, "max_iter INT, max_depth INT, step_size DOUBLE, fold INT, train_rows BIGINT, validation_rows BIGINT, "
        f"validation_{spec.metric} DOUBLE"
    )


def cv_summary(cv: DataFrame, metric: str = "mae") -> DataFrame:
    """Mean validation error per grid point."""
    return cv.groupBy("max_iter", "max_depth", "step_size").agg(F.avg(f"validation_{metric}").alias(f"mean_{metric}"))


def best_grid_point(cv: DataFrame, metric: str = "mae") -> DataFrame:
    """The grid point with the least mean error, ties to the earliest in grid order."""
    return cv_summary(cv, metric).orderBy(f"mean_{metric}", "max_iter", "max_depth", "step_size").limit(1)


def tree_shapes(model: PipelineModel) -> list[tuple[int, float, int, int]]:
    """(tree, weight, depth, leaves) of every tree of the boosted model."""
    gbt = model.stages[-1]
    return [
        (i, float(w), int(t.depth), (int(t.numNodes) + 1) // 2)
        for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))
    ]


def slot_importances(model: PipelineModel) -> list[tuple[int, str, str, float]]:
    """(slot, source column, kind, importance) of every input slot."""
    importances = model.stages[-1].featureImportances.toArray()
    names = encoding.LAYOUT.names(model)
    return [(i, names[i][0], names[i][1], float(v)) for i, v in enumerate(importances)]
