"""Model jobs: tuning, refit, predictions, importances, comparisons and the
whole forecast run.

A tuned run starts from the feature table saved by the checkpoint stage, so
its lineage begins at files, and it is itself stored: the cross-validation
table and the refitted pipeline are written as one committed version under
the checkpoint folder. Every report on the tuned model (CV table, best
settings, predictions, importances, comparisons, results document) reads
that stored run, so the grid search runs once per input and settings, also
across processes and after a stop.
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import stationcast
from stationcast.functions.columns import regression_metric_columns, utc_day, utc_year_start
from stationcast.operators import encoding, holdout, quality, scoring, training
from stationcast.operators.training import DEFAULT_TUNING, TuningSpec
from stationcast.plans import flows, jobs
from stationcast.plans.flows import WEATHER, ForecastConfig
from stationcast.schemas import CATEGORICAL_FEATURES, FEATURES, MODEL_NAMES, SERIES_KEYS, TARGET_COL, TIME_COL
from stationcast.sources import files
from stationcast.sources.tables import read_inputs

KEYS = [*SERIES_KEYS, TIME_COL]
PREDICTORS = {"GBT": "prediction", **scoring.BASELINES}
"""Model name -> prediction column, in report order."""

FIXED_PARAMS = (100, 7, 0.1)
"""maxIter, maxDepth and stepSize of the single boosted-tree fits."""


@dataclass
class TunedRun:
    """A finished grid search: the CV table, the winner and its refit."""

    cv: DataFrame
    best: tuple[int, int, float, float]
    model: PipelineModel


_LOCK = threading.Lock()


def _digest(*parts) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:12]


def saved_features(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER) -> DataFrame:
    """The cohort feature table, computed once and read back from files."""
    return jobs.stage_checkpoint(spark, data_dir, config)


def tune(spark: SparkSession, train: DataFrame, folder: str, spec: TuningSpec = DEFAULT_TUNING) -> TunedRun:
    """Cross-validate the grid on ``train``, refit the best point on all of
    it, and store both under ``folder``; reuse a stored run when present."""
    def write(target: str) -> None:
        folds = train.withColumn("fold", holdout.fold_column(spec.num_folds))
        cv = training.cross_validate(spark, folds, "fold", spec)
        best = training.best_grid_point(cv, spec.metric).first()
        model = training.fit_gbt(train, best["max_iter"], best["max_depth"], best["step_size"], spec)
        cv.write.parquet(f"{target}/cv")
        model.write().save(f"{target}/model")

    with _LOCK:
        path = files.stored(spark, folder, write)
    cv = spark.read.parquet(f"{path}/cv")
    best = training.best_grid_point(cv, spec.metric).first()
    return TunedRun(
        cv=cv,
        best=(best["max_iter"], best["max_depth"], best["step_size"], best[f"mean_{spec.metric}"]),
        model=PipelineModel.load(f"{path}/model"),
    )


def saved_model(spark: SparkSession, folder: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model stored at ``folder``, fitted and stored first if there is none."""
    with _LOCK:
        path = files.stored(spark, folder, lambda target: fit().write().save(f"{target}/model"))
    return PipelineModel.load(f"{path}/model")


def content_fingerprint(df: DataFrame) -> str:
    """An order-independent fingerprint of a table's rows: row count and the
    exact sum of a 64-bit hash of every row, from one partial aggregation."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}"


def tuned_run(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER,
              spec: TuningSpec = DEFAULT_TUNING) -> TunedRun:
    """The tuned model of the cohort of ``data_dir``."""
    split = flows.split_features(saved_features(spark, data_dir, config), config)
    return tune_on(spark, split.filter(F.col("split") == "train"), config, spec)


def tune_on(spark: SparkSession, train: DataFrame, config: ForecastConfig = WEATHER,
            spec: TuningSpec = DEFAULT_TUNING) -> TunedRun:
    """The tuned model of ``train``, stored under a name derived from the
    rows' content and the settings: the same rows reuse the same run, from
    whichever files they were read."""
    folder = files.work_dir(spark, "tuning", _digest(content_fingerprint(train), config, spec, stationcast.__version__))
    return tune(spark, train, folder, spec)


def fixed_model(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER,
                spec: TuningSpec = DEFAULT_TUNING) -> PipelineModel:
    """The boosted trees with the fixed settings, fitted on the train rows."""
    folder = files.work_dir(spark, "models", _digest(jobs.checkpoint_name(spark, data_dir, config), spec, FIXED_PARAMS))

    def fit() -> PipelineModel:
        split = flows.split_features(saved_features(spark, data_dir, config), config)
        return training.fit_gbt(split.filter(F.col("split") == "train"), *FIXED_PARAMS, spec)

    return saved_model(spark, folder, fit)


# -- encoding reports -----------------------------------------------------------


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.split_features(saved_features(spark, data_dir))


def _preprocessing(spark: SparkSession, data_dir: str) -> PipelineModel:
    folder = files.work_dir(spark, "encoders", jobs.checkpoint_name(spark, data_dir))
    return saved_model(spark, folder, lambda: encoding.fit_preprocessing(_split(spark, data_dir).filter(F.col("split") == "train")))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each categorical label by training frequency."""
    return encoding.category_index(_split(spark, data_dir).filter(F.col("split") == "train"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot position of each categorical feature of every split row."""
    return encoding.one_hot_positions(_split(spark, data_dir), _preprocessing(spark, data_dir))


def assemble_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven numeric features of every feature row, in slot order."""
    return encoding.numeric_layout(saved_features(spark, data_dir))


def scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features divided by their training standard deviation."""
    return encoding.scaled_numeric(_split(spark, data_dir), _preprocessing(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonzero slots of every row's full model input."""
    return encoding.feature_slots(_split(spark, data_dir), _preprocessing(spark, data_dir))


# -- model reports ---------------------------------------------------------------


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of every tree of the fixed-settings boosted model."""
    shapes = training.tree_shapes(fixed_model(spark, data_dir))
    return spark.createDataFrame(shapes, "tree INT, weight DOUBLE, depth INT, leaves INT")


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MAE of every grid point on every fold."""
    return tuned_run(spark, data_dir).cv


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated MAE of every grid point."""
    return training.cv_summary(tuned_run(spark, data_dir).cv).orderBy("max_iter", "max_depth", "step_size")


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning grid point and its mean MAE."""
    it, depth, step, mae = tuned_run(spark, data_dir).best
    return spark.createDataFrame(
        [(int(it), int(depth), float(step), float(mae))], "max_iter INT, max_depth INT, step_size DOUBLE, mean_mae DOUBLE"
    )


def _predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuned_run(spark, data_dir).model.transform(_split(spark, data_dir))


def gbt_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refitted best model's prediction for every split row."""
    return _predicted(spark, data_dir).select(*KEYS, "split", F.col(TARGET_COL).alias("label"), "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of the eleven numeric slots of the best model."""
    rows = [(slot, name, imp) for slot, name, kind, imp in training.slot_importances(tuned_run(spark, data_dir).model)
            if kind == "numeric"]
    return spark.createDataFrame(rows, "slot INT, feature STRING, importance DOUBLE")


def top_k_importances(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k most important numeric features, largest first."""
    ranked = sorted(feature_importance(spark, data_dir).collect(), key=lambda r: (-r["importance"], r["slot"]))[:k]
    return spark.createDataFrame(
        [(i + 1, r["feature"], r["importance"]) for i, r in enumerate(ranked)], "rank INT, feature STRING, importance DOUBLE"
    )


def grouped_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance per source column, one-hot blocks summed."""
    totals: dict[tuple[str, str], float] = {}
    for _, name, kind, imp in training.slot_importances(tuned_run(spark, data_dir).model):
        totals[(name, kind)] = totals.get((name, kind), 0.0) + imp
    for c in CATEGORICAL_FEATURES:
        totals.setdefault((c, "categorical"), 0.0)
    rows = [(name, kind, imp) for (name, kind), imp in totals.items()]
    return spark.createDataFrame(rows, "feature STRING, kind STRING, importance DOUBLE")


def _metrics_by_model_split(scored: DataFrame) -> DataFrame:
    """A row per model and split, also for a split without rows."""
    long = scoring.long_predictions(scored, PREDICTORS)
    metrics = long.groupBy("model", "split").agg(*regression_metric_columns("label", "prediction",
                                                                           names=("n", "mae", "rmse", "r2")))
    every = scored.sparkSession.createDataFrame(list(product(MODEL_NAMES, ("train", "test"))), "model STRING, split STRING")
    return every.join(metrics, ["model", "split"], "left").na.fill(0, ["n"])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees and the three baselines on the same test rows."""
    return scoring.model_comparison(_predicted(spark, data_dir), PREDICTORS)


def per_series_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned trees and the three baselines scored per station series and
    split, in one grouped aggregation over the cohort's predictions."""
    metrics = scoring.model_split_metrics(_predicted(spark, data_dir), PREDICTORS, keys=list(SERIES_KEYS))
    return metrics.select(*SERIES_KEYS, "split", "model", "n", "mae", "rmse", "r2")


def _eight_rows(metrics: DataFrame) -> DataFrame:
    order = F.create_map(*[x for i, m in enumerate(MODEL_NAMES) for x in (F.lit(m), F.lit(i))])
    return metrics.select("model", "split", "n", "mae", "rmse", "r2").orderBy(
        order[F.col("model")], F.col("split").desc()
    )


RESULTS = T.StructType(
    [
        T.StructField("best_params", T.StructType([
            T.StructField("maxIter", T.IntegerType()),
            T.StructField("maxDepth", T.IntegerType()),
            T.StructField("stepSize", T.DoubleType()),
        ])),
        T.StructField("models", T.MapType(T.StringType(), T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType())))),
        T.StructField("feature_importance", T.ArrayType(T.StructType([
            T.StructField("feature", T.StringType()),
            T.StructField("importance", T.DoubleType()),
        ]))),
    ]
)


def write_results(spark: SparkSession, run: TunedRun | None, metrics: DataFrame, folder: str) -> DataFrame:
    """Write the results document (best settings, metrics by model and split,
    numeric importances largest first) to a new folder and return it read back as one row.

    The document is built from bounded summaries: one grid point, eight
    metric rows and the model's slot importances. Without a tuned run it has
    no best settings and no importances.
    """
    models: dict[str, dict[str, dict[str, float]]] = {}
    for r in metrics.collect():
        models.setdefault(r["model"], {})[r["split"]] = {"mae": r["mae"], "rmse": r["rmse"], "r2": r["r2"]}
    slots = training.slot_importances(run.model) if run else []
    numeric = sorted(((name, imp) for _, name, kind, imp in slots if kind == "numeric"), key=lambda x: -x[1])
    doc = (
        dict(zip(("maxIter", "maxDepth", "stepSize"), run.best)) if run else None,
        models,
        [{"feature": n, "importance": v} for n, v in numeric],
    )
    files.write_table(spark.createDataFrame([doc], RESULTS).coalesce(1), folder, "json")
    return files.read_table(spark, folder, RESULTS, "json")


def _score_and_report(spark: SparkSession, features: DataFrame, results_folder: str,
                      config: ForecastConfig, spec: TuningSpec) -> DataFrame:
    """Tune, score and write the results. Without training rows the trees have no metrics."""
    split = flows.split_features(features, config)
    train = split.filter(F.col("split") == "train")
    run = None if train.isEmpty() else tune_on(spark, train, config, spec)
    scored = run.model.transform(split) if run else split.withColumn("prediction", F.lit(None).cast("double"))
    metrics = _metrics_by_model_split(scored)
    write_results(spark, run, metrics, results_folder)
    return _eight_rows(metrics)


def sink_results_json(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The run's results document, written as JSON to ``folder`` (or one of its own) and read back."""
    run = tuned_run(spark, data_dir)
    metrics = _metrics_by_model_split(run.model.transform(_split(spark, data_dir)))
    return write_results(spark, run, metrics, folder or files.new_folder(spark, "results"))


def results_by_model(document: DataFrame) -> DataFrame:
    """Flatten results documents to one row per model: train and test
    metrics side by side, with the winning settings repeated on each row."""
    models = document.select("best_params", F.explode("models").alias("model", "splits"))
    return models.select(
        "model",
        *[F.col("splits")[split][name].alias(f"{split}_{name}") for split in ("train", "test") for name in ("mae", "rmse", "r2")],
        F.col("best_params.maxIter").alias("max_iter"),
        F.col("best_params.maxDepth").alias("max_depth"),
        F.col("best_params.stepSize").alias("step_size"),
    )


def scan_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results document of the run, read back with its declared schema
    and flattened to one row per model."""
    folder = files.work_dir(spark, "results", "saved", jobs.checkpoint_name(spark, data_dir))
    path = files.stored(spark, folder, lambda target: sink_results_json(spark, data_dir, target))
    return results_by_model(files.read_table(spark, path, RESULTS, "json"))


def forecast_run_all(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER,
                     spec: TuningSpec = DEFAULT_TUNING, reports: str | None = None) -> DataFrame:
    """The whole run: quality reports, row audit, saved features, tuned trees,
    baselines, results document; returns the eight metric rows. Reports and
    results go to the folder ``reports``, or to one of the run's own."""
    inputs, reports = read_inputs(spark, data_dir), reports or files.new_folder(spark, "runs")
    files.write_table(quality.key_validation(inputs.observations), f"{reports}/repeated_keys")
    files.write_table(quality.dimension_conflicts(inputs.stations, inputs.countries), f"{reports}/dimension_conflicts")
    files.write_table(jobs.row_audit(spark, data_dir, config), f"{reports}/row_audit")
    return _score_and_report(spark, saved_features(spark, data_dir, config), f"{reports}/results", config, spec)


def resume_from_features(spark: SparkSession, features_folder: str, config: ForecastConfig = WEATHER,
                         spec: TuningSpec = DEFAULT_TUNING) -> DataFrame:
    """Restart from the feature table saved at ``features_folder``: split, tune,
    score and write the results. The raw tables are not needed; without a
    complete saved table this fails."""
    saved = files.finished_write(spark, features_folder)
    if saved is None:
        raise FileNotFoundError(f"no saved feature table at {features_folder}")
    return _score_and_report(spark, files.read_table(spark, saved, FEATURES), files.new_folder(spark, "runs") + "/results", config, spec)


def notebook_forecast_run(spark: SparkSession, data_dir: str, spec: TuningSpec = DEFAULT_TUNING) -> DataFrame:
    """Features written as CSV and read back, then tuned trees scored on
    train and test; no baselines."""
    features = jobs.sink_csv(spark, data_dir)
    split = flows.split_features(features)
    run = tune_on(spark, split.filter(F.col("split") == "train"), spec=spec)
    scored = run.model.transform(split)
    metrics = scored.groupBy("split").agg(
        *regression_metric_columns(TARGET_COL, "prediction", names=("n", "mae", "rmse", "r2"))
    )
    return metrics.select(F.lit("GBT").alias("model"), "split", "n", "mae", "rmse", "r2").orderBy(F.col("split").desc())


# -- walk-forward backtest --------------------------------------------------------


def yearly_cutoff_backtest(spark: SparkSession, data_dir: str, first_year: int = 2001, last_year: int = 2023,
                           spec: TuningSpec = DEFAULT_TUNING) -> DataFrame:
    """For each cutoff year with rows, fit the fixed-settings trees on all
    rows before January 1 of that year (UTC) and score the year's rows, next
    to the persistence baseline on the same rows.

    The years are fitted concurrently from a small thread pool; each fit is
    an ordinary distributed Spark ML job.
    """
    yearly = saved_features(spark, data_dir).withColumn("__year", F.year(utc_day(TIME_COL)))
    present = sorted(
        int(r["__year"])
        for r in yearly.where(F.col("__year").between(first_year, last_year)).select("__year").distinct().collect()
    )

    at_once = max(1, min(spec.parallelism, len(present)))

    def run_year(year: int) -> DataFrame:
        before = yearly.filter(F.col(TIME_COL) < utc_year_start(year)).drop("__year")
        scored_rows = yearly.filter(F.col("__year") == year)
        if before.isEmpty():
            scored = scored_rows.withColumn("prediction", F.lit(None).cast("double"))
        else:
            scored = training.fit_gbt(before, *FIXED_PARAMS, spec, side_by_side=at_once).transform(scored_rows)
        return scored.select(F.lit(year).alias("cutoff_year"), TARGET_COL, "prediction", "prev_day_min_temp")

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        per_year = list(pool.map(run_year, present))
    if not per_year:
        return spark.createDataFrame([], "cutoff_year INT, model STRING, n BIGINT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE")
    union = reduce(DataFrame.unionByName, per_year)
    long = scoring.long_predictions(
        union.withColumn("split", F.lit("all")), {"GBT": "prediction", "Persistence_min": "prev_day_min_temp"},
        keys=["cutoff_year"],
    )
    return long.groupBy("cutoff_year", "model").agg(
        *regression_metric_columns("label", "prediction", names=("n", "mae", "rmse", "r2"))
    ).select(F.col("cutoff_year").cast("int"), "model", "n", "mae", "rmse", "r2")
