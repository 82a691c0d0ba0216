"""Naive baselines and regression metrics.

Metrics are computed in one grouped aggregation over a long-form table of
(model, split, label, prediction) rows instead of one pass per model, split
and metric: every aggregate is partial, so only a few numbers per group and
map task cross the shuffle, whatever the number of scored rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.columns import regression_metric_columns, utc_day
from stationcast.schemas import SERIES_KEYS, TARGET_COL, TIME_COL

BASELINES = {
    "Persistence_min": "prev_day_min_temp",
    "Persistence_avg": "prev_day_avg_temp",
    "Rolling_7d_mean": "rolling_7d_min_temp",
}
"""Baseline name -> the feature it predicts with: the previous minimum, the
previous mean (no bias correction) and the mean of the 7 previous minima."""

KEY_COLUMNS = (*SERIES_KEYS, TIME_COL)


def baseline_predictions(split_df: DataFrame, feature: str, target: str = TARGET_COL) -> DataFrame:
    """Keys, split, ``label`` (the target) and ``prediction`` (``feature``)."""
    return split_df.select(
        *KEY_COLUMNS, "split", F.col(target).alias("label"), F.col(feature).alias("prediction")
    )


def persistence_baseline(split_df: DataFrame) -> DataFrame:
    """Tomorrow's minimum equals the previous observation's minimum."""
    return baseline_predictions(split_df, BASELINES["Persistence_min"])


def covariate_baseline(split_df: DataFrame) -> DataFrame:
    """Tomorrow's minimum equals the previous observation's mean temperature."""
    return baseline_predictions(split_df, BASELINES["Persistence_avg"])


def rolling_mean_baseline(split_df: DataFrame) -> DataFrame:
    """Tomorrow's minimum equals the mean minimum of the 7 previous observations."""
    return baseline_predictions(split_df, BASELINES["Rolling_7d_mean"])


def regression_metrics(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Pooled ``n``, ``null_rows``, ``mae``, ``rmse``, ``r2``, ``mse`` and
    ``var`` of ``prediction`` against ``label``, optionally per group."""
    return predictions.groupBy(*group_by).agg(*regression_metric_columns("label", "prediction"))


def long_predictions(split_df: DataFrame, predictors: Mapping[str, str], target: str = TARGET_COL,
                     keys: Sequence[str] = ()) -> DataFrame:
    """One row per input row and model: ``model``, ``split``, ``label`` and
    that model's ``prediction`` column, by a narrow unpivot (no shuffle)."""
    entries = F.array(
        *[F.struct(F.lit(name).alias("model"), F.col(col).cast("double").alias("prediction"))
          for name, col in predictors.items()]
    )
    return split_df.select(*keys, "split", F.col(target).alias("label"), F.explode(entries).alias("__p")).select(
        *keys, "split", "label", "__p.model", "__p.prediction"
    )


def model_split_metrics(split_df: DataFrame, predictors: Mapping[str, str], target: str = TARGET_COL,
                        keys: Sequence[str] = ()) -> DataFrame:
    """Metrics per model and split (and per ``keys`` when given) in one aggregation."""
    long = long_predictions(split_df, predictors, target, keys)
    return long.groupBy(*keys, "model", "split").agg(*regression_metric_columns("label", "prediction"))


def train_test_metrics(predictions: DataFrame) -> DataFrame:
    """Three rows (mae, rmse, r2) with the train and the test value side by
    side, from one aggregation with a metric set per split."""
    names = ("mae", "rmse", "r2")
    per_split = predictions.agg(
        *regression_metric_columns("label", "prediction", F.col("split") == "train", names, "train_"),
        *regression_metric_columns("label", "prediction", F.col("split") == "test", names, "test_"),
    )
    return per_split.selectExpr(
        "stack(3, 'mae', train_mae, test_mae, 'rmse', train_rmse, test_rmse, 'r2', train_r2, test_r2) "
        "AS (metric, train, test)"
    )


def model_comparison(split_df: DataFrame, predictors: Mapping[str, str], split: str = "test",
                     target: str = TARGET_COL) -> DataFrame:
    """One row per model, scored on the rows of one split."""
    metrics = model_split_metrics(split_df.filter(F.col("split") == split), predictors, target)
    order = {name: i for i, name in enumerate(predictors)}
    rank = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return metrics.select("model", "n", "mae", "rmse", "r2").orderBy(rank[F.col("model")])


def seasonal_naive_baseline(split_df: DataFrame, history_rows: DataFrame, target: str = TARGET_COL) -> DataFrame:
    """Tomorrow's minimum equals the series' minimum on the same UTC calendar
    day one year earlier (February 29 looks back to February 28).

    ``history_rows`` are the series' trusted observations (after the repeat
    rule), not only the complete feature rows, so a year-ago day counts
    whenever it was observed. Several readings on that day are averaged; NaN
    readings are left out; the prediction is null when the day has none.
    The year-ago table holds one row per series and day, so the join on
    (series, day) is an equi-join without duplicates on either side.
    """
    keys = list(SERIES_KEYS)
    observed = history_rows.filter(F.col(target).isNotNull() & ~F.isnan(target))
    year_ago = observed.groupBy(*keys, utc_day(TIME_COL).alias("__day")).agg(F.avg(target).alias("prediction"))
    rows = split_df.select(
        *KEY_COLUMNS, "split", F.col(target).alias("label"),
        F.add_months(utc_day(TIME_COL), -12).alias("__day"),
    )
    return rows.join(year_ago, [*keys, "__day"], "left").select(*KEY_COLUMNS, "split", "label", "prediction")
