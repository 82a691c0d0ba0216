"""Forecasts in use: tomorrow's minimum for every cohort series, and accuracy by lead time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.columns import regression_metric_columns, utc_day, utc_year_start
from stationcast.operators import history, quality, scoring, training
from stationcast.plans import flows, jobs
from stationcast.plans.flows import WEATHER, ForecastConfig
from stationcast.plans.modeling import FIXED_PARAMS, saved_features
from stationcast.plans.reference_sql import FEATURE_FLOW_SQL
from stationcast.schemas import SERIES_KEYS, TARGET_COL, TIME_COL
from stationcast.sources import files
from stationcast.sources.tables import read_inputs

HISTORY = list(history.WEATHER_SERIES.history_names())
LEADS = range(1, 8)
"""Days between the newest observation that a forecast knows and the day it is for."""


def next_day_rows(clean: DataFrame, config: ForecastConfig = WEATHER) -> DataFrame:
    """For each series of ``clean`` a row for the UTC day after its latest date, with the
    features that such an observation would have, and last_date."""
    trusted = quality.apply_repeat_rule(clean, cluster_by=SERIES_KEYS)
    newest = trusted.groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct(*[c for c in trusted.columns if c not in SERIES_KEYS]), TIME_COL).alias("newest")
    ).select(*SERIES_KEYS, "newest.*")
    tomorrow = F.timestamp_seconds(F.unix_date(F.date_add(utc_day(TIME_COL), 1)).cast("long") * 86_400)
    following = newest.withColumns({"last_date": F.col(TIME_COL), TIME_COL: tomorrow, TARGET_COL: F.lit(None).cast("double")})
    rows = trusted.unionByName(following, allowMissingColumns=True)
    return history.add_history_features(rows, config.history).where(F.col("last_date").isNotNull())


def daily_forecast_run(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER,
                       params: tuple[int, int, float] = FIXED_PARAMS) -> DataFrame:
    """Fit the boosted trees on all feature rows, save them, and forecast with the saved model
    the next day's minimum of every cohort series. The forecasts are stored and read back.

    The forecast is null for a series that lacks a history feature or its position, and for
    all of them if no feature row exists to learn from.
    """
    folder = files.new_folder(spark, "daily")
    rows = next_day_rows(flows.clean_flow(flows.ingest_flow(read_inputs(spark, data_dir), config.top_n)), config)
    features = saved_features(spark, data_dir, config)
    complete = rows.na.drop(subset=[*HISTORY, "latitude", "longitude"])
    if features.isEmpty():
        forecasts = complete.select(*SERIES_KEYS, F.lit(None).cast("double").alias("forecast_min_temp"))
    else:
        fitted = training.fit_gbt(features, *params)
        fitted.write().save(f"{folder}/model")
        model = PipelineModel.load(f"{folder}/model")
        forecasts = model.transform(complete).select(*SERIES_KEYS, F.col("prediction").alias("forecast_min_temp"))
    result = rows.join(forecasts, list(SERIES_KEYS), "left").select(
        *SERIES_KEYS, "last_date", utc_day(TIME_COL).alias("forecast_date"), *HISTORY, "forecast_min_temp"
    )
    files.write_table(result, f"{folder}/forecasts")
    return files.read_table(spark, f"{folder}/forecasts", result.schema)


def lead_pairs(features: DataFrame, lead: int) -> DataFrame:
    """Feature rows with the history that was known ``lead`` days ahead: that of the row of
    the same series exactly ``lead`` - 1 days earlier. Rows without one are left out."""
    known = features.select(
        *SERIES_KEYS, F.timestamp_micros(F.unix_micros(TIME_COL) + (lead - 1) * 86_400_000_000).alias(TIME_COL), *HISTORY
    )
    return features.drop(*HISTORY).join(known, [*SERIES_KEYS, TIME_COL])


def week_ahead_backtest(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER,
                        params: tuple[int, int, float] = FIXED_PARAMS) -> DataFrame:
    """Test errors of boosted trees and of persistence for forecasts one to seven days ahead.
    The trees are fitted for each lead, side by side; without training rows they have no metrics."""
    features = saved_features(spark, data_dir, config)

    def predictions(lead: int) -> DataFrame:
        pairs = lead_pairs(features, lead)
        earlier = F.col(TIME_COL) < utc_year_start(config.split_year)
        train, test = pairs.where(earlier), pairs.where(~earlier)
        if train.isEmpty():
            predicted = test.withColumn("prediction", F.lit(None).cast("double"))
        else:
            predicted = training.fit_gbt(train, *params, side_by_side=len(LEADS)).transform(test)
        return predicted.select(F.lit(lead).alias("lead_days"), TARGET_COL, "prediction", "prev_day_min_temp")

    with ThreadPoolExecutor(len(LEADS)) as pool:
        scored = list(pool.map(predictions, LEADS))
    long = scoring.long_predictions(
        reduce(DataFrame.unionByName, scored).withColumn("split", F.lit("test")),
        {"GBT": "prediction", "Persistence_min": "prev_day_min_temp"}, keys=["lead_days"],
    )
    metrics = long.groupBy("lead_days", "model").agg(*regression_metric_columns(names=("n", "mae", "rmse", "r2")))
    every = spark.range(LEADS.start, LEADS.stop).select(
        F.col("id").cast("int").alias("lead_days"), F.explode(F.array(F.lit("GBT"), F.lit("Persistence_min"))).alias("model")
    )
    return every.join(metrics, ["lead_days", "model"], "left").na.fill(0, ["n"]).select("lead_days", "model", "n", "mae", "rmse", "r2")


PERSISTENCE_BY_LEAD_SQL = f"""
WITH features AS ({FEATURE_FLOW_SQL}),
pairs AS (
    SELECT l.lead_days, t.min_temp_c AS label, s.prev_day_min_temp AS prediction
    FROM (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS lead_days) l, features t JOIN features s
      ON s.station_id = t.station_id AND s.city_name = t.city_name
     AND epoch_us(t.date) - epoch_us(s.date) = (l.lead_days - 1) * 86400000000
    WHERE t.year >= 2010
)
SELECT lead_days, 'Persistence_min' AS model, count(*) AS n, avg(abs(prediction - label)) AS mae,
       sqrt(avg((prediction - label) ** 2)) AS rmse, 1 - avg((prediction - label) ** 2) / var_pop(label) AS r2
FROM pairs GROUP BY lead_days"""
"""The rows of week_ahead_backtest that no model is needed for."""
