"""Monthly forecast errors from a stream equal those of one batch run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationcast.functions.columns import regression_metric_columns, utc_day
from stationcast.operators import scoring, training
from stationcast.plans import flows, jobs, modeling
from stationcast.sources.tables import read_inputs
from stationcast.streaming.monitor import MODELS, ForecastMonitor, stream_forecast_monitor
from tests.compare import assert_same_rows, spark_rows

BEFORE = "date < timestamp'2010-01-01 00:00:00Z'"


@pytest.mark.parametrize("with_model", [True, False])
def test_monthly_errors_equal_a_batch_run_also_after_a_restart(spark, small_dir, tmp_path, with_model):
    split = flows.split_features(modeling.saved_features(spark, small_dir))
    model = training.fit_gbt(split.where("split = 'train'"), 2, 2, 0.1) if with_model else None
    inputs, series = read_inputs(spark, small_dir), jobs.top_n_entities(spark, small_dir).cache()
    # Two waves in no order of time, so the second brings late rows; the monitor starts anew for each.
    live = inputs.observations.where(f"NOT {BEFORE}").withColumn("wave", F.abs(F.hash("date", "station_id")) % 2)
    for wave in (0, 1):
        live.where(F.col("wave") == wave).drop("wave").repartition(2).write.mode("append").parquet(f"{tmp_path}/landing")
        monitor = ForecastMonitor(spark, f"{tmp_path}/monitor", model, series, inputs.stations, inputs.countries)
        monitor.remember(inputs.observations.where(BEFORE))
        found = stream_forecast_monitor(monitor, f"{tmp_path}/landing")
    test = split.where("split = 'test'").withColumn("first_day", F.trunc(utc_day("date"), "month"))
    scored = model.transform(test) if model else test.withColumn("prediction", F.lit(None).cast("double"))
    expected = scoring.long_predictions(scored, MODELS, keys=["first_day"]).groupBy("first_day", "model").agg(
        *regression_metric_columns(names=("n", "mae", "rmse")))
    assert expected.count() > 20
    assert_same_rows(spark_rows(found), spark_rows(expected))
