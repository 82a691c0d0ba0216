"""Baseline rows of the model reports against SQL, with a stand-in model column."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationcast.operators import scoring
from stationcast.plans import flows, jobs, modeling, reference_sql
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def test_model_comparison_baseline_rows_are_exact(spark, small_dir):
    split = flows.split_features(jobs.feature_flow(spark, small_dir)).withColumn("prediction", F.lit(0.0))
    out = scoring.model_comparison(split, modeling.PREDICTORS).filter(F.col("model") != "GBT")
    assert_same_rows(spark_rows(out), duck_rows(duck(small_dir), reference_sql.BASELINE_TEST_METRICS_SQL))
    gbt = scoring.model_comparison(split, modeling.PREDICTORS).filter(F.col("model") == "GBT").first()
    assert gbt["n"] == split.filter("split = 'test'").count()


def test_run_metrics_cover_every_model_and_split(spark, small_dir):
    split = flows.split_features(jobs.feature_flow(spark, small_dir)).withColumn("prediction", F.col("min_temp_c"))
    rows = modeling._eight_rows(modeling._metrics_by_model_split(split)).collect()
    assert [(r["model"], r["split"]) for r in rows] == [
        (m, s) for m in ("GBT", "Persistence_min", "Persistence_avg", "Rolling_7d_mean") for s in ("train", "test")
    ]
    gbt = [r for r in rows if r["model"] == "GBT"]
    assert all(r["mae"] == 0.0 and r["r2"] == 1.0 for r in gbt)


def test_results_document_flattens_per_model(spark):
    doc = spark.createDataFrame(
        [({"maxIter": 50, "maxDepth": 5, "stepSize": 0.1},
          {"GBT": {"train": {"mae": 1.0, "rmse": 2.0, "r2": 0.5}, "test": {"mae": 1.5, "rmse": 2.5, "r2": 0.4}}},
          [{"feature": "year", "importance": 0.2}])],
        modeling.RESULTS,
    )
    row = modeling.results_by_model(doc).first()
    assert (row["model"], row["train_mae"], row["test_r2"], row["max_iter"]) == ("GBT", 1.0, 0.4, 50)


def test_backtest_persistence_rows_are_exact(spark, small_dir):
    out = modeling.yearly_cutoff_backtest(spark, small_dir).filter(F.col("model") == "Persistence_min")
    assert_same_rows(spark_rows(out), duck_rows(duck(small_dir), reference_sql.YEARLY_PERSISTENCE_SQL))


def test_per_series_metrics_pool_back_to_the_overall_counts(spark, small_dir):
    split = flows.split_features(jobs.feature_flow(spark, small_dir)).withColumn("prediction", F.col("prev_day_min_temp"))
    per_series = scoring.model_split_metrics(split, modeling.PREDICTORS, keys=["station_id", "city_name"])
    totals = {(r["model"], r["split"]): r["n"] for r in
              per_series.groupBy("model", "split").agg(F.sum("n").alias("n")).collect()}
    overall = {(r["model"], r["split"]): r["n"] for r in modeling._metrics_by_model_split(split).collect()}
    assert totals == overall
    gbt = per_series.filter("model = 'GBT'").select("station_id", "city_name", "split", "mae").collect()
    persistence = {(r["station_id"], r["city_name"], r["split"]): r["mae"]
                   for r in per_series.filter("model = 'Persistence_min'").collect()}
    assert all(persistence[(r[0], r[1], r[2])] == r["mae"] for r in gbt)
