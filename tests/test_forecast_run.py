"""Whole forecast runs with a one-point grid, and settings that change them."""

from __future__ import annotations

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationcast.operators.history import HistorySpec
from stationcast.operators.training import TuningSpec
from stationcast.plans import jobs, modeling
from stationcast.plans.flows import ForecastConfig
from stationcast.sources import files

SMALL = TuningSpec(max_iters=(2,), max_depths=(2,), step_sizes=(0.1,), num_folds=2)


def _numbers(df):
    return {(r["model"], r["split"]): (r["n"], round(r["mae"], 9)) for r in df.collect()}


def test_a_run_can_be_resumed_from_its_saved_features(spark, small_dir):
    whole = _numbers(modeling.forecast_run_all(spark, small_dir, spec=SMALL))
    assert len(whole) == 8 and all(n > 0 for n, _ in whole.values())
    folder = jobs.features_folder(spark, small_dir)
    assert _numbers(modeling.resume_from_features(spark, folder, spec=SMALL)) == whole
    newest = sorted(Path(files.work_dir(spark, "runs")).iterdir())[-1]
    document = modeling.results_by_model(spark.read.schema(modeling.RESULTS).json(f"{newest}/results"))
    assert {r["model"]: round(r["test_mae"], 9) for r in document.collect()} == {m: v[1] for (m, s), v in whole.items() if s == "test"}
    notebook = _numbers(modeling.notebook_forecast_run(spark, small_dir, SMALL))
    assert notebook == {k: v for k, v in whole.items() if k[0] == "GBT"}
    with pytest.raises(FileNotFoundError):
        modeling.resume_from_features(spark, folder + "-absent", spec=SMALL)


def test_settings_change_the_saved_features_and_the_split(spark, small_dir):
    usual = modeling.saved_features(spark, small_dir)
    few = modeling.saved_features(spark, small_dir, ForecastConfig(top_n=2))
    assert few.select("station_id", "city_name").distinct().count() == 2 < usual.select("station_id", "city_name").distinct().count()
    assert jobs.temporal_split(spark, small_dir).where("split = 'test'").count() > 0
    assert jobs.temporal_split(spark, small_dir, ForecastConfig(split_year=2100)).where("split = 'test'").count() == 0
    assert HistorySpec() == ForecastConfig().history


def test_remaining_nulls_are_logged_as_a_warning(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, logger="stationcast"):
        jobs.clean_flow(spark, small_dir)
        rows = jobs.ingest_flow(spark, small_dir).count()
    assert any(r.levelno == logging.WARNING and "snow_depth_mm" in r.getMessage() for r in caplog.records)
    assert any(r.getMessage().endswith(f"enriched rows {rows}") for r in caplog.records)


def test_conflicting_rows_are_quarantined(spark, small_dir):
    keys = ["station_id", "city_name", "date"]
    conflicts = jobs.series_key_validation(spark, small_dir).where("conflict")
    stored = spark.read.parquet(str(sorted(Path(files.work_dir(spark, "quarantine", "conflicting_keys")).iterdir())[-1]))
    assert stored.count() == conflicts.agg(F.sum("copies")).first()[0] > 0
    assert stored.select(*keys).distinct().count() == conflicts.count()
