"""Settings documents: checks, and a whole run with both dimensions from CSV."""

from __future__ import annotations

import json

import pytest

from stationcast.operators.history import HistorySpec
from stationcast.operators.training import TuningSpec
from stationcast.plans import modeling, settings
from stationcast.plans.flows import ForecastConfig
from stationcast.sources import files
from stationcast.sources.tables import read_inputs, table_path

PATHS = {"raw_weather_path": "w.parquet", "cities_path": "c.csv", "countries_path": "k.csv"}


def test_settings_replace_defaults_and_others_stay():
    found = settings.check_settings({
        "data": {**PATHS, "top_n_cities": 20}, "split": None,
        "features": {"lag_days": 2, "trend_lag": 4}, "model": {"num_folds": 4, "max_iter_grid": [20, 40], "cv_metric": "rmse"},
    })
    assert found.inputs == ("w.parquet", "c.csv", "k.csv") and found.output is None
    assert found.config == ForecastConfig(top_n=20, history=HistorySpec(lag_rows=2, trend_lag=4), num_folds=4)
    assert found.tuning == TuningSpec(max_iters=(20, 40), num_folds=4, metric="rmse")
    assert found.tuning.step_sizes == (0.05, 0.1)


@pytest.mark.parametrize("document, problems", [
    ({"data": {**PATHS, "top_n": 5}, "modle": {}}, ["unknown setting 'data.top_n'", "unknown section 'modle'"]),
    ({"data": {"cities_path": "c.csv"}}, ["'data.raw_weather_path' is missing", "'data.countries_path' is missing"]),
    ({"data": PATHS, "split": {"split_year": "2010"}, "model": {"max_iter_grid": []}}, ["'split.split_year' can't be '2010'", "max_iter_grid"]),
    ({"data": PATHS, "model": {"cv_metric": "r2"}}, ["unknown tuning metric 'r2'"]),
    ({"data": PATHS, "features": {"lag_days": 3}}, ["lag_rows < trend_lag"]),
    (["data"], ["has sections"]),
])
def test_documents_with_mistakes_are_refused(document, problems):
    with pytest.raises(settings.SettingsError) as error:
        settings.check_settings(document)
    assert all(problem in str(error.value) for problem in problems)


@pytest.fixture(scope="module")
def csv_settings(spark, small_dir, tmp_path_factory):
    """A function that writes a settings document whose dimensions are CSV copies."""
    folder, inputs = tmp_path_factory.mktemp("run"), read_inputs(spark, small_dir)
    files.write_table(inputs.stations, f"{folder}/cities.csv", "csv")
    files.write_table(inputs.countries, f"{folder}/countries.csv", "csv")
    data = {"raw_weather_path": table_path(small_dir, "daily_weather"), "cities_path": f"{folder}/cities.csv",
            "countries_path": f"{folder}/countries.csv", "output_path": f"{folder}/out"}

    def write(**sections) -> str:
        path = folder / "settings.json"
        path.write_text(json.dumps({"data": data, **sections}))
        return str(path)

    return write


def test_configured_run_equals_the_run_with_the_same_parameters(spark, small_dir, csv_settings, tmp_path):
    path = csv_settings(model={"max_iter_grid": [1, 2], "max_depth_grid": [2], "step_size_grid": [0.1], "num_folds": 2, "cv_metric": "rmse"},
                        features={"lag_days": 2, "trend_lag": 3}, split={"split_year": 2005})
    config = ForecastConfig(history=HistorySpec(lag_rows=2, trend_lag=3), split_year=2005, num_folds=2)
    spec = TuningSpec(max_iters=(1, 2), max_depths=(2,), step_sizes=(0.1,), num_folds=2, metric="rmse")
    rows = settings.configured_forecast_run(spark, path).collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in modeling.forecast_run_all(spark, small_dir, config, spec).collect()]
    assert len(rows) == 8 and all(r["n"] > 0 for r in rows)
    run = modeling.tuned_run(spark, small_dir, config, spec)
    assert "validation_rmse" in run.cv.columns and run.best[0] == 2


def test_run_without_training_rows_has_no_metrics_for_the_trees(spark, csv_settings):
    rows = settings.configured_forecast_run(spark, csv_settings(split={"split_year": 1900})).collect()
    assert {(r["model"], r["split"]): r["n"] > 0 for r in rows} == {
        (model, split): model != "GBT" and split == "test" for model in modeling.MODEL_NAMES for split in ("train", "test")}
    assert all(r["mae"] is None for r in rows if r["model"] == "GBT")


def test_yaml_documents_are_read_too(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "run.yaml").write_text("data:\n  raw_weather_path: a\n  cities_path: b\n  countries_path: c\nsplit:\n  split_year: 2001\n")
    assert settings.read_settings(spark, str(tmp_path / "run.yaml")).config.split_year == 2001
