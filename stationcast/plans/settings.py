"""Forecast runs described by a settings document.

A document names the three input tables and any values that differ from the defaults. It is JSON,
or YAML where PyYAML is installed:

    data:     {raw_weather_path: ..., cities_path: cities.csv, countries_path: countries.csv, top_n_cities: 20}
    features: {rolling_window_7d: 14}
    split:    {split_year: 2005}
    model:    {max_iter_grid: [20, 40], cv_metric: rmse}
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators.history import HistorySpec
from stationcast.operators.training import TuningSpec
from stationcast.plans import modeling
from stationcast.plans.flows import ForecastConfig
from stationcast.sources.tables import read_files

try:
    import yaml
except ImportError:
    yaml = None

PATHS = ("raw_weather_path", "cities_path", "countries_path")
"""Settings without a default, in section data."""
SETTINGS = {
    "data": {**dict.fromkeys(PATHS, str), "output_path": str, "top_n_cities": int},
    "features": {"lag_days": int, "rolling_window_7d": int, "rolling_window_30d": int, "trend_lag": int},
    "split": {"split_year": int},
    "model": {
        "num_folds": int, "parallelism": int, "cv_metric": str,
        "max_iter_grid": [int], "max_depth_grid": [int], "step_size_grid": [float],
    },
}
"""Section -> setting -> type; [type] is a list with at least one value."""


class SettingsError(ValueError):
    """A settings document that can't be used as it is."""


@dataclass(frozen=True)
class RunSettings:
    """A checked settings document."""

    inputs: tuple[str, str, str]
    output: str | None
    config: ForecastConfig
    tuning: TuningSpec


def _has_type(value: Any, expected: Any) -> bool:
    if isinstance(expected, list):
        return isinstance(value, list) and len(value) > 0 and all(_has_type(v, expected[0]) for v in value)
    numbers = (int, float) if expected is float else expected
    return isinstance(value, numbers) and not isinstance(value, bool)


def check_settings(document: Any) -> RunSettings:
    """The run that ``document`` describes. Everything wrong with it is named in one error:
    unknown sections and settings, values of another type and missing inputs."""
    if not isinstance(document, dict) or not all(isinstance(values or {}, dict) for values in document.values()):
        raise SettingsError("a settings document has sections, each with settings by name")
    problems = [f"unknown section '{section}'" for section in document if section not in SETTINGS]
    given: dict[str, Any] = {}
    for section, known in SETTINGS.items():
        for name, value in (document.get(section) or {}).items():
            if name not in known:
                problems.append(f"unknown setting '{section}.{name}'")
            elif not _has_type(value, known[name]):
                problems.append(f"'{section}.{name}' can't be {value!r}")
            given[name] = tuple(value) if isinstance(value, list) else value
    problems += [f"'data.{name}' is missing" for name in PATHS if name not in given]
    if problems:
        raise SettingsError("; ".join(problems))

    def values(**names: str) -> dict[str, Any]:
        return {parameter: given[name] for parameter, name in names.items() if name in given}

    try:
        history = HistorySpec(**values(lag_rows="lag_days", short_window="rolling_window_7d", long_window="rolling_window_30d", trend_lag="trend_lag"))
        config = ForecastConfig(history=history, **values(top_n="top_n_cities", split_year="split_year", num_folds="num_folds"))
        tuning = TuningSpec(**values(
            num_folds="num_folds", parallelism="parallelism", metric="cv_metric",
            max_iters="max_iter_grid", max_depths="max_depth_grid", step_sizes="step_size_grid",
        ))
    except ValueError as error:
        raise SettingsError(str(error)) from error
    return RunSettings(tuple(given[name] for name in PATHS), given.get("output_path"), config, tuning)


def read_settings(spark: SparkSession, path: str) -> RunSettings:
    """Read and check the document at ``path``, on any storage that Spark reads."""
    text = "\n".join(row["value"] for row in spark.read.text(path, wholetext=True).collect())
    try:
        document = json.loads(text)
    except json.JSONDecodeError as error:
        if yaml is None:
            raise SettingsError(f"{path} is not JSON: {error}") from error
        try:
            document = yaml.safe_load(text)
        except yaml.YAMLError as problem:
            raise SettingsError(f"{path} is neither JSON nor YAML: {problem}") from problem
    return check_settings(document)


def configured_forecast_run(spark: SparkSession, path: str) -> DataFrame:
    """The whole forecast run as the settings document at ``path`` describes it. Reports and the
    results document go to a new folder under output_path, if the document names one."""
    settings = read_settings(spark, path)
    reports = settings.output and f"{settings.output.rstrip('/')}/{uuid.uuid4().hex}"
    return modeling.forecast_run_all(spark, read_files(spark, *settings.inputs), settings.config, settings.tuning, reports)
