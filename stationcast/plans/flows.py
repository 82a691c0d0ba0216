"""Composite flows of the forecast job, from raw tables to the feature table.

    scan -> capital stations -> top-N series -> enrich -> drop null targets
         -> repeat rule -> calendar, lag, rolling and trend features
         -> drop incomplete rows -> split by date

Each flow is a plain function from DataFrames to a DataFrame and runs no
job of its own; Spark runs the whole chain as one plan when a result is
needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from stationcast.operators import cohort, history, holdout, quality
from stationcast.operators.history import HistorySpec
from stationcast.schemas import SERIES_KEYS
from stationcast.sources.tables import Inputs


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters of a forecast run; the defaults are the weather preset."""

    top_n: int = 10
    history: HistorySpec = field(default_factory=HistorySpec)
    split_year: int = 2010
    num_folds: int = 3


WEATHER = ForecastConfig()


def ingest_flow(inputs: Inputs, top_n: int = WEATHER.top_n) -> DataFrame:
    """Enriched observations of the top-N capital series; nothing cleaned yet."""
    return cohort.build_cohort(inputs.observations, inputs.stations, inputs.countries, top_n)


def clean_flow(enriched: DataFrame) -> DataFrame:
    """Enriched rows whose target is present. NaN targets, repeats and nulls
    in other columns stay; :func:`quality.null_profile` reports the nulls."""
    return quality.drop_null_target(enriched)


def model_rows(clean: DataFrame, spec: HistorySpec = WEATHER.history) -> DataFrame:
    """Clean rows under the repeat rule, with every history feature added and
    only the model's columns kept; nulls kept.

    The rows are hash-partitioned by series once, and both the repeat rule and
    the feature windows run on that one partitioning and sort order.
    """
    trusted = quality.apply_repeat_rule(clean, cluster_by=SERIES_KEYS)
    return history.select_model_columns(history.add_history_features(trusted, spec))


def feature_flow(clean: DataFrame, spec: HistorySpec = WEATHER.history) -> DataFrame:
    """The model's feature table: rows with complete history and no null or
    NaN in any feature-table column."""
    return history.drop_incomplete_features(history.drop_incomplete_history(model_rows(clean, spec)))


def enrich_all(inputs: Inputs) -> DataFrame:
    """Every observation with station and country attributes, no selection."""
    return cohort.enrich_country(cohort.enrich_station(inputs.observations, inputs.stations), inputs.countries)


def all_series_features(inputs: Inputs, spec: HistorySpec = WEATHER.history) -> DataFrame:
    """The feature table over every station series, not only the top capitals."""
    return feature_flow(clean_flow(enrich_all(inputs)), spec)


def cohort_features(inputs: Inputs, config: ForecastConfig = WEATHER) -> DataFrame:
    """The feature table of the top-N capital cohort."""
    return feature_flow(clean_flow(ingest_flow(inputs, config.top_n)), config.history)


def split_features(features: DataFrame, config: ForecastConfig = WEATHER) -> DataFrame:
    """The feature table with its train/test label."""
    return holdout.temporal_split(features, config.split_year)


def series_observations(observations: DataFrame) -> DataFrame:
    """Observations with a target, under the repeat rule, partitioned by series:
    the input of the per-feature reports over all series."""
    return quality.apply_repeat_rule(quality.drop_null_target(observations), cluster_by=SERIES_KEYS)
