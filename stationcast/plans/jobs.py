"""Job entry points: each reads the input tables from a data folder and
returns one report or table as a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds
``daily_weather.parquet``, ``cities.parquet`` and ``countries.parquet``. Instead of
a folder, jobs also take the tables themselves (``tables.read_files``), for example
with both dimensions from CSV.
Jobs that write (quarantine tables, CSV and checkpoint folders) write under
the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

import stationcast
from stationcast.functions.columns import calendar_columns
from stationcast.operators import cohort, history, holdout, quality, scoring, sketches
from stationcast.plans import flows
from stationcast.plans.flows import WEATHER, ForecastConfig
from stationcast.schemas import ENRICHED, FEATURES, SERIES_KEYS, TIME_COL
from stationcast.sources import files
from stationcast.sources.tables import Inputs, inputs_signature, read_inputs, read_observations, table_path

KEYS = list(SERIES_KEYS)
LOG = logging.getLogger("stationcast")


# -- scans ------------------------------------------------------------------


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations read against their declared 14-column schema."""
    return read_observations(spark, table_path(data_dir, "daily_weather"))


# -- cohort -----------------------------------------------------------------


def match_capital_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that report for their own country's capital."""
    i = read_inputs(spark, data_dir)
    return cohort.match_capital_stations(i.stations, i.countries)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (station_id, city_name) of the observations."""
    return cohort.distinct_entities(read_inputs(spark, data_dir).observations)


def restrict_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of capital stations only."""
    i = read_inputs(spark, data_dir)
    return cohort.restrict_to_entities(i.observations, cohort.match_capital_stations(i.stations, i.countries))


def entity_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows per capital station series."""
    i = read_inputs(spark, data_dir)
    return cohort.entity_record_counts(i.observations, cohort.match_capital_stations(i.stations, i.countries))


def top_n_entities(spark: SparkSession, data_dir: str, n: int = WEATHER.top_n) -> DataFrame:
    """The N capital series with the most observation rows, ranked."""
    return cohort.top_n_entities(entity_record_counts(spark, data_dir), n)


def restrict_to_top_n(spark: SparkSession, data_dir: str, n: int = WEATHER.top_n) -> DataFrame:
    """Observation rows of the top-N capital series."""
    i = read_inputs(spark, data_dir)
    return cohort.restrict_to_top_n(i.observations, top_n_entities(spark, data_dir, n), n)


def enrich_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with its station's position and country code."""
    i = read_inputs(spark, data_dir)
    return cohort.enrich_station(i.observations, i.stations)


def enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-enriched observations with region and continent."""
    return flows.enrich_all(read_inputs(spark, data_dir))


def _select_cohort(spark: SparkSession, inputs: Inputs, n: int) -> tuple[dict[str, int], DataFrame]:
    """Rows per stage (raw, capital, top_n, enriched, target_present) and the enriched cohort.

    The observations are counted per series once, into a small table from which both the stage
    counts and the top series are taken.
    """
    folder = files.new_folder(spark, "series_counts")
    files.write_table(cohort.series_counts(inputs.observations, inputs.stations, inputs.countries), folder)
    series = spark.read.parquet(folder)
    top = cohort.top_n_entities(series.where("capital"), n)
    every = series.agg(F.sum("count").alias("raw"), F.sum(F.when(F.col("capital"), F.col("count"))).alias("capital")).first()
    kept = top.agg(
        F.sum("count").alias("top_n"), F.sum(F.col("count") * F.col("matches")).alias("enriched"),
        F.sum(F.col("with_target") * F.col("matches")).alias("target_present"),
    ).first()
    counts = {stage: rows or 0 for stage, rows in (every.asDict() | kept.asDict()).items()}
    return counts, cohort.build_cohort(inputs.observations, inputs.stations, inputs.countries, n, top)


def ingest_flow(spark: SparkSession, data_dir: str, n: int = WEATHER.top_n) -> DataFrame:
    """The enriched cohort of the top-N capital series. The row count of every
    stage (raw, capital, top_n, enriched) is logged."""
    counts, enriched = _select_cohort(spark, read_inputs(spark, data_dir), n)
    for stage in ("raw", "capital", "top_n", "enriched"):
        LOG.info("ingest stage %-8s rows %d", stage, counts[stage])
    return enriched


# -- cleaning ---------------------------------------------------------------


def drop_null_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose minimum temperature is not null."""
    return quality.drop_null_target(read_inputs(spark, data_dir).observations)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every observation column; nulls are also logged as a warning."""
    profile = quality.null_profile(read_inputs(spark, data_dir).observations).collect()
    _warn_of_nulls(profile)
    return spark.createDataFrame(profile, "column STRING, null_count BIGINT, total BIGINT")


def _saved_cohort(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """(folder, rows) of the cohort without null targets, saved once with its null profile."""
    def write(path: str) -> None:
        files.write_table(_clean_cohort(spark, data_dir), f"{path}/rows")
        files.write_table(quality.null_profile(spark.read.parquet(f"{path}/rows")).coalesce(1), f"{path}/null_profile")

    path = files.stored(spark, files.work_dir(spark, "cohorts", checkpoint_name(spark, data_dir)), write)
    _warn_of_nulls(spark.read.parquet(f"{path}/null_profile").collect())
    return path, files.read_table(spark, f"{path}/rows", ENRICHED)


def clean_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort without null targets. The nulls that remain are profiled
    into a table beside the saved rows and logged as a warning; they never fail."""
    return _saved_cohort(spark, data_dir)[1]


def _warn_of_nulls(profile: list[Row]) -> None:
    found = ", ".join(f"{r['column']} {r['null_count']}" for r in profile if r["null_count"])
    if found:
        LOG.warning("null values remain: %s", found)


def ingest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest entry point: select, enrich and clean the top capital series and
    save them as a table, with their null profile and the row audit.

    Returns the cleaned cohort read back from the saved table, so later
    stages start from files.
    """
    path, saved = _saved_cohort(spark, data_dir)
    files.stored(spark, f"{path}/row_audit", lambda target: files.write_table(row_audit(spark, data_dir), target))
    return saved


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with every value the model reads present (not null, not NaN)."""
    needed = ["station_id", "city_name", "date", "season", "min_temp_c", "avg_temp_c", "max_temp_c"]
    return quality.drop_incomplete_rows(read_inputs(spark, data_dir).observations, needed)


# -- history features ---------------------------------------------------------


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of month of each observation's UTC date."""
    obs = read_inputs(spark, data_dir).observations
    return obs.select(*KEYS, TIME_COL, *[c.alias(n) for n, c in calendar_columns(TIME_COL).items()])


def _series_feature(spark: SparkSession, data_dir: str, columns: dict) -> DataFrame:
    rows = flows.series_observations(read_inputs(spark, data_dir).observations)
    return rows.select(*KEYS, TIME_COL, *[c.alias(n) for n, c in columns.items()])


def lag_features(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER) -> DataFrame:
    """Previous observation's minimum, mean and maximum, every series."""
    return _series_feature(spark, data_dir, history.lag_columns(config.history))


def rolling_mean_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minimum of the up to 7 previous observations, every series."""
    cols = history.rolling_columns(WEATHER.history)
    return _series_feature(spark, data_dir, {"rolling_7d_min_temp": cols["rolling_7d_min_temp"]})


def rolling_mean_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minimum of the up to 30 previous observations, every series."""
    cols = history.rolling_columns(WEATHER.history)
    return _series_feature(spark, data_dir, {"rolling_30d_min_temp": cols["rolling_30d_min_temp"]})


def trend_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the minimum between the two previous observations, every series."""
    return _series_feature(spark, data_dir, history.trend_column(WEATHER.history))


def _clean_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.clean_flow(flows.ingest_flow(read_inputs(spark, data_dir), WEATHER.top_n))


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with every feature added and only model columns kept, nulls kept."""
    return flows.model_rows(_clean_cohort(spark, data_dir))


def drop_incomplete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows whose target history exists."""
    return history.drop_incomplete_history(select_model_columns(spark, data_dir))


def feature_flow(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER) -> DataFrame:
    """The feature table of the top-N capital cohort."""
    return flows.cohort_features(read_inputs(spark, data_dir), config)


def all_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of every station series."""
    return flows.all_series_features(read_inputs(spark, data_dir))


# -- split and baselines ------------------------------------------------------


def temporal_split(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER) -> DataFrame:
    """Cohort features labelled train (before the split year, 2010) or test."""
    return flows.split_features(feature_flow(spark, data_dir, config), config)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and share of the train and test sides."""
    return holdout.split_summary(temporal_split(spark, data_dir))


def split_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest train date, earliest test date; fails on an empty side or overlap."""
    return holdout.split_overlap_check(temporal_split(spark, data_dir))


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable fold in {0, 1, 2} for every training row."""
    train = temporal_split(spark, data_dir).filter(F.col("split") == "train")
    return train.select(*KEYS, TIME_COL, holdout.fold_column(WEATHER.num_folds).alias("fold"))


def baseline_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous minimum as the forecast, train and test rows."""
    return scoring.persistence_baseline(temporal_split(spark, data_dir))


def baseline_covariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous mean temperature as the forecast, train and test rows."""
    return scoring.covariate_baseline(temporal_split(spark, data_dir))


def baseline_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the 7 previous minima as the forecast, train and test rows."""
    return scoring.rolling_mean_baseline(temporal_split(spark, data_dir))


def seasonal_naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same calendar day one year earlier as the forecast, train and test rows."""
    clean = _clean_cohort(spark, data_dir)
    trusted = quality.apply_repeat_rule(clean, cluster_by=SERIES_KEYS)
    split = flows.split_features(flows.feature_flow(clean))
    return scoring.seasonal_naive_baseline(split, trusted)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the persistence forecast over the test rows."""
    test = baseline_persistence(spark, data_dir).filter(F.col("split") == "test")
    return scoring.regression_metrics(test)


def persistence_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accurate is "tomorrow's minimum equals today's" on held-out dates?"""
    return regression_metrics(spark, data_dir).select("n", "mae", "rmse", "r2")


def train_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence metrics on train and test, side by side."""
    return scoring.train_test_metrics(baseline_persistence(spark, data_dir))


def per_series_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each baseline scored per series and split, over every series."""
    split = flows.split_features(all_series_features(spark, data_dir))
    metrics = scoring.model_split_metrics(split, scoring.BASELINES, keys=KEYS)
    return metrics.select(*KEYS, "split", "model", "n", "mae", "rmse", "r2")


# -- data quality reports -------------------------------------------------------


def _quarantine_conflicts(spark: SparkSession, observations: DataFrame, repeated: DataFrame) -> None:
    """Store all rows of the keys that have several versions. ``repeated`` is a saved table, whose
    size Spark knows before it picks the join."""
    conflicts = repeated.where("conflict").select(*quality.OBSERVATION_KEY)
    files.write_table(quality.rows_of_keys(observations, conflicts), files.new_folder(spark, "quarantine", "conflicting_keys"))


def _repeated_keys(spark: SparkSession, observations: DataFrame) -> DataFrame:
    """The report on repeated keys, saved and read back.

    Keys are counted first, so that only the rows of those that repeat are compared as a whole.
    """
    counted, folder = (files.new_folder(spark, "reports", name) for name in ("key_counts", "repeated_keys"))
    files.write_table(quality.repeated_keys(observations), counted)
    files.write_table(quality.key_validation(quality.rows_of_keys(observations, spark.read.parquet(counted))), folder)
    return spark.read.parquet(folder)


def series_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated observation keys, exact repeats told from conflicts. The rows
    of conflicting keys are also written to a quarantine table."""
    obs = read_inputs(spark, data_dir).observations
    repeated = _repeated_keys(spark, obs)
    _quarantine_conflicts(spark, obs, repeated)
    return repeated


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted row per (station, city, date). The rows of keys dropped for
    conflicting versions are written to a quarantine table.

    Only the rows of repeated keys are compared; all others pass through as they are.
    """
    obs = read_inputs(spark, data_dir).observations
    repeated = _repeated_keys(spark, obs)
    _quarantine_conflicts(spark, obs, repeated)
    return quality.apply_repeat_rule_to(obs, repeated)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and countries described in more than one way."""
    i = read_inputs(spark, data_dir)
    return quality.dimension_conflicts(i.stations, i.countries)


def measure_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible temperature values counted by reason.

    The flagged rows, with their reasons, are written to a quarantine table
    in one pass over the observations; the counts are then taken from that
    (much smaller) table, so the observations are scanned once.
    """
    obs = read_inputs(spark, data_dir).observations
    folder = files.new_folder(spark, "quarantine", "impossible_measures")
    files.write_table(quality.flagged_rows(obs), folder)
    flagged = spark.read.parquet(folder)
    reasons = flagged.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    every = spark.createDataFrame([(r,) for r in quality.RANGE_REASONS], "reason STRING")
    return every.join(reasons, "reason", "left").select(
        "reason", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows")
    )


def series_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, span, gaps and missing targets of every series."""
    return quality.series_coverage(read_inputs(spark, data_dir).observations)


def calendar_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing calendar days inside each series."""
    return quality.calendar_gap_runs(read_inputs(spark, data_dir).observations)


def country_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, capital stations and observation rows per country."""
    i = read_inputs(spark, data_dir)
    return cohort.country_coverage(i.observations, i.stations, i.countries)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each series' minimum."""
    return sketches.series_quantiles(read_inputs(spark, data_dir).observations)


def approx_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct stations per city name."""
    return sketches.stations_per_city(read_inputs(spark, data_dir).observations)


# -- audit --------------------------------------------------------------------


def row_audit(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER) -> DataFrame:
    """Row counts at each stage of the forecast flow, and what each filter dropped.

    The stages before the features follow from one count per series; the others are counted in
    one pass over the cohort's model rows.
    """
    counts, enriched = _select_cohort(spark, read_inputs(spark, data_dir), config.top_n)
    rows = flows.split_features(flows.model_rows(flows.clean_flow(enriched), config.history), config)
    complete = history.has_history() & history.is_complete()
    counts |= rows.agg(
        F.count_if(history.has_history()).alias("history_complete"), F.count_if(complete).alias("rows_complete"),
        F.count_if(complete & (F.col("split") == "train")).alias("train"), F.count_if(complete & (F.col("split") == "test")).alias("test"),
    ).first().asDict()
    stages = ("raw", "capital", "top_n", "enriched", "target_present", "history_complete", "rows_complete", "train", "test")
    out = []
    for seq, stage in enumerate(stages, start=1):
        dropped = None if stage in ("raw", "train", "test") else out[-1][2] - counts[stage]
        out.append((seq, stage, counts[stage], dropped))
    return spark.createDataFrame(out, "seq INT, stage STRING, rows BIGINT, dropped BIGINT")


# -- files ----------------------------------------------------------------------


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written as a headed CSV folder of this run and read back."""
    return files.sink_csv(feature_flow(spark, data_dir), files.new_folder(spark, "features_csv"))


def features_folder(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER) -> str:
    """Where the feature table of these inputs and settings is saved."""
    return files.work_dir(spark, "checkpoints", checkpoint_name(spark, data_dir, config))


def stage_checkpoint(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER) -> DataFrame:
    """The feature table saved once and read back from files on every rerun."""
    folder = features_folder(spark, data_dir, config)
    return files.stage_checkpoint(spark, folder, lambda: feature_flow(spark, data_dir, config), FEATURES)


def checkpoint_name(spark: SparkSession, data_dir: str, config: ForecastConfig = WEATHER) -> str:
    """A folder name that ties a stored artifact to its input files (their
    listing signature), the settings and the library version, so a new data
    snapshot or a new release never reuses what was computed before."""
    key = f"{inputs_signature(spark, data_dir)}|{config!r}|{stationcast.__version__}"
    return "features-" + hashlib.sha1(key.encode()).hexdigest()[:12]
