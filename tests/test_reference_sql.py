"""Every job with a reference statement returns the same rows as DuckDB,
on the small scale and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from stationcast.plans import jobs, reference_sql
from tests.compare import assert_matches_sql

CHECKED = {
    "match_capital_stations": reference_sql.MATCH_CAPITAL_STATIONS_SQL,
    "distinct_entities": reference_sql.DISTINCT_ENTITIES_SQL,
    "restrict_to_entities": reference_sql.RESTRICT_TO_ENTITIES_SQL,
    "entity_record_counts": reference_sql.ENTITY_RECORD_COUNTS_SQL,
    "top_n_entities": reference_sql.TOP_N_ENTITIES_SQL,
    "restrict_to_top_n": reference_sql.RESTRICT_TO_TOP_N_SQL,
    "enrich_station": reference_sql.ENRICH_STATION_SQL,
    "enrich_country": reference_sql.ENRICH_COUNTRY_SQL,
    "ingest_flow": reference_sql.INGEST_FLOW_SQL,
    "clean_flow": reference_sql.CLEAN_FLOW_SQL,
    "ingest_stage": reference_sql.CLEAN_FLOW_SQL,
    "sink_csv": reference_sql.FEATURE_FLOW_SQL,
    "stage_checkpoint": reference_sql.FEATURE_FLOW_SQL,
    "scan_parquet": "SELECT * FROM daily_weather",
    "drop_null_target": reference_sql.DROP_NULL_TARGET_SQL,
    "drop_incomplete_rows": reference_sql.DROP_INCOMPLETE_ROWS_SQL,
    "null_profile": reference_sql.NULL_PROFILE_SQL,
    "calendar_features": reference_sql.CALENDAR_FEATURES_SQL,
    "lag_features": reference_sql.LAG_FEATURES_SQL,
    "rolling_mean_short": reference_sql.ROLLING_MEAN_SHORT_SQL,
    "rolling_mean_long": reference_sql.ROLLING_MEAN_LONG_SQL,
    "trend_feature": reference_sql.TREND_FEATURE_SQL,
    "select_model_columns": reference_sql.SELECT_MODEL_COLUMNS_SQL,
    "drop_incomplete_history": reference_sql.DROP_INCOMPLETE_HISTORY_SQL,
    "feature_flow": reference_sql.FEATURE_FLOW_SQL,
    "all_series_features": reference_sql.ALL_SERIES_FEATURES_SQL,
    "temporal_split": reference_sql.TEMPORAL_SPLIT_SQL,
    "split_summary": reference_sql.SPLIT_SUMMARY_SQL,
    "split_overlap_check": reference_sql.SPLIT_OVERLAP_CHECK_SQL,
    "baseline_persistence": reference_sql.BASELINE_PERSISTENCE_SQL,
    "baseline_covariate": reference_sql.BASELINE_COVARIATE_SQL,
    "baseline_rolling_mean": reference_sql.BASELINE_ROLLING_MEAN_SQL,
    "seasonal_naive_baseline": reference_sql.SEASONAL_NAIVE_BASELINE_SQL,
    "regression_metrics": reference_sql.REGRESSION_METRICS_SQL,
    "persistence_holdout_report": reference_sql.PERSISTENCE_HOLDOUT_REPORT_SQL,
    "train_test_metrics": reference_sql.TRAIN_TEST_METRICS_SQL,
    "per_series_baseline_metrics": reference_sql.PER_SERIES_BASELINE_METRICS_SQL,
    "series_key_validation": reference_sql.SERIES_KEY_VALIDATION_SQL,
    "dedupe_observations": reference_sql.DEDUPE_OBSERVATIONS_SQL,
    "dimension_conflicts": reference_sql.DIMENSION_CONFLICTS_SQL,
    "measure_range_check": reference_sql.MEASURE_RANGE_CHECK_SQL,
    "series_coverage_profile": reference_sql.SERIES_COVERAGE_PROFILE_SQL,
    "calendar_gap_runs": reference_sql.CALENDAR_GAP_RUNS_SQL,
    "country_station_coverage": reference_sql.COUNTRY_STATION_COVERAGE_SQL,
    "row_audit": reference_sql.ROW_AUDIT_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECKED))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, name, scale):
    data_dir = small_dir if scale == "small" else odd_dir
    df = getattr(jobs, name)(spark, data_dir)
    if name == "split_overlap_check" and scale == "odd":
        # The copy with odd rows has no cohort row before the cutoff: the
        # check must fail and name the empty side.
        with pytest.raises(Exception, match="train side is empty"):
            df.collect()
        return
    assert_matches_sql(df, data_dir, CHECKED[name])
