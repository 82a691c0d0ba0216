"""Shape of the physical plans: shuffles, pushdown, no Python and no cartesian products."""

from __future__ import annotations

import re

from stationcast.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_native(plan: str) -> None:
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_feature_windows_share_one_partitioning_and_one_sort(spark, small_dir):
    plan = _plan(jobs.all_series_features(spark, small_dir))
    _assert_native(plan)
    assert len(re.findall(r"Exchange hashpartitioning\(station_id#\d+, city_name#\d+, \d+\)", plan)) == 1
    assert plan.count("REPARTITION_BY_COL") == 1
    # The repeat rule needs no shuffle and no order of its own.
    assert not re.findall(r"Exchange hashpartitioning\(station_id#\d+, city_name#\d+, date#\d+, \d+\)", plan)
    assert plan.count("Sort [station_id") == 1


def test_scans_are_pruned_and_filters_pushed(spark, small_dir):
    plan = _plan(jobs.drop_null_target(spark, small_dir))
    assert "PushedFilters: [IsNotNull(min_temp_c)]" in plan
    plan = _plan(jobs.series_coverage_profile(spark, small_dir))
    assert "ReadSchema: struct<station_id:string,city_name:string,date:timestamp,min_temp_c:double>" in plan


def test_cohort_plan_broadcasts_only_bounded_sides(spark, small_dir):
    plan = _plan(jobs.ingest_flow(spark, small_dir))
    _assert_native(plan)
    assert "TakeOrderedAndProject" in plan


def test_reports_stay_in_the_jvm(spark, small_dir):
    for job in (jobs.per_series_baseline_metrics, jobs.series_key_validation, jobs.calendar_gap_runs,
                jobs.approx_temperature_quantiles, jobs.country_station_coverage, jobs.dedupe_observations):
        _assert_native(_plan(job(spark, small_dir)))
