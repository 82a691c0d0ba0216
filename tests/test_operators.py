"""Operators on hand-built rows: the documented cases and the odd ones."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stationcast.operators import cohort, history, holdout, quality, scoring
from stationcast.operators.history import HistorySpec
from stationcast.plans import flows
from tests.fixtures import UTC, countries, day, observations, series, stations


def _col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


@pytest.mark.parametrize("profile", [quality.series_coverage, quality.calendar_gap_runs])
def test_days_are_grouped_after_the_rows_are_dealt(spark, profile):
    rows = spark.createDataFrame([("a", "x", day(1), 1.0)], "station_id string, city_name string, date timestamp, min_temp_c double")
    plan = profile(rows)._jdf.queryExecution().executedPlan().toString()
    first_shuffle = plan.rindex("Exchange hashpartitioning")
    assert "HashAggregate" in plan[:first_shuffle] and "HashAggregate" not in plan[first_shuffle:]


def test_repeated_keys_are_counted_without_the_other_columns(spark):
    rows = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 1.0), (None, 1, 1.0), (None, 1, 1.0)], "k string, t int, v double")
    assert sorted(map(str, quality.repeated_keys(rows, ["k", "t"]).collect())) == ["Row(k='a', t=1)", "Row(k=None, t=1)"]


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        if x is None or y is None:
            assert x is None and y is None, (a, b)
        elif isinstance(x, float) and math.isnan(x):
            assert isinstance(y, float) and math.isnan(y), (a, b)
        else:
            assert x == pytest.approx(y), (a, b)


def test_calendar_fields_are_read_in_utc(spark):
    # The session runs in America/Los_Angeles; 23:30 UTC is still the same UTC day.
    df = observations(spark, [
        {"date": datetime(2020, 3, 15, tzinfo=UTC)},
        {"date": datetime(2020, 12, 31, 23, 30, tzinfo=UTC)},
        {"date": datetime(1961, 1, 1, 6, tzinfo=UTC)},
    ])
    out = history.add_calendar_features(df).orderBy("date").select("year", "month", "day").collect()
    assert [tuple(r) for r in out] == [(1961, 1, 1), (2020, 3, 15), (2020, 12, 31)]


def test_lag_features(spark):
    mins = [10.0, 12.0, 8.0, 15.0, 11.0]
    df = series(spark, mins, avg_temp_c=[m + 2 for m in mins], max_temp_c=[m + 5 for m in mins])
    out = history.add_history_features(df).orderBy("date").collect()
    assert [r["prev_day_min_temp"] for r in out] == [None, 10.0, 12.0, 8.0, 15.0]
    assert (out[1]["prev_day_avg_temp"], out[1]["prev_day_max_temp"]) == (12.0, 15.0)


def test_rolling_mean_accepts_partial_frames(spark):
    df = series(spark, [float(i) for i in range(1, 9)])
    out = history.add_history_features(df, HistorySpec(short_window=3))
    _same(_col(out, "rolling_7d_min_temp"), [None, 1.0, 1.5, 2.0, 3.0, 4.0, 5.0, 6.0])


def test_rolling_mean_with_min_periods_waits_for_a_full_frame(spark):
    df = series(spark, [float(i) for i in range(1, 9)])
    out = history.add_history_features(df, HistorySpec(short_window=3, min_periods=3))
    _same(_col(out, "rolling_7d_min_temp"), [None, None, None, 2.0, 3.0, 4.0, 5.0, 6.0])


def test_trend(spark):
    out = history.add_history_features(series(spark, [10.0, 12.0, 8.0, 15.0, 11.0]))
    _same(_col(out, "temp_trend"), [None, None, 2.0, -4.0, 7.0])


def test_nan_in_a_frame_makes_the_mean_nan(spark):
    out = history.add_history_features(series(spark, [1.0, float("nan"), 3.0, 4.0, 5.0]), HistorySpec(short_window=2))
    _same(_col(out, "rolling_7d_min_temp"), [None, 1.0, float("nan"), float("nan"), 3.5])


def test_windows_count_rows_across_gaps_and_dropped_targets(spark):
    df = observations(spark, [
        {"date": day(1), "min_temp_c": 10.0},
        {"date": day(2), "min_temp_c": 12.0},
        {"date": day(3), "min_temp_c": None},
        {"date": day(4), "min_temp_c": 8.0},
        {"date": day(9), "min_temp_c": 15.0},
    ])
    out = history.add_history_features(quality.drop_null_target(df), HistorySpec(short_window=3))
    _same(_col(out, "prev_day_min_temp"), [None, 10.0, 12.0, 8.0])
    _same(_col(out, "rolling_7d_min_temp"), [None, 10.0, 11.0, 10.0])


def test_repeat_rule_keeps_exact_repeats_once_and_drops_conflicts(spark):
    df = observations(spark, [
        {"date": day(1), "min_temp_c": 10.0},
        {"date": day(1), "min_temp_c": 10.0},
        {"date": day(2), "min_temp_c": 12.0},
        {"date": day(2), "min_temp_c": 12.0},
        {"date": day(3), "min_temp_c": 5.0},
        {"date": day(3), "min_temp_c": 6.0},
        {"date": day(4), "min_temp_c": float("nan")},
        {"date": day(4), "min_temp_c": float("nan")},
    ])
    for cluster in (None, ("station_id", "city_name")):
        kept = quality.apply_repeat_rule(df, cluster_by=cluster)
        _same(_col(kept, "min_temp_c"), [10.0, 12.0, float("nan")])
    repeated = quality.key_validation(df)
    assert [r["date"].day for r in repeated.where("conflict").collect()] == [3]
    _same(_col(quality.apply_repeat_rule_to(df, repeated).orderBy("date"), "min_temp_c"), [10.0, 12.0, float("nan")])
    lagged = history.add_history_features(quality.apply_repeat_rule(df, cluster_by=("station_id", "city_name")))
    _same(_col(lagged, "prev_day_min_temp"), [None, 10.0, 12.0])


def test_key_validation_counts_copies_and_versions(spark):
    df = observations(spark, [
        {"date": day(1), "min_temp_c": 10.0},
        {"date": day(1), "min_temp_c": 10.0},
        {"date": day(1), "min_temp_c": 11.0},
        {"date": day(2), "min_temp_c": None},
        {"date": day(2), "min_temp_c": None},
        {"date": day(3), "min_temp_c": 1.0},
    ])
    out = {r["date"].day: (r["copies"], r["versions"], r["conflict"]) for r in quality.key_validation(df).collect()}
    assert out == {1: (3, 2, True), 2: (2, 1, False)}


def test_features_use_only_earlier_rows(spark):
    base = [10.0 + 0.5 * i for i in range(49)]
    other = series(spark, [20.0 - 0.25 * i for i in range(49)], station="S2", city="Beta")
    changed = list(base)
    changed[30] = -40.0
    before = history.add_history_features(series(spark, base).unionByName(other))
    after = history.add_history_features(series(spark, changed).unionByName(other))
    cols = ["prev_day_min_temp", "rolling_7d_min_temp", "rolling_30d_min_temp", "temp_trend"]

    def rows(df, station, upto=None):
        q = df.filter(F.col("station_id") == station)
        if upto is not None:
            q = q.filter(F.col("date") <= F.lit(day(upto)))
        return [tuple(r[c] for c in cols) for r in q.orderBy("date").collect()]

    assert rows(before, "S1", 31) == rows(after, "S1", 31)
    assert rows(before, "S2") == rows(after, "S2")
    assert rows(before, "S1") != rows(after, "S1")


def test_feature_flow_on_a_rising_series(spark):
    mins = [10.0 + 0.5 * i for i in range(49)]
    df = series(spark, mins, avg_temp_c=[m + 2 for m in mins], max_temp_c=[m + 5 for m in mins])
    enriched = df.withColumns({
        "latitude": F.lit(1.0), "longitude": F.lit(2.0), "iso3": F.lit("AAA"),
        "region": F.lit("R"), "continent": F.lit("C"),
    })
    out = flows.feature_flow(enriched).collect()
    assert len(out) == 47
    for r in out:
        assert r["prev_day_min_temp"] < r["min_temp_c"]
        assert r["rolling_7d_min_temp"] < r["min_temp_c"]


def test_temporal_split_boundary_is_midnight_utc(spark):
    df = observations(spark, [
        {"date": datetime(2009, 12, 31, 23, 59, 59, tzinfo=UTC)},
        {"date": datetime(2010, 1, 1, tzinfo=UTC)},
        {"date": datetime(2008, 1, 1, tzinfo=UTC)},
        {"date": datetime(2011, 3, 20, tzinfo=UTC)},
    ])
    out = holdout.temporal_split(df, 2010).orderBy("date").select("split").collect()
    assert [r[0] for r in out] == ["train", "train", "test", "test"]
    summary = {r["split"]: (r["rows"], r["pct"]) for r in holdout.split_summary(holdout.temporal_split(df)).collect()}
    assert summary == {"train": (2, 50.0), "test": (2, 50.0)}


def test_split_overlap_check(spark):
    df = observations(spark, [{"date": datetime(y, 1, 1, tzinfo=UTC)} for y in (2014, 2015, 2016)])
    row = holdout.split_overlap_check(holdout.temporal_split(df, 2015)).first()
    assert row["ok"] is True
    assert row["max_train_date"] < row["min_test_date"]
    with pytest.raises(Exception, match="test side is empty"):
        holdout.split_overlap_check(holdout.temporal_split(df, 2030)).collect()
    empty = holdout.split_summary(holdout.temporal_split(df.limit(0)))
    assert {r["split"]: (r["rows"], r["pct"]) for r in empty.collect()} == {"train": (0, None), "test": (0, None)}


def test_fold_assignment_is_repeatable_and_balanced(spark):
    rows = [{"station_id": f"S{i % 7}", "date": day(i)} for i in range(1, 3001)]
    df = observations(spark, rows)
    a = holdout.assign_folds(df).select("station_id", "date", "fold")
    b = holdout.assign_folds(df.repartition(5)).select("station_id", "date", "fold")
    assert a.exceptAll(b).count() == 0
    shares = [r["count"] / 3000 for r in a.groupBy("fold").count().collect()]
    assert len(shares) == 3 and all(0.30 <= s <= 0.37 for s in shares)


def test_null_target_and_null_profile(spark):
    df = observations(spark, [
        {"city_name": "A", "min_temp_c": 10.0},
        {"city_name": "B", "min_temp_c": None},
        {"city_name": "C", "min_temp_c": 5.0},
        {"city_name": "D", "min_temp_c": float("nan")},
    ])
    assert sorted(r["city_name"] for r in quality.drop_null_target(df).collect()) == ["A", "C", "D"]
    profile = {r["column"]: (r["null_count"], r["total"]) for r in quality.null_profile(df).collect()}
    assert profile["min_temp_c"] == (1, 4)
    assert profile["station_id"] == (0, 4)
    empty = {r["column"]: (r["null_count"], r["total"]) for r in quality.null_profile(df.limit(0)).collect()}
    assert set(empty.values()) == {(0, 0)}


def test_range_check_reasons(spark):
    df = observations(spark, [
        {"min_temp_c": float("nan"), "max_temp_c": 5.0},
        {"min_temp_c": -99.9, "max_temp_c": 5.0},
        {"min_temp_c": 8.0, "max_temp_c": 3.0},
        {"min_temp_c": None, "max_temp_c": 70.0},
        {"min_temp_c": 1.0, "max_temp_c": 2.0},
    ])
    out = {r["reason"]: r["rows"] for r in quality.measure_range_check(df).collect()}
    assert out == {"nan": 1, "out_of_range": 2, "min_above_max": 1}
    assert quality.flagged_rows(df).count() == 4


def test_capital_matching_is_exact_and_on_the_station_country(spark):
    st = stations(spark, [
        ("S1", "Alpha", "AAA", 1.0, 1.0),
        ("S1", "Alpha", "AAA", 1.0, 1.0),
        ("S2", "Alpha", "BBB", 2.0, 2.0),
        ("S3", "alpha", "AAA", 3.0, 3.0),
        ("S4", "Alpha ", "AAA", 4.0, 4.0),
        ("S5", "Beta", None, 5.0, 5.0),
    ])
    co = countries(spark, [("AAA", "Alpha", "R1", "C1"), ("BBB", "Gamma", "R2", "C2"), ("CCC", "Beta", "R3", "C3")])
    assert [tuple(r) for r in cohort.match_capital_stations(st, co).collect()] == [("S1", "Alpha")]


def test_top_n_breaks_ties_by_key(spark):
    counts = spark.createDataFrame(
        [("S2", "B", 5), ("S1", "Z", 5), ("S1", "A", 5), ("S3", "C", 9)], "station_id STRING, city_name STRING, count BIGINT"
    )
    out = cohort.top_n_entities(counts, 3).orderBy("rank").collect()
    assert [(r["station_id"], r["city_name"], r["rank"]) for r in out] == [("S3", "C", 1), ("S1", "A", 2), ("S1", "Z", 3)]


def test_enrichment_doubles_rows_of_conflicting_station_versions(spark):
    obs = series(spark, [1.0, 2.0])
    st = stations(spark, [("S1", "Alpha", "AAA", 1.0, 1.0), ("S1", "Alpha", "AAA", 1.0, 1.0),
                          ("S1", "Alpha", "AAA", 9.0, 1.0)])
    co = countries(spark, [("AAA", "Alpha", "R", "C"), ("AAA", "Alpha", "R", "C")])
    out = cohort.enrich_country(cohort.enrich_station(obs, st), co)
    assert out.count() == 4
    assert quality.apply_repeat_rule(out).count() == 0


def test_regression_metrics_match_hand_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (6.0, 4.0), (None, 1.0)], "label DOUBLE, prediction DOUBLE")
    r = scoring.regression_metrics(df).first()
    assert (r["n"], r["null_rows"]) == (4, 1)
    assert r["mae"] == pytest.approx(1.25)
    assert r["mse"] == pytest.approx(2.25)
    assert r["rmse"] == pytest.approx(1.5)
    assert r["r2"] == pytest.approx(0.357143, abs=1e-6)
    assert r["var"] == pytest.approx(1.75)


def test_regression_metrics_agree_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    df = spark.createDataFrame([(float(i), float(i) * 0.9 + (i % 3)) for i in range(50)], "label DOUBLE, prediction DOUBLE")
    ours = scoring.regression_metrics(df).first()
    for metric in ("mae", "rmse", "r2", "mse", "var"):
        theirs = RegressionEvaluator(metricName=metric, labelCol="label", predictionCol="prediction").evaluate(df)
        assert ours[metric] == pytest.approx(theirs, rel=1e-9), metric


def test_constant_label_has_no_r2(spark):
    df = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "label DOUBLE, prediction DOUBLE")
    assert scoring.regression_metrics(df).first()["r2"] is None
    empty = scoring.regression_metrics(df.limit(0)).first()
    assert (empty["n"], empty["mae"], empty["r2"]) == (0, None, None)


def test_train_test_metrics_side_by_side(spark):
    df = spark.createDataFrame(
        [("train", 1.0, 2.0), ("train", 3.0, 3.0), ("test", 1.0, 4.0), ("test", 2.0, 2.0)],
        "split STRING, label DOUBLE, prediction DOUBLE",
    )
    out = {r["metric"]: (r["train"], r["test"]) for r in scoring.train_test_metrics(df).collect()}
    assert out["mae"] == (pytest.approx(0.5), pytest.approx(1.5))


def test_history_features_for_any_keyed_series(spark):
    from stationcast.operators.history import SeriesSpec

    # Made-up event rows: two users, a value per event, one user with a gap.
    rows = [(1, datetime(2024, 1, d, tzinfo=UTC), float(d)) for d in (1, 2, 3, 7)] + \
           [(2, datetime(2024, 1, d, tzinfo=UTC), 10.0 * d) for d in (1, 2)]
    df = spark.createDataFrame(rows, "user_id BIGINT, ts TIMESTAMP, value DOUBLE")
    spec = SeriesSpec.generic(("user_id",), "ts", "value")
    out = history.add_history_features(df, HistorySpec(short_window=2, long_window=3), spec)
    first = out.filter("user_id = 1").orderBy("ts")
    _same([r["prev_value"] for r in first.collect()], [None, 1.0, 2.0, 3.0])
    _same([r["short_mean_value"] for r in first.collect()], [None, 1.0, 1.5, 2.5])
    _same([r["long_mean_value"] for r in first.collect()], [None, 1.0, 1.5, 2.0])
    _same([r["trend_value"] for r in first.collect()], [None, None, 1.0, 1.0])
    second = out.filter("user_id = 2").orderBy("ts").collect()
    assert [r["prev_value"] for r in second] == [None, 10.0]
    assert history.drop_incomplete_history(out, spec).count() == 2


def test_seasonal_naive_looks_back_one_calendar_year(spark):
    history_rows = observations(spark, [
        {"date": datetime(2019, 2, 28, tzinfo=UTC), "min_temp_c": 5.0},
        {"date": datetime(2019, 3, 1, tzinfo=UTC), "min_temp_c": 1.0},
        {"date": datetime(2019, 3, 1, 6, tzinfo=UTC), "min_temp_c": 3.0},
        {"date": datetime(2019, 3, 2, tzinfo=UTC), "min_temp_c": float("nan")},
        {"date": datetime(2020, 2, 29, tzinfo=UTC), "min_temp_c": 7.0},
        {"date": datetime(2020, 3, 1, tzinfo=UTC), "min_temp_c": 8.0},
        {"date": datetime(2020, 3, 2, tzinfo=UTC), "min_temp_c": 6.0},
        {"date": datetime(2021, 2, 28, tzinfo=UTC), "min_temp_c": 9.0},
    ])
    split = history_rows.filter(F.year("date") >= 2020).withColumn("split", F.lit("test"))
    out = scoring.seasonal_naive_baseline(split, history_rows).orderBy("date").collect()
    assert [r["prediction"] for r in out] == [5.0, 2.0, None, None]
