"""Next-day forecasts and errors by lead time, with small models."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationcast.plans import forecasts, jobs
from tests.compare import assert_matches_sql

SMALL = (2, 2, 0.1)


def test_persistence_errors_by_lead_match_their_sql(spark, small_dir):
    found = forecasts.week_ahead_backtest(spark, small_dir, params=SMALL).cache()
    assert_matches_sql(found.where("model = 'Persistence_min'"), small_dir, forecasts.PERSISTENCE_BY_LEAD_SQL)
    sizes = {(r["lead_days"], r["n"]) for r in found.collect()}
    assert found.count() == 14 and len(sizes) == 7 and all(n > 0 for _, n in sizes)


def test_next_day_features_continue_each_series(spark, small_dir):
    rows = forecasts.daily_forecast_run(spark, small_dir, params=SMALL).collect()
    clean = jobs.clean_flow(spark, small_dir)
    assert len(rows) == clean.select("station_id", "city_name").distinct().count() > 0
    for row in rows:
        own = clean.where((F.col("station_id") == row["station_id"]) & (F.col("city_name") == row["city_name"]))
        last = own.where(F.col("date") == F.lit(row["last_date"])).select("min_temp_c").distinct().collect()
        assert [r[0] for r in last] == [row["prev_day_min_temp"]]
        complete = all(row[c] is not None and row[c] == row[c] for c in forecasts.HISTORY)
        assert (row["forecast_min_temp"] is not None) == complete


def test_without_training_rows_only_persistence_is_scored(spark, odd_dir):
    found = forecasts.week_ahead_backtest(spark, odd_dir, params=SMALL).collect()
    assert {(r["model"], r["n"] > 0, r["mae"] is None) for r in found} == {("GBT", False, True), ("Persistence_min", True, False)}
