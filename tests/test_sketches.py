"""Approximate statistics against exact answers computed in DuckDB."""

from __future__ import annotations

from stationcast.operators import sketches
from stationcast.plans import jobs
from tests.compare import duck


def test_distinct_stations_per_city_is_exact_when_small(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        approx = {r["city_name"]: r["stations"] for r in jobs.approx_distinct_stations(spark, data_dir).collect()}
        exact = dict(duck(data_dir).execute(
            "SELECT city_name, count(DISTINCT station_id) FROM daily_weather GROUP BY city_name").fetchall())
        assert approx.keys() == exact.keys()
        for city, n in exact.items():
            if n <= 20:
                assert approx[city] == n
            else:
                assert abs(approx[city] - n) <= 0.05 * n


def test_quantiles_are_within_one_percent_of_rank(spark, odd_dir):
    con = duck(odd_dir)
    values = {}
    for sid, city, v in con.execute(
        "SELECT station_id, city_name, min_temp_c FROM daily_weather "
        "WHERE min_temp_c IS NOT NULL AND NOT isnan(min_temp_c)"
    ).fetchall():
        values.setdefault((sid, city), []).append(v)
    out = jobs.approx_temperature_quantiles(spark, odd_dir).collect()
    assert len(out) == len(values)
    for r in out:
        sorted_values = sorted(values[(r["station_id"], r["city_name"])])
        n = len(sorted_values)
        assert r["n"] == n
        assert r["q05"] <= r["q50"] <= r["q95"]
        for p, q in ((0.05, r["q05"]), (0.5, r["q50"]), (0.95, r["q95"])):
            ranks = [i + 1 for i, v in enumerate(sorted_values) if v == q]
            assert ranks, (p, q)
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(2000 * 20).selectExpr("concat('city', id % 2000) AS city_name", "concat('S', id) AS station_id")
    counts = sketches.stations_per_city(rows)
    assert counts.where("stations <> 20").count() == 0 and counts.count() == 2000
