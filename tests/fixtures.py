"""Small input tables built row by row for the unit tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from stationcast import schemas

UTC = timezone.utc


def day(n: int, hour: int = 0) -> datetime:
    """Midnight UTC of day ``n`` after 2020-01-01 (day 1 is January 1)."""
    return datetime(2020, 1, 1, hour, tzinfo=UTC) + timedelta(days=n - 1)


def observations(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Observation rows; unspecified columns are null, station 'S1' in 'Alpha'."""
    defaults = {f.name: None for f in schemas.OBSERVATIONS.fields}
    defaults.update(station_id="S1", city_name="Alpha", season="Winter")
    data = []
    for r in rows:
        row = {**defaults, **r}
        data.append(tuple(row[f.name] for f in schemas.OBSERVATIONS.fields))
    return spark.createDataFrame(data, schemas.OBSERVATIONS)


def series(spark: SparkSession, targets: list, station: str = "S1", city: str = "Alpha", **extra) -> DataFrame:
    """One series, one row per day from day 1, with the given targets."""
    rows = []
    for i, t in enumerate(targets, start=1):
        row = {"station_id": station, "city_name": city, "date": day(i), "min_temp_c": t}
        for name, values in extra.items():
            row[name] = values[i - 1]
        rows.append(row)
    return observations(spark, rows)


def stations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(station_id, city_name, iso3, latitude, longitude) rows."""
    full = [(s, c, None, None, iso, lat, lon) for s, c, iso, lat, lon in rows]
    return spark.createDataFrame(full, schemas.STATIONS)


def countries(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(iso3, capital, region, continent) rows."""
    full = [(iso, f"Country {iso}", None, None, None, cap, None, None, reg, cont) for iso, cap, reg, cont in rows]
    return spark.createDataFrame(full, schemas.COUNTRIES)
