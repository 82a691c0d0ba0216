"""Station and drift reports against their SQL, and small made-up cases."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from stationcast import schemas
from stationcast.operators import repair


def test_a_season_is_searched_once_per_row(spark):
    day = datetime(2020, 1, 1, tzinfo=timezone.utc)
    observations = spark.createDataFrame([("a", "b", day, " winter", *[None] * 10)], schemas.OBSERVATIONS)
    listed = spark.createDataFrame([("a", "b", None, None, None, 1.0, 1.0)], schemas.STATIONS)
    spellings = spark.createDataFrame([("a", "b", "B")], "station_id STRING, city_name STRING, registry_name STRING")
    repaired = repair.repair_observations(observations, spellings, listed)
    assert repaired._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1
    assert repaired.first()["season"] == "Winter"
