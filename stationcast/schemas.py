"""Declared schemas of the inputs and of the tables the forecast flow produces.

Every source is read against one of these schemas, so a renamed column or a
changed type fails the read early instead of surfacing as a wrong join or a
silently inferred integer key (station codes keep their leading zeros).
"""

from __future__ import annotations

from pyspark.sql import types as T

SERIES_KEYS = ("station_id", "city_name")
"""One time series is one (station, city) pair, compared exactly as stored."""

TIME_COL = "date"
TARGET_COL = "min_temp_c"

OBSERVATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("season", T.StringType()),
        T.StructField("avg_temp_c", T.DoubleType()),
        T.StructField("min_temp_c", T.DoubleType()),
        T.StructField("max_temp_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("snow_depth_mm", T.DoubleType()),
        T.StructField("avg_wind_dir_deg", T.DoubleType()),
        T.StructField("avg_wind_speed_kmh", T.DoubleType()),
        T.StructField("peak_wind_gust_kmh", T.DoubleType()),
        T.StructField("avg_sea_level_pres_hpa", T.DoubleType()),
        T.StructField("sunshine_total_min", T.DoubleType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("iso3", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("native_name", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("capital", T.StringType()),
        T.StructField("capital_lat", T.DoubleType()),
        T.StructField("capital_lng", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)

ENRICHED = T.StructType(
    OBSERVATIONS.fields
    + [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)

CATEGORICAL_FEATURES = ("city_name", "season", "region", "continent")
"""Categorical model inputs, in the order their one-hot blocks are laid out."""

NUMERIC_FEATURES = (
    "latitude",
    "longitude",
    "year",
    "month",
    "day",
    "prev_day_min_temp",
    "prev_day_avg_temp",
    "prev_day_max_temp",
    "rolling_7d_min_temp",
    "rolling_30d_min_temp",
    "temp_trend",
)
"""Numeric model inputs, in their fixed slot order (slots 0 to 10)."""

FEATURES = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("season", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("prev_day_min_temp", T.DoubleType()),
        T.StructField("prev_day_avg_temp", T.DoubleType()),
        T.StructField("prev_day_max_temp", T.DoubleType()),
        T.StructField("rolling_7d_min_temp", T.DoubleType()),
        T.StructField("rolling_30d_min_temp", T.DoubleType()),
        T.StructField("temp_trend", T.DoubleType()),
        T.StructField("min_temp_c", T.DoubleType()),
    ]
)
"""The model's feature table: keys, categorical and numeric features, target."""

FEATURE_COLUMNS = tuple(f.name for f in FEATURES.fields)

MODEL_NAMES = ("GBT", "Persistence_min", "Persistence_avg", "Rolling_7d_mean")
"""Names of the tuned model and the three naive baselines in reports."""
