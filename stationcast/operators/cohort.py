"""Cohort selection: which station series a forecast run models.

A capital station is a station listed in the station dimension under a
country whose capital is spelled exactly like the station's city. The
cohort is the N capital series with the most observation rows, enriched with
station position and country attributes.

Join strategy. ``countries`` holds one row per country, a size fixed by the
world rather than by the data, so it is broadcast explicitly, and so is a
top-N key list of at most BROADCAST_KEYS rows. The station dimension and longer
key lists grow with the number of stations, so they get no hint: the optimizer
broadcasts them from their measured size when that is small and adaptive
execution re-plans at run time, otherwise the join shuffles on the series key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.schemas import SERIES_KEYS, TARGET_COL

KEYS = list(SERIES_KEYS)
BROADCAST_KEYS = 10_000
"""Longest top-N key list that is broadcast whatever its measured size."""


def match_capital_stations(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct (station_id, city_name) of stations whose city is their own
    country's capital.

    The match is exact (case, white space and Unicode form matter) and on the
    station's own ``iso3``, so a town that bears another country's capital
    name is not a capital station. Nulls never match.
    """
    capitals = F.broadcast(countries.select("iso3", "capital").dropDuplicates())
    s = stations.alias("s")
    c = capitals.alias("c")
    return (
        s.join(
            c,
            (F.col("s.iso3") == F.col("c.iso3")) & (F.col("s.city_name") == F.col("c.capital")),
            "left_semi",
        )
        .select(*KEYS)
        .distinct()
    )


def distinct_entities(observations: DataFrame) -> DataFrame:
    """Every distinct series key present in the observations (null city included)."""
    return observations.select(*KEYS).distinct()


def restrict_to_entities(observations: DataFrame, entities: DataFrame) -> DataFrame:
    """Observations whose series key is one of ``entities``, rows unchanged.

    A semi-join: each observation appears at most once, whatever the key list
    holds, so repeated observations stay repeated and nothing is multiplied.
    """
    return observations.join(entities.select(*KEYS), KEYS, "left_semi")


def entity_record_counts(observations: DataFrame, entities: DataFrame) -> DataFrame:
    """Rows per series of ``entities`` that has observations, counting
    repeats and rows with null or NaN measures."""
    return restrict_to_entities(observations, entities).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count"))


def top_n_entities(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` series with the most rows, ranked 1..n.

    Ties are broken by station_id, then city_name, in binary string order, so
    the choice is repeatable. The sort is a top-k (no full sort of ``counts``).
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    order = [F.col("count").desc(), F.col("station_id").asc(), F.col("city_name").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def restrict_to_top_n(observations: DataFrame, top: DataFrame, n: int = 10) -> DataFrame:
    """Observations of the ``n`` top series. Up to BROADCAST_KEYS the key list is broadcast,
    and the fact table is filtered without a shuffle."""
    keys = top.select(*KEYS)
    return observations.join(F.broadcast(keys) if n <= BROADCAST_KEYS else keys, KEYS, "left_semi")


def station_attributes(stations: DataFrame) -> DataFrame:
    """Distinct (station_id, city_name, latitude, longitude, iso3) versions."""
    return stations.select(*KEYS, "latitude", "longitude", "iso3").distinct()


def enrich_station(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach latitude, longitude and iso3 by the exact series key.

    Exact repeats in the station list are collapsed first; a station listed
    with two different positions yields two rows per observation, which the
    repeat rule of the feature flow later treats as a conflict.
    """
    return observations.join(station_attributes(stations), KEYS, "inner")


def enrich_country(observations: DataFrame, countries: DataFrame) -> DataFrame:
    """Attach region and continent by ``iso3``; unmatched rows are dropped."""
    attrs = F.broadcast(countries.select("iso3", "region", "continent").distinct())
    joined = observations.join(attrs, "iso3", "inner")
    return joined.select(*observations.columns, "region", "continent")


def build_cohort(observations: DataFrame, stations: DataFrame, countries: DataFrame, n: int = 10,
                 top: DataFrame | None = None) -> DataFrame:
    """Enriched observations of the ``n`` capital series with the most rows.

    Ranking counts raw rows, before any cleaning; nothing is deduplicated
    here, so null targets and repeats remain for the cleaning steps. ``top``
    gives the series if they are known already.
    """
    if top is None:
        top = top_n_entities(entity_record_counts(observations, match_capital_stations(stations, countries)), n)
    selected = restrict_to_top_n(observations, top, n)
    return enrich_country(enrich_station(selected, stations), countries)


def series_counts(observations: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Per series of the observations: count (rows), with_target (rows whose target is not
    null), capital (whether it is a capital series) and matches (rows that enrichment makes of
    each of its rows).

    One pass over the observations; what selection and enrichment leave of them follows from
    these counts.
    """
    per_series = observations.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count"), F.count(TARGET_COL).alias("with_target"))
    capitals = match_capital_stations(stations, countries).withColumn("capital", F.lit(True))
    matches = enrich_country(station_attributes(stations), countries).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("matches"))
    return per_series.join(capitals, KEYS, "left").join(matches, KEYS, "left").na.fill({"capital": False, "matches": 0})


def country_coverage(observations: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country of ``countries``: distinct listed stations, capital
    stations and observation rows of its stations (any city spelling).

    Observations are first counted per station (a partial aggregation, so
    only one row per station and map task crosses the shuffle); the station
    list then maps those counts to countries. Zeros, never null.
    """
    listed = stations.select("iso3", "station_id").where(F.col("iso3").isNotNull()).distinct()
    per_station = observations.groupBy("station_id").agg(F.count(F.lit(1)).alias("__rows"))
    capitals = F.broadcast(countries.select("iso3", "capital").dropDuplicates())
    capital_rows = (
        stations.alias("s")
        .join(
            capitals.alias("c"),
            (F.col("s.iso3") == F.col("c.iso3")) & (F.col("s.city_name") == F.col("c.capital")),
            "left_semi",
        )
        .select("iso3", *KEYS)
        .distinct()
    )
    station_counts = listed.groupBy("iso3").agg(F.count(F.lit(1)).alias("stations"))
    capital_counts = capital_rows.groupBy("iso3").agg(F.count(F.lit(1)).alias("capital_stations"))
    row_counts = (
        listed.join(per_station, "station_id", "inner").groupBy("iso3").agg(F.sum("__rows").alias("observation_rows"))
    )
    codes = countries.select("iso3").distinct()
    joined = (
        codes.join(station_counts, "iso3", "left")
        .join(capital_counts, "iso3", "left")
        .join(row_counts, "iso3", "left")
    )
    return joined.select(
        "iso3",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("stations", "capital_stations", "observation_rows")],
    )
