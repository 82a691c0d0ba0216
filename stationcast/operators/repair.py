"""Repairs of raw observations: spelling of cities, impossible or swapped temperatures, seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.columns import utc_day
from stationcast.operators.quality import PLAUSIBLE_RANGE_C, TEMPERATURES
from stationcast.schemas import SERIES_KEYS, TIME_COL

SEASONS = ("Winter", "Spring", "Summer", "Autumn")
"""In the order of the northern year, from December on."""
REPAIRED = ("city_name", *TEMPERATURES, "season")
"""Columns whose values may change."""


def hemispheres(stations: DataFrame) -> DataFrame:
    """(station_id, south) of stations whose latitudes all lie on one side; the equator is north."""
    known = stations.where(F.col("latitude").isNotNull() & ~F.isnan("latitude"))
    sides = known.groupBy("station_id").agg(F.max(F.col("latitude") < 0).alias("south"), F.min(F.col("latitude") < 0).alias("all_south"))
    return sides.where("south = all_south").select("station_id", "south")


def _season_word(written: Column) -> Column:
    """The season that ``written`` names but for case and white space, or ''. Exact names need no search."""
    found = F.initcap(F.regexp_extract(written, rf"(?i)^[\s\p{{Z}}]*({'|'.join(SEASONS)})[\s\p{{Z}}]*$", 1))
    return F.when(written.isin(*SEASONS), written).otherwise(found)


def _season(word: Column, day: Column, south: Column) -> Column:
    """The season ``word`` if there is one, or else the one of the month."""
    quarter = F.floor(F.month(day) % 12 / 3) + F.when(south, 2).otherwise(0)
    by_month = F.when(south.isNotNull(), F.get(F.array(*map(F.lit, SEASONS)), (quarter % 4).cast("int")))
    return F.when(word != "", word).otherwise(by_month)


def repair_observations(observations: DataFrame, spellings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every row of ``observations``, repeats included, with its repairs.

    * city_name: the registry_name of ``spellings`` (station_id, city_name, registry_name).
    * temperatures: null if NaN or outside the plausible range (flag ``blanked``); a minimum above
      the maximum is exchanged with it (``swapped``).
    * season: see :data:`SEASONS`. One that can't be read follows from the UTC month and the
      station's hemisphere, and is null if either is unknown (``season_repaired``).

    ``changes`` lists each changed value: column, old and new, as text.
    """
    old = {c: F.col(f"row.{c}") for c in observations.columns}
    rows = observations.select(F.struct("*").alias("row"), *SERIES_KEYS)
    rows = rows.join(spellings, list(SERIES_KEYS), "left").join(hemispheres(stations), "station_id", "left")
    # Columns of their own, so that each row's season is worked out once and not at every use.
    rows = rows.withColumn("season_word", _season_word(old["season"]))
    rows = rows.withColumn("new_season", _season(F.col("season_word"), utc_day(old[TIME_COL]), F.col("south")))
    usable = {c: F.when(old[c].between(*PLAUSIBLE_RANGE_C), old[c]) for c in TEMPERATURES}
    swapped = F.coalesce(usable["min_temp_c"] > usable["max_temp_c"], F.lit(False))
    new = old | usable | {
        "city_name": F.coalesce("registry_name", old["city_name"]),
        "min_temp_c": F.when(swapped, usable["max_temp_c"]).otherwise(usable["min_temp_c"]),
        "max_temp_c": F.when(swapped, usable["min_temp_c"]).otherwise(usable["max_temp_c"]),
        "season": F.col("new_season"),
    }
    changes = [
        F.when(~old[c].eqNullSafe(new[c]), F.struct(F.lit(c).alias("column"), old[c].cast("string").alias("old"), new[c].cast("string").alias("new")))
        for c in REPAIRED
    ]
    blanked = [old[c].isNotNull() & usable[c].isNull() for c in TEMPERATURES]
    return rows.select(
        *[column.alias(c) for c, column in new.items()],
        F.col("registry_name").isNotNull().alias("respelled"), (blanked[0] | blanked[1] | blanked[2]).alias("blanked"),
        swapped.alias("swapped"), (~old["season"].eqNullSafe(new["season"])).alias("season_repaired"),
        F.array_compact(F.array(*changes)).alias("changes"),
    )
