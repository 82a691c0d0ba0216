"""Data quality: null targets, null profiles, repeated keys and impossible values.

Every check is one aggregation (or two, where distinct versions must be
counted) with map-side partial aggregation, so a hot key or a burst of exact
repeats is collapsed before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.columns import utc_day
from stationcast.schemas import SERIES_KEYS, TARGET_COL, TIME_COL

OBSERVATION_KEY = (*SERIES_KEYS, TIME_COL)
"""A series observation is identified by station, city and timestamp."""


def drop_null_target(df: DataFrame, target: str = TARGET_COL) -> DataFrame:
    """Rows whose target is not null. NaN is not null and stays."""
    return df.filter(F.col(target).isNotNull())


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its name, its null count and the table's
    row count. NaN is not counted as null; an empty input gives zeros."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )
    stacked = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(df.columns))
    return counts.selectExpr(f"stack({len(df.columns)}, {stacked}) AS (column, null_count)", "__total AS total").select(
        "column", F.col("null_count").cast("long"), F.col("total").cast("long")
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null, and no NaN in floating point columns, among ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def _value_struct(df: DataFrame, keys: Sequence[str]) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in keys])


def apply_repeat_rule(df: DataFrame, keys: Sequence[str] = OBSERVATION_KEY,
                      cluster_by: Sequence[str] | None = None) -> DataFrame:
    """One trusted row per key.

    Exact repeats (equal in every column, NaN equal to NaN and null to null)
    count once; a key that still has more than one version is dropped.

    All versions of a key are identical exactly when the least and the greatest
    version are equal, and the partial aggregation before the shuffle reduces
    every key to those two rows per map task, however many copies or versions
    it has.

    With ``cluster_by`` (such as the series key) the rows are hash-partitioned by it once, and a
    following window over it needs no other shuffle: each row is compared with the one before it
    in the order that the window sorts by. Repeats are not reduced before that shuffle, so a table
    with very many of a single key should go through the rule without ``cluster_by`` first.
    """
    keys = list(keys)
    if cluster_by is not None:
        return _apply_within_clusters(df, keys, list(cluster_by))
    kept = _version_range(df, keys).filter(F.col("__lo").eqNullSafe(F.col("__hi")))
    return kept.select(*[F.col(c) if c in keys else F.col(f"__lo.{c}").alias(c) for c in df.columns])


def _apply_within_clusters(df: DataFrame, keys: list[str], cluster_by: list[str]) -> DataFrame:
    within = [k for k in keys if k not in cluster_by]
    series = Window.partitionBy(*cluster_by).orderBy(*within)
    one_key = Window.partitionBy(*cluster_by, *within)
    row = F.struct(*within, _value_struct(df, keys).alias("value"))
    before = df.repartition(*cluster_by).withColumn("__row", row).withColumn("__before", F.lag("__row").over(series))
    same_key = reduce(and_, [F.col(f"__before.{k}").eqNullSafe(F.col(k)) for k in within], F.col("__before").isNotNull())
    differs = same_key & ~F.col("__before").eqNullSafe(F.col("__row"))
    marked = before.withColumns({"__conflict": F.max(differs).over(one_key), "__copy": same_key})
    return marked.where("NOT __conflict AND NOT __copy").select(*df.columns)


def _version_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = _value_struct(df, keys)
    return df.groupBy(*keys).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))


def rows_of_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (``left_anti``: is not), null equal to null."""
    other = keys.select(*[F.col(c).alias(f"__{c}") for c in keys.columns])
    return df.join(other, reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys.columns]), how)


def apply_repeat_rule_to(df: DataFrame, repeated: DataFrame, keys: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """The repeat rule for a table whose ``repeated`` keys are known, with column conflict (see
    :func:`key_validation`): other rows are not compared and need no shuffle if those are few."""
    repeated = repeated.select(*keys, "conflict")
    again = rows_of_keys(df, repeated.where("NOT conflict").select(*keys)).distinct()
    return rows_of_keys(df, repeated.select(*keys), "left_anti").unionByName(again)


def repeated_keys(df: DataFrame, keys: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Keys that occur more than once; no other column is read."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies")).where(F.col("__copies") > 1).select(*keys)


def key_validation(df: DataFrame, keys: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Keys that occur more than once, with their row count (``copies``), the
    number of distinct rows among them (``versions``) and ``conflict`` when
    those rows differ.

    Distinct rows are counted by grouping on every column first (exact
    repeats collapse map-side), then on the key.
    """
    keys = list(keys)
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_version.groupBy(*keys).agg(
        F.sum("__copies").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("versions"),
    )
    return per_key.filter(F.col("copies") > 1).withColumn("conflict", F.col("versions") > 1)


def dimension_versions(df: DataFrame, key: str, attributes: Sequence[str], source: str) -> DataFrame:
    """Keys of a dimension described in more than one way.

    ``versions`` counts distinct attribute tuples of the key (null is a value)
    and ``rows`` the key's rows.
    """
    per_version = df.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("__rows"))
    per_key = per_version.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.sum("__rows").cast("long").alias("rows"),
    )
    return per_key.filter(F.col("versions") > 1).select(
        F.lit(source).alias("source"), F.col(key).cast("string").alias("key"), "versions", "rows"
    )


def dimension_conflicts(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations and countries that the dimension tables describe in more than one way."""
    return dimension_versions(
        stations, "station_id", ["city_name", "latitude", "longitude", "iso3"], "cities"
    ).unionByName(dimension_versions(countries, "iso3", ["capital", "region", "continent"], "countries"))


TEMPERATURES = ("min_temp_c", "avg_temp_c", "max_temp_c")
RANGE_REASONS = ("nan", "out_of_range", "min_above_max")
"""Why a row's temperatures are impossible, in report order."""
PLAUSIBLE_RANGE_C = (-90.0, 60.0)
"""Air temperatures outside this range (°C) are impossible, e.g. the code -99.9."""


def range_flags(df: DataFrame) -> dict[str, F.Column]:
    """Boolean columns naming why a row's temperatures are impossible.

    ``nan``: any temperature is NaN. ``out_of_range``: any temperature outside
    the plausible range (NaN excluded, since Spark orders NaN above every
    number). ``min_above_max``: both present, neither NaN, minimum above
    maximum. Nulls meet no reason.
    """
    lo, hi = PLAUSIBLE_RANGE_C
    nan = F.lit(False)
    out = F.lit(False)
    for c in TEMPERATURES:
        col = F.col(c)
        nan = nan | F.coalesce(F.isnan(col), F.lit(False))
        out = out | F.coalesce(~F.isnan(col) & ((col < lo) | (col > hi)), F.lit(False))
    mn, mx = F.col("min_temp_c"), F.col("max_temp_c")
    swapped = F.coalesce(~F.isnan(mn) & ~F.isnan(mx) & (mn > mx), F.lit(False))
    return {"nan": nan, "out_of_range": out, "min_above_max": swapped}


def measure_range_check(df: DataFrame) -> DataFrame:
    """Rows with impossible temperature values, counted per reason (3 rows)."""
    flags = range_flags(df)
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in flags.items()])
    stacked = ", ".join(f"'{name}', {name}" for name in flags)
    return counts.selectExpr(f"stack({len(flags)}, {stacked}) AS (reason, rows)").select(
        "reason", F.col("rows").cast("long")
    )


def flagged_rows(df: DataFrame) -> DataFrame:
    """Rows meeting at least one range reason, with the array of their reasons."""
    flags = range_flags(df)
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]), lambda r: r.isNotNull()
    )
    return df.withColumn("reasons", reasons).filter(F.size("reasons") > 0)


def series_coverage(df: DataFrame) -> DataFrame:
    """Per series: rows, distinct UTC days, first and last day, missing days
    inside the span and rows with a null target.

    Two aggregations: per (series, day), then per series, so the distinct day
    count never needs a whole series in memory. The rows are dealt by series and
    day first: nearly every row has a day of its own, and a task that grouped
    its part of the files would hold most of it in memory to no avail.
    """
    keys = list(SERIES_KEYS)
    days = df.select(*keys, utc_day(TIME_COL).alias("day"), F.col(TARGET_COL).isNull().alias("__null")).repartition(*keys, "day")
    per_day = days.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("__rows"), F.count_if("__null").alias("__null_target"))
    per_series = per_day.groupBy(*keys).agg(
        F.sum("__rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("__null_target").cast("long").alias("null_target_rows"),
    )
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("days")).cast("long")
    return per_series.select(
        *keys, "rows", "days", "first_day", "last_day", missing.alias("missing_days"), "null_target_rows"
    )


def calendar_gap_runs(df: DataFrame) -> DataFrame:
    """Every maximal run of calendar days without a row inside each series.

    Distinct (series, day) pairs are windowed per series; a series holds at
    most one pair per calendar day, so the window partition is bounded by
    the calendar span whatever the number of repeated rows. One shuffle by
    series serves both steps.
    """
    keys = list(SERIES_KEYS)
    days = df.select(*keys, utc_day(TIME_COL).alias("day")).repartition(*keys).distinct()
    prev = F.lag("day").over(Window.partitionBy(*keys).orderBy("day"))
    gaps = days.withColumn("__prev", prev).filter(F.datediff("day", "__prev") > 1)
    return gaps.select(
        *keys,
        F.date_add("__prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "__prev") - 1).cast("int").alias("gap_days"),
    )
