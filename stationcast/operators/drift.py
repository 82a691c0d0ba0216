"""Drift of model inputs and target: each year compared with the training period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.columns import utc_day
from stationcast.schemas import TIME_COL

DIGITS = 6
"""Decimals that values are rounded to before they are compared."""
BINS_PER_UNIT = 100
"""Values are first ranked in bins this fine. At ``DIGITS`` decimals a bin holds 10,000
different values at most, so no task ranks a group that grows with the data."""


def value_counts(features: DataFrame, columns: Sequence[str], first_year: int) -> DataFrame:
    """year, feature, value and n: how often each rounded value occurs in each UTC year.

    Rows before ``first_year`` are the training period and have year 0.
    """
    year = F.year(utc_day(TIME_COL))
    period = F.when(year < first_year, F.lit(0)).otherwise(year).alias("year")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(c, DIGITS).alias("value")) for c in columns]))
    return features.select(period, values.alias("v")).groupBy("year", "v.feature", "v.value").agg(F.count("*").alias("n"))


def drift_report(counts: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """year, feature, n, mean_shift and ks for each UTC year from ``first_year`` with rows.

    ``counts`` are :func:`value_counts`; they are read four times, so save them first. mean_shift is the
    year's mean minus the training mean in training standard deviations, null if these are 0 or undefined. ks
    is the greatest difference between the shares of rows up to any value, from 0 for equal
    distributions to 1 for ones that do not overlap, null without training rows.
    """
    v, n = F.col("value"), F.sum("n")
    mean = F.sum(v * F.col("n")) / n
    spread = F.sqrt(F.greatest(F.sum(v * v * F.col("n")) - n * mean * mean, F.lit(0.0)) / F.when(n > 1, n - 1))
    moments = counts.groupBy("year", "feature").agg(
        n.alias("n"), mean.alias("mean"), F.when(F.min(v) < F.max(v), spread).alias("deviation")
    )
    trained = moments.where("year = 0").select("feature", F.col("mean").alias("usual"), F.col("deviation").alias("unit"))

    periods = ["0", *map(str, range(first_year, last_year + 1))]
    table = (
        counts.withColumn("bin", F.floor(v * BINS_PER_UNIT)).groupBy("feature", "bin", "value")
        .pivot("year", [int(p) for p in periods]).agg(F.sum("n")).na.fill(0, periods)
    )
    before = Window.partitionBy("feature").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("feature")
    bins = table.groupBy("feature", "bin").agg(*[F.sum(p).alias(p) for p in periods]).select(
        "feature", "bin", *[F.coalesce(F.sum(p).over(before), F.lit(0)).alias(f"before_{p}") for p in periods],
        *[F.sum(p).over(every).alias(f"all_{p}") for p in periods],
    )
    upto = Window.partitionBy("feature", "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = table.select("feature", "bin", *[F.sum(p).over(upto).alias(p) for p in periods]).join(bins, ["feature", "bin"])

    def share(p: str) -> F.Column:
        total = F.col(f"all_{p}")
        return (F.col(p) + F.col(f"before_{p}")) / F.when(total > 0, total)

    gaps = running.groupBy("feature").agg(*[F.max(F.abs(share(p) - share("0"))).alias(p) for p in periods[1:]])
    ks = gaps.unpivot("feature", periods[1:], "year", "ks").withColumn("year", F.col("year").cast("int"))
    return (
        moments.where("year > 0").join(trained, "feature", "left").join(ks, ["year", "feature"], "left")
        .select("year", "feature", "n", ((F.col("mean") - F.col("usual")) / F.col("unit")).alias("mean_shift"), "ks")
    )
