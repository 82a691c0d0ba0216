"""Holdout: a calendar-year cutoff between train and test rows, and CV folds.

Features are built before the split, so test rows keep history drawn from
train dates and the test score is a one-step-ahead score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.columns import utc_year_start
from stationcast.schemas import SERIES_KEYS, TIME_COL


def split_label(split_year: int, time: str = TIME_COL) -> F.Column:
    """'train' before January 1 of ``split_year`` (UTC), 'test' from that
    instant on; null when the time is null."""
    cutoff = utc_year_start(split_year)
    return F.when(F.col(time) < cutoff, "train").when(F.col(time) >= cutoff, "test")


def temporal_split(df: DataFrame, split_year: int = 2010, time: str = TIME_COL) -> DataFrame:
    """Adds a ``split`` column: 'train' before the cutoff, 'test' after."""
    return df.withColumn("split", split_label(split_year, time))


def split_summary(split_df: DataFrame) -> DataFrame:
    """Rows and percentage share of each side; both sides always present."""
    counts = split_df.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    total = F.col("train") + F.col("test")
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("rows"), total.alias("total")),
                F.struct(F.lit("test").alias("split"), F.col("test").alias("rows"), total.alias("total")),
            )
        ).alias("s")
    ).select(
        "s.split",
        F.col("s.rows").cast("long").alias("rows"),
        F.when(F.col("s.total") > 0, 100.0 * F.col("s.rows") / F.col("s.total")).alias("pct"),
    )


def split_overlap_check(split_df: DataFrame, time: str = TIME_COL) -> DataFrame:
    """One row: latest train time, earliest test time and ``ok``.

    Evaluating it fails with an error naming the side when a side is empty,
    and fails when the sides overlap; the check runs inside the aggregation,
    so nothing but its one row ever reaches the driver.
    """
    stats = split_df.agg(
        F.max(F.when(F.col("split") == "train", F.col(time))).alias("max_train_date"),
        F.min(F.when(F.col("split") == "test", F.col(time))).alias("min_test_date"),
    )
    ok = (
        F.when(F.col("max_train_date").isNull(), F.raise_error(F.lit("temporal split: the train side is empty")))
        .when(F.col("min_test_date").isNull(), F.raise_error(F.lit("temporal split: the test side is empty")))
        .when(
            F.col("max_train_date") >= F.col("min_test_date"),
            F.raise_error(F.lit("temporal split: train dates reach into the test period")),
        )
        .otherwise(F.lit(True))
    )
    return stats.select("max_train_date", "min_test_date", ok.cast("boolean").alias("ok"))


def fold_column(num_folds: int = 3, keys=(*SERIES_KEYS, TIME_COL)) -> F.Column:
    """A fold number in 0..num_folds-1 from a hash of the row's key.

    It depends only on the key values, never on partitioning, order or
    scale, so the same row gets the same fold in every run.
    """
    parts = [F.unix_micros(F.col(k)) if k == TIME_COL else F.col(k) for k in keys]
    return F.pmod(F.xxhash64(*parts), F.lit(num_folds)).cast("int")


def assign_folds(df: DataFrame, num_folds: int = 3) -> DataFrame:
    """Adds a repeatable ``fold`` column."""
    return df.withColumn("fold", fold_column(num_folds))
