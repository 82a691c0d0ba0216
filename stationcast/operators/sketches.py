"""Approximate per-group statistics with bounded memory.

Both statistics are sketches that merge map-side: each task keeps a small
summary per group and only those summaries cross the shuffle, so a group
holding a third of all rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.schemas import SERIES_KEYS, TARGET_COL

QUANTILE_PROBABILITIES = (0.05, 0.5, 0.95)
QUANTILE_ACCURACY = 10_000
"""Relative rank error of the quantile sketch is 1 / accuracy (0.01 %)."""

DISTINCT_LOG_BUCKETS = 14
"""Binary logarithm of the distinct-count sketch's buckets: small counts are exact,
large ones have a relative standard deviation below 1 %."""


def series_quantiles(observations: DataFrame, target: str = TARGET_COL) -> DataFrame:
    """Per series: ``n`` measured values (not null, not NaN) and the
    approximate 5th, 50th and 95th percentile of the target."""
    present = observations.filter(F.col(target).isNotNull() & ~F.isnan(target))
    q = F.percentile_approx(target, list(QUANTILE_PROBABILITIES), QUANTILE_ACCURACY)
    stats = present.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return stats.select(
        *SERIES_KEYS,
        F.col("n").cast("long"),
        F.col("__q")[0].alias("q05"),
        F.col("__q")[1].alias("q50"),
        F.col("__q")[2].alias("q95"),
    )


def stations_per_city(observations: DataFrame) -> DataFrame:
    """Per city name (null is its own group): approximate distinct stations."""
    sketch = F.hll_sketch_agg("station_id", DISTINCT_LOG_BUCKETS)
    return observations.groupBy("city_name").agg(F.hll_sketch_estimate(sketch).cast("long").alias("stations"))
