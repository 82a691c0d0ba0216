"""Features from a series' own past: calendar fields, lags, rolling means, trend.

A series is given by its key columns, a time column and a target (plus
covariates whose previous values are also features); :data:`WEATHER_SERIES`
is the daily-weather preset. All window features share one specification,
partitioned by the series key and ordered by time, and are emitted in a
single projection, so the plan has one shuffle, one sort and one Window
operator for all of them. Frames count rows, not calendar days: a lag reaches
across missing days.

Every window frame ends before the current row, so a feature at time t uses
only rows before t of the same series. Rows must be unique per (series, time)
for that to hold; run the repeat rule first. After it a series holds at most
one row per timestamp, which bounds the size of each window partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stationcast.functions.columns import calendar_columns
from stationcast.schemas import FEATURE_COLUMNS, FEATURES, SERIES_KEYS, TARGET_COL, TIME_COL


@dataclass(frozen=True)
class HistorySpec:
    """Window sizes, in rows of a series.

    ``min_periods`` is the least number of earlier rows a rolling mean needs;
    the default 1 lets partial frames count, so only a series' first row gets
    no mean.
    """

    lag_rows: int = 1
    short_window: int = 7
    long_window: int = 30
    trend_lag: int = 2
    min_periods: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.lag_rows < self.trend_lag:
            raise ValueError("need 1 <= lag_rows < trend_lag")
        if self.short_window < 1 or self.long_window < 1 or self.min_periods < 1:
            raise ValueError("windows and min_periods must be positive")


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns make a series and how its history features are named.

    ``lag_names`` names the lagged target and then each covariate in order.
    """

    keys: tuple[str, ...] = SERIES_KEYS
    time: str = TIME_COL
    target: str = TARGET_COL
    covariates: tuple[str, ...] = ("avg_temp_c", "max_temp_c")
    lag_names: tuple[str, ...] = ("prev_day_min_temp", "prev_day_avg_temp", "prev_day_max_temp")
    short_mean_name: str = "rolling_7d_min_temp"
    long_mean_name: str = "rolling_30d_min_temp"
    trend_name: str = "temp_trend"

    def __post_init__(self) -> None:
        if len(self.lag_names) != 1 + len(self.covariates):
            raise ValueError("need one lag name for the target and one per covariate")

    @classmethod
    def generic(cls, keys: tuple[str, ...], time: str, target: str, covariates: tuple[str, ...] = ()) -> SeriesSpec:
        """A series with feature names derived from the column names."""
        return cls(
            keys=keys, time=time, target=target, covariates=covariates,
            lag_names=tuple(f"prev_{c}" for c in (target, *covariates)),
            short_mean_name=f"short_mean_{target}", long_mean_name=f"long_mean_{target}",
            trend_name=f"trend_{target}",
        )

    def history_names(self) -> tuple[str, ...]:
        return (*self.lag_names, self.short_mean_name, self.long_mean_name, self.trend_name)


WEATHER_SERIES = SeriesSpec()


def series_window(series: SeriesSpec = WEATHER_SERIES) -> Window:
    return Window.partitionBy(*series.keys).orderBy(series.time)


def add_calendar_features(df: DataFrame, time: str = TIME_COL) -> DataFrame:
    """Adds ``year``, ``month`` and ``day`` of the UTC calendar day of ``time``."""
    return df.withColumns(calendar_columns(time))


def lag_columns(spec: HistorySpec, series: SeriesSpec = WEATHER_SERIES) -> dict[str, Column]:
    """Target and covariates ``lag_rows`` rows earlier, copied as stored."""
    w = series_window(series)
    sources = (series.target, *series.covariates)
    return {name: F.lag(src, spec.lag_rows).over(w) for name, src in zip(series.lag_names, sources)}


def _rolling_mean(target: str, size: int, min_periods: int, series: SeriesSpec) -> Column:
    frame = series_window(series).rowsBetween(-size, -1)
    mean = F.avg(target).over(frame)
    if min_periods <= 1:
        return mean
    return F.when(F.count(target).over(frame) >= min_periods, mean)


def rolling_columns(spec: HistorySpec, series: SeriesSpec = WEATHER_SERIES) -> dict[str, Column]:
    """Mean target over the up to ``short_window`` and ``long_window`` rows
    before each row, the row itself excluded. A NaN in the frame gives NaN."""
    return {
        series.short_mean_name: _rolling_mean(series.target, spec.short_window, spec.min_periods, series),
        series.long_mean_name: _rolling_mean(series.target, spec.long_window, spec.min_periods, series),
    }


def trend_column(spec: HistorySpec, series: SeriesSpec = WEATHER_SERIES) -> dict[str, Column]:
    """Target ``lag_rows`` back minus target ``trend_lag`` back."""
    w = series_window(series)
    return {series.trend_name: F.lag(series.target, spec.lag_rows).over(w) - F.lag(series.target, spec.trend_lag).over(w)}


def add_history_features(df: DataFrame, spec: HistorySpec = HistorySpec(),
                         series: SeriesSpec = WEATHER_SERIES) -> DataFrame:
    """Adds calendar, lag, rolling-mean and trend columns in one projection."""
    columns = {
        **calendar_columns(series.time),
        **lag_columns(spec, series),
        **rolling_columns(spec, series),
        **trend_column(spec, series),
    }
    return df.withColumns(columns)


def select_model_columns(df: DataFrame) -> DataFrame:
    """Keys, categorical and numeric features and the target, in table order.

    ``station_id`` is carried as a key, not a feature; same-day measures
    other than the target are left out so they cannot leak into the model.
    """
    return df.select(*FEATURE_COLUMNS)


HISTORY_COLUMNS = ("prev_day_min_temp", "rolling_7d_min_temp", "rolling_30d_min_temp", "temp_trend")


def has_history(series: SeriesSpec = WEATHER_SERIES) -> Column:
    """Whether a row's target history exists: the target's lag, both rolling means
    and the trend are non-null (NaN counts as present)."""
    names = (series.lag_names[0], series.short_mean_name, series.long_mean_name, series.trend_name)
    return reduce(and_, [F.col(c).isNotNull() for c in names])


def is_complete() -> Column:
    """Whether a row has no null and no NaN in any feature-table column."""
    present = [F.col(f.name).isNotNull() for f in FEATURES.fields]
    numbers = [~F.isnan(f.name) for f in FEATURES.fields if isinstance(f.dataType, DoubleType)]
    return reduce(and_, present + numbers)


def drop_incomplete_history(df: DataFrame, series: SeriesSpec = WEATHER_SERIES) -> DataFrame:
    """Rows whose target history exists. Other nulls stay."""
    return df.filter(has_history(series))


def drop_incomplete_features(df: DataFrame) -> DataFrame:
    """Rows with no null and no NaN in any feature-table column."""
    return df.na.drop(how="any", subset=[c for c in FEATURE_COLUMNS if c in df.columns])
