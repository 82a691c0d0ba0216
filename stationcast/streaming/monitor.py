"""How good are the forecasts in use? Monthly errors kept current as observations stream in.

Arriving observations go into a feature table of the forecast series (see
:mod:`stationcast.streaming.features`). For every series and month in which feature rows changed,
late rows included, the error sums of the saved model and of persistence are computed again and
appended; of each such cell the newest sums count, and a month's errors are those of its cells
added up. A batch that is replayed after a failure writes the same sums again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.columns import utc_day, utc_year_start
from stationcast.operators import cohort, scoring
from stationcast.operators.history import HistorySpec
from stationcast.schemas import SERIES_KEYS, TARGET_COL, TIME_COL
from stationcast.sources import files
from stationcast.streaming.features import FeatureTable, arrivals_to_ranges
from stationcast.streaming.observations import observation_stream, run_until_caught_up

SERIES = list(SERIES_KEYS)
MODELS = {"GBT": "prediction", "Persistence_min": "prev_day_min_temp"}
SUMS = "station_id STRING, city_name STRING, error_month DATE, model STRING, n BIGINT, absolute DOUBLE, squared DOUBLE, number BIGINT"


def _month(time: str = TIME_COL) -> F.Column:
    return F.trunc(utc_day(time), "month").alias("error_month")


class ForecastMonitor:
    """The feature table and the error sums under one folder, for forecasts from ``start_year`` on.

    ``model`` is a fitted pipeline, which is only ever applied, or None if there was nothing to
    fit one on: its errors then stay null. ``series`` are those that are forecast.
    """

    def __init__(self, spark: SparkSession, folder: str, model: PipelineModel | None, series: DataFrame, stations: DataFrame,
                 countries: DataFrame, start_year: int = 2010, spec: HistorySpec = HistorySpec(), buckets: int = 8):
        self.spark, self.model, self.start_year = spark, model, start_year
        self.series, self.stations, self.countries = series, stations, countries
        self.table = FeatureTable(spark, f"{folder}/table", spec, buckets)
        self.folder, self.sums_dir = folder, f"{folder}/error_sums"

    def _sums(self) -> DataFrame:
        try:
            return self.spark.read.schema(SUMS).parquet(self.sums_dir)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], SUMS)
            raise

    def _take(self, observations: DataFrame) -> DataFrame:
        own = cohort.restrict_to_entities(observations, self.series)
        return self.table.apply(arrivals_to_ranges(own, self.stations, self.countries))

    def remember(self, history: DataFrame) -> None:
        """Take in the observations from before the monitored time, once."""
        files.stored(self.spark, f"{self.folder}/history", lambda _: self._take(history))

    def update(self, observations: DataFrame) -> None:
        """Take in a batch of observations and correct the errors that it changes."""
        changed = self._take(observations).where(F.col(TIME_COL) >= utc_year_start(self.start_year))
        cells = changed.select(*SERIES, _month()).distinct()
        rows = self.table.read(cells).withColumn("error_month", _month()).join(cells, [*SERIES, "error_month"], "left_semi")
        rows = rows.where(F.col(TIME_COL) >= utc_year_start(self.start_year)).withColumn("split", F.lit("test"))
        scored = self.model.transform(rows) if self.model else rows.withColumn("prediction", F.lit(None).cast("double"))
        error = F.col("prediction") - F.col("label")
        found = scoring.long_predictions(scored, MODELS, TARGET_COL, [*SERIES, "error_month"]).groupBy(*SERIES, "error_month", "model").agg(
            F.count(error).alias("n"), F.sum(F.abs(error)).alias("absolute"), F.sum(error * error).alias("squared")
        )
        every = cells.withColumn("model", F.explode(F.array(*[F.lit(name) for name in MODELS])))
        number = (self._sums().agg(F.max("number")).first()[0] or 0) + 1
        sums = every.join(found, [*SERIES, "error_month", "model"], "left").na.fill(0, ["n", "absolute", "squared"])
        sums.withColumn("number", F.lit(number).cast("long")).write.mode("append").parquet(self.sums_dir)

    def errors(self) -> DataFrame:
        """month (its first day), model, n, mae and rmse, for months with scored rows."""
        newest = self._sums().groupBy(*SERIES, "error_month", "model").agg(F.max_by(F.struct("n", "absolute", "squared"), "number").alias("sums"))
        monthly = newest.groupBy(F.col("error_month").alias("month"), "model").agg(*[F.sum(f"sums.{c}").alias(c) for c in ("n", "absolute", "squared")])
        live = monthly.groupBy("month").agg(F.max("n").alias("rows")).where(F.col("rows") > 0).select("month")
        some = F.col("n") > 0
        return monthly.join(live, "month").select(
            "month", "model", "n", F.when(some, F.col("absolute") / F.col("n")).alias("mae"),
            F.when(some, F.sqrt(F.col("squared") / F.col("n"))).alias("rmse"),
        )


def stream_forecast_monitor(monitor: ForecastMonitor, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Keep the monitor's monthly errors current over the observation files arriving in
    ``landing_dir``; returns them once every arrived file is processed."""
    arrivals = observation_stream(monitor.spark, landing_dir, max_files_per_trigger)
    run_until_caught_up(arrivals, lambda batch, _: monitor.update(batch), f"{monitor.folder}/stream", "forecast_monitor")
    return monitor.errors()
