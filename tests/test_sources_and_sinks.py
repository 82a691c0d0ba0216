"""Declared-schema scans, CSV round trips and saved tables."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stationcast import schemas
from stationcast.sources import files
from stationcast.sources.tables import SchemaMismatchError, scan_csv, scan_parquet
from tests.fixtures import UTC, observations, stations


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_scan_fails_naming_a_missing_or_mistyped_column(spark):
    df = observations(spark, [{"min_temp_c": 1.0}])
    path = _folder() + "/t"
    df.drop("season").withColumn("min_temp_c", F.col("min_temp_c").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatchError) as err:
        scan_parquet(spark, path, schemas.OBSERVATIONS, "daily_weather")
    assert "'season' is missing" in str(err.value)
    assert "'min_temp_c' is string" in str(err.value)


def test_scan_ignores_extra_columns_and_keeps_values(spark):
    df = observations(spark, [{"station_id": "000123", "city_name": "Ålesund ", "min_temp_c": float("nan")}])
    path = _folder() + "/t"
    df.withColumn("extra", F.lit(1)).write.parquet(path)
    back = scan_parquet(spark, path, schemas.OBSERVATIONS).first()
    assert back["station_id"] == "000123" and back["city_name"] == "Ålesund "
    assert back["min_temp_c"] != back["min_temp_c"]


def test_csv_round_trip_keeps_codes_spaces_and_accents(spark):
    rows = [
        ("000007", "Café ", "A, \"quoted\" country", None, "AAA", 1.5, -2.25),
        ("000007", "Café", "B", "", "AAA", None, 0.1),
        ("Q000001", None, "C", None, None, 1e-7, 123456.789),
    ]
    df = spark.createDataFrame(rows, schemas.STATIONS)
    folder = _folder() + "/csv"
    df.write.options(**files.CSV_OPTIONS).csv(folder)
    back = scan_csv(spark, folder, schemas.STATIONS)
    # Empty fields read as null, so the empty state comes back as null.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_sink_csv_round_trips_timestamps_and_doubles(spark):
    df = observations(spark, [
        {"date": datetime(1961, 1, 1, 6, 0, 0, 123456, tzinfo=UTC), "min_temp_c": 0.1 + 0.2},
        {"date": datetime(2023, 12, 31, tzinfo=UTC), "min_temp_c": -99.9},
    ])
    folder = _folder() + "/features"
    back = files.sink_csv(df, folder)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    plain = spark.read.csv(folder, header=True)
    assert plain.columns == df.columns and plain.count() == 2


def test_checkpoint_reuses_a_finished_write_and_ignores_a_partial_one(spark):
    folder = _folder() + "/ck"
    calls = []

    def build():
        calls.append(1)
        return observations(spark, [{"min_temp_c": 1.0}, {"min_temp_c": 2.0}])

    # A write that stopped before its end: data present, no mark.
    observations(spark, [{"min_temp_c": 9.0}]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/0")
    first = files.stage_checkpoint(spark, folder, build, schemas.OBSERVATIONS)
    assert sorted(r["min_temp_c"] for r in first.collect()) == [1.0, 2.0]
    second = files.stage_checkpoint(spark, folder, build, schemas.OBSERVATIONS)
    assert second.count() == 2
    assert len(calls) == 1


def test_saved_tables_are_read_in_each_format(spark):
    st = stations(spark, [("S1", "A", "AAA", 1.0, 1.0)])
    for fmt in ("parquet", "csv", "json"):
        folder = f"{_folder()}/t"
        files.write_table(st, folder, fmt)
        assert files.is_finished(spark, folder)
        assert files.read_table(spark, folder, schemas.STATIONS, fmt).collect() == st.collect()
    with pytest.raises(ValueError):
        files.write_table(st, _folder() + "/t", "xml")
    assert files.finished_write(spark, _folder() + "/none") is None


RESTART_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from stationcast import schemas
from stationcast.sources import files

root, marker = sys.argv[1], sys.argv[2]
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", root).getOrCreate())

def build():
    open(marker, "a").write("built\\n")
    return spark.createDataFrame([("S1", "A", None, None, "AAA", 1.0, 2.0)], schemas.STATIONS)

folder = files.work_dir(spark, "checkpoints", "stations")
print(files.stage_checkpoint(spark, folder, build, schemas.STATIONS).count())
"""


def test_a_restarted_application_reuses_the_finished_checkpoint():
    import os
    import subprocess
    import sys
    from pathlib import Path

    root = _folder()
    marker = f"{root}/builds.txt"
    script = f"{root}/restart.py"
    Path(script).write_text(RESTART_SCRIPT)
    env = {**os.environ, "PYTHONPATH": str(Path(__file__).resolve().parent.parent)}
    for _ in range(2):
        out = subprocess.run([sys.executable, script, root, marker], env=env, capture_output=True, text=True,
                             timeout=300)
        assert out.returncode == 0, out.stderr[-2000:]
        assert out.stdout.strip().splitlines()[-1] == "1"
    assert Path(marker).read_text() == "built\n"


def test_input_signature_changes_when_files_change(spark):
    from stationcast.sources.tables import input_signature

    path = _folder() + "/t"
    st = stations(spark, [("S1", "A", "AAA", 1.0, 1.0)])
    st.write.parquet(path)
    first = input_signature(spark, [path])
    assert input_signature(spark, [path]) == first
    st.write.mode("append").parquet(path)
    assert input_signature(spark, [path]) != first


def test_outputs_live_under_the_configured_checkpoint_folder(spark):
    root = files.checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert spark.sparkContext.getCheckpointDir().startswith(root)
    assert files.work_dir(spark, "a", "b") == f"{root}/stationcast/a/b"
