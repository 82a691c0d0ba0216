"""Files that jobs write: saved tables, CSV and JSON exports, models.

Every write gets a folder of its own and holds plain Spark output, nothing else, so any reader can
use it. Nothing is overwritten or removed. A folder counts as finished once it has the file
``_SUCCESS``, which Spark adds after the last data file; what a stopped run left behind lacks it
and is never read.

A job's own outputs live under the session's checkpoint folder (``spark.checkpoint.dir``), which
on a cluster is shared storage that every executor and the driver can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stationcast.sources.tables import CSV_TIMESTAMP_FORMAT, scan_csv


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job outputs.

    That is ``spark.checkpoint.dir`` when the session was started with it;
    otherwise the folder passed to ``setCheckpointDir``. (Spark itself
    checkpoints into a fresh subfolder per application; this library's
    outputs live beside those, so a restarted application finds them.)
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "no checkpoint folder: start the session with spark.checkpoint.dir set to storage "
        "that all executors share"
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's outputs under the checkpoint folder."""
    return "/".join([checkpoint_root(spark), "stationcast", *parts])


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one run's output that no other run uses; names sort by time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return work_dir(spark, *parts, f"{stamp}-{uuid.uuid4().hex[:8]}")


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
"""CSV writing options: header, UTF-8, exact timestamps, white space kept
(Spark trims leading and trailing spaces when writing unless told not to)."""


def write_table(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a new ``folder`` as ``parquet``, ``csv`` (headed, timestamps with
    microseconds and UTC offset) or ``json``."""
    if fmt == "csv":
        df.write.options(**CSV_OPTIONS).csv(folder)
    elif fmt == "json":
        df.write.option("timestampFormat", CSV_TIMESTAMP_FORMAT).json(folder)
    elif fmt == "parquet":
        df.write.parquet(folder)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_table(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The table that :func:`write_table` wrote to ``folder``."""
    if fmt == "csv":
        return scan_csv(spark, folder, schema)
    if fmt == "json":
        return spark.read.schema(schema).option("timestampFormat", CSV_TIMESTAMP_FORMAT).json(folder)
    return spark.read.schema(schema).parquet(folder)


def _path(spark: SparkSession, path: str):
    """(file system, path) as Hadoop names them, for any storage that Spark can write to."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether the write to ``folder`` ran to its end."""
    system, mark = _path(spark, f"{folder}/_SUCCESS")
    return system.exists(mark)


def finished_write(spark: SparkSession, folder: str) -> str | None:
    """The finished write among those to ``folder`` (see :func:`stored`), if there is one."""
    for attempt in count():
        path = f"{folder}/{attempt}"
        if is_finished(spark, path):
            return path
        system, found = _path(spark, path)
        if not system.exists(found):
            return None


def stored(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Where the finished result of ``write`` lies; it is run only if there is none yet.

    ``folder`` has a subfolder per attempt, numbered from 0. An attempt that was stopped stays
    unfinished, and the next one begins in another subfolder.
    """
    done = finished_write(spark, folder)
    if done is not None:
        return done
    for attempt in count():
        path = f"{folder}/{attempt}"
        system, found = _path(spark, path)
        if not system.exists(found):
            write(path)
            system.createNewFile(_path(spark, f"{path}/_SUCCESS")[1])
            return path


def sink_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new ``folder`` as CSV with a header and return the rows read back."""
    write_table(df, folder, "csv")
    return read_table(df.sparkSession, folder, df.schema, "csv")


def stage_checkpoint(spark: SparkSession, folder: str, build: Callable[[], DataFrame], schema: T.StructType,
                     fmt: str = "parquet") -> DataFrame:
    """The table saved at ``folder``, computing and saving it with ``build()``
    only when no finished one exists.

    Later stages read the saved files, so their lineage starts at the
    checkpoint and a lost executor never forces the features to be rebuilt.
    """
    path = stored(spark, folder, lambda target: write_table(build(), target, fmt))
    return read_table(spark, path, schema, fmt)
