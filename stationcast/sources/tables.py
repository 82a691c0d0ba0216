"""Scans of the three inputs with declared schemas.

Parquet carries its own schema, which is checked against the declared one
before any data is read: a missing column or a column of another type fails
with an error that names it, and columns the job does not know are pruned.
CSV files are read with the declared schema and never inferred, so station
codes keep their leading zeros and keys stay strings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationcast import schemas


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise :class:`SchemaMismatchError` naming every declared column that is
    missing from ``stored`` or has a different type there."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"column '{field.name}' is missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column '{field.name}' is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{table}: " + "; ".join(problems))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """Read a Parquet table, validate it against ``schema`` and project the
    declared columns in declared order. Values are returned as stored."""
    stored = spark.read.parquet(path)
    check_schema(stored.schema, schema, table)
    return stored.select(*[field.name for field in schema.fields])


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
"""Timestamp text in CSV files: microseconds and an explicit UTC offset, so
that instants round-trip exactly whatever the session time zone."""


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read a headed UTF-8 CSV folder or file with an explicit schema.

    The header must name the declared columns in order; a field that does not
    parse as its declared type fails the read instead of turning into null.
    Empty fields read as null; white space and accents are kept as written.
    Large files are split among tasks; only with ``multi_line`` may fields hold
    line ends, and each file is then read by one task.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        encoding="UTF-8",
        timestampFormat=CSV_TIMESTAMP_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=multi_line,
    )


def scan_table(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read a table with its declared schema, from CSV if ``path`` ends in .csv, else from Parquet."""
    if path.rstrip("/").lower().endswith(".csv"):
        return scan_csv(spark, path, schema)
    return scan_parquet(spark, path, schema, table)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The daily observation fact table."""
    return scan_parquet(spark, path, schemas.OBSERVATIONS, "daily_weather")


@dataclass(frozen=True)
class Inputs:
    """The three input tables of a forecast run, and the files they come from."""

    observations: DataFrame
    stations: DataFrame
    countries: DataFrame
    paths: tuple[str, ...] = ()


def table_path(data_dir: str, table: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_files(spark: SparkSession, observations: str, stations: str, countries: str) -> Inputs:
    """Read the three input tables from their own paths; each may be Parquet or CSV."""
    return Inputs(
        observations=scan_table(spark, observations, schemas.OBSERVATIONS, "daily_weather"),
        stations=scan_table(spark, stations, schemas.STATIONS, "cities"),
        countries=scan_table(spark, countries, schemas.COUNTRIES, "countries"),
        paths=(observations, stations, countries),
    )


def read_inputs(spark: SparkSession, source: str | Inputs) -> Inputs:
    """The tables ``daily_weather``, ``cities`` and ``countries`` of a data folder. Tables that
    are read already are returned as they are, so jobs take either."""
    if isinstance(source, Inputs):
        return source
    return read_files(spark, *[table_path(source, t) for t in ("daily_weather", "cities", "countries")])


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A cheap fingerprint of the files under ``paths``: their number and an
    exact sum of a hash of each file's path, size and modification time.

    Only the file listing is read (the binary-file source with the content
    column pruned), so it costs one listing, not a scan; it changes whenever
    a file is added, removed or rewritten.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        .select("path", "modificationTime", "length")
    )
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}"


def inputs_signature(spark: SparkSession, source: str | Inputs) -> str:
    """The paths of the three input tables with their :func:`input_signature`."""
    paths = read_inputs(spark, source).paths
    return f"{'|'.join(paths)}|{input_signature(spark, list(paths))}"
