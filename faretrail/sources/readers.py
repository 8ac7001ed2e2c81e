"""Readers for the trip log, the cell lookup and the forget list.

The trip log is columnar (Parquet) and is read with its declared 22-column schema, so
a missing or mistyped column fails fast and Spark reads only the columns a query uses.
The lookup and the forget list are delivered as CSV text with a header; every column
is read as a string and matched by name. Parquet copies of them are accepted too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.schemas import FORGET_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA


def _format_of(path: str, fmt: str | None, default: str) -> str:
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    for suffix in ("parquet", "csv", "json", "orc"):
        if lowered.endswith("." + suffix):
            return suffix
    return default


def conform_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 22 trip columns, by name, in declared order and types, and the columns ``keep``.

    A missing column fails at once. Time columns keep their stored flavour: files
    written with local-time (``timestamp_ntz``) or instant (``timestamp``) semantics are
    both accepted unchanged, so period filters compare against a literal of the
    column's own type and still reach the Parquet scan. Other columns are cast to
    their declared type when the files store them differently.
    """
    stored = {f.name: f.dataType for f in raw.schema.fields}
    columns = []
    for field in TRIP_SCHEMA.fields:
        if field.name not in stored:
            raise ValueError(f"trip data lacks column {field.name!r}")
        actual = stored[field.name]
        same = actual == field.dataType or (
            isinstance(field.dataType, T.TimestampNTZType)
            and isinstance(actual, (T.TimestampType, T.TimestampNTZType))
        )
        columns.append(F.col(field.name) if same else F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*columns, *keep)


def read_trips(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a trip file or folder and conform it to the 22-column trip schema.

    Parquet and ORC carry their own schema, which is read from the files and then
    conformed (see :func:`conform_trips`); text formats are read with the declared
    schema.
    """
    fmt = _format_of(path, fmt, "parquet")
    if fmt in ("parquet", "orc"):
        return conform_trips(spark.read.format(fmt).load(path))
    if fmt == "csv":
        return spark.read.option("header", True).schema(TRIP_SCHEMA).csv(path)
    return spark.read.format(fmt).schema(TRIP_SCHEMA).load(path)


def _read_text_table(spark: SparkSession, path: str, fmt: str | None, schema) -> DataFrame:
    fmt = _format_of(path, fmt, "csv")
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return raw.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])


def read_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the cell-to-zone lookup: h3_index, zone, borough, location_id as text."""
    return _read_text_table(spark, path, fmt, ZONE_SCHEMA)


def read_forget_list(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the forget list: one taxi_id per line, as text."""
    return _read_text_table(spark, path, fmt, FORGET_SCHEMA)


@dataclass(frozen=True)
class InputPaths:
    """Where the three inputs of a run live."""

    trips: str
    zones: str
    forget: str

    @classmethod
    def in_folder(cls, folder: str) -> "InputPaths":
        """The layout of an exported data folder: one Parquet file per table."""
        folder = folder.rstrip("/")
        return cls(
            trips=f"{folder}/taxi_trips.parquet",
            zones=f"{folder}/taxi_zones.parquet",
            forget=f"{folder}/forget_requests.parquet",
        )


@dataclass(frozen=True)
class Inputs:
    """The three input tables of a run."""

    trips: DataFrame
    zones: DataFrame
    forget: DataFrame


def load_inputs(spark: SparkSession, paths: InputPaths) -> Inputs:
    return Inputs(
        trips=read_trips(spark, paths.trips),
        zones=read_zones(spark, paths.zones),
        forget=read_forget_list(spark, paths.forget),
    )


def load_folder(spark: SparkSession, folder: str) -> Inputs:
    return load_inputs(spark, InputPaths.in_folder(folder))
