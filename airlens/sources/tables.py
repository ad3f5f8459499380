"""Access to the input tables of one archive folder.

The folder holds one Parquet dataset per table: the raw readings, the
station registry and its saved snapshot, the archive listing and the
listing of landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "aq_readings"
REGISTRY = "station_registry"
SNAPSHOT = "registry_snapshot"
ARCHIVE = "archive_objects"
LANDED = "landed_files"
INCOMING = "incoming_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, READINGS)


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REGISTRY)


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOT)


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARCHIVE)


def landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED)


def incoming(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INCOMING)


class RegistryHeaderError(ValueError):
    """A registry CSV file lacks one of the location_id, city and country columns."""


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """A station registry kept as a CSV file with a header line.

    Columns are taken by name, all as text; the file must have
    location_id, city and country columns (others are ignored).
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [c for c in ("location_id", "city", "country") if c not in df.columns]
    if missing:
        raise RegistryHeaderError(f"registry file {path} lacks columns {missing}")
    return df.select("location_id", "city", "country")
