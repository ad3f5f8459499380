"""Writers and readers for Silver, the fact table, marts, snapshots and reports.

Every writer goes through Spark's file commit protocol: a job's files
appear only when the job commits, so a lost executor or a failed attempt
never leaves half a table behind, and a rerun replaces what it wrote.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from airlens.config import session_settings
from airlens.operators.warehouse import fact_layout

# Partition values that a task writes side by side; only rows of further values are sorted first.
OPEN_PARTITIONS = 50


class MissingSilverError(FileNotFoundError):
    """No Parquet file exists below the Silver folder."""


def partitions_side_by_side(spark: SparkSession) -> AbstractContextManager[None]:
    """Write partitioned tables without sorting the rows of each task by partition value first.

    That sort keeps all rows of a task in memory, while open files keep encoded
    columns only. It is meant for rows in no order that have few partition values.
    """
    return session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_PARTITIONS)})


def write_silver(silver: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store Silver partitioned by batch_date.

    'overwrite' replaces the whole dataset, earlier batch dates included;
    'append' adds partitions and leaves the stored ones alone; 'dynamic'
    replaces only the batch dates present in `silver`.
    """
    writer = silver.write.partitionBy("batch_date")
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    elif mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown Silver write mode {mode!r}")
    writer.parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """All Silver partitions, with batch_date recovered from the folder names.

    The stored schema is used as found, so checks can see what is really
    there. Raises MissingSilverError when the folder holds no Parquet file.
    """
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as err:
        raise MissingSilverError(f"no Silver Parquet files below {path}") from err


def write_fact(fact: DataFrame, path: str) -> None:
    """Replace the fact table: partitioned by day, sorted by city and pollutant in each file."""
    (
        fact_layout(fact)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("measurement_date")
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Fully replace a dimension or mart table stored as Parquet."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace a table's files and expose it to SQL under `name` as a view over them."""
    write_table(df, path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazy DataFrame to SQL under `name`."""
    df.createOrReplaceTempView(name)
    return df


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored Parquet table, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_json_document(df: DataFrame, path: str) -> None:
    """Store a one-row report as one JSON document, null fields kept."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Replace a CSV table (the registry snapshot): a folder of files, each with a header line.

    Leading and trailing spaces are written as they are.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
