"""Raw station-day CSV files (Bronze) and the listing of files on storage."""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.schemas import BRONZE_SCHEMA


def scan_bronze_csv(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """Read every '*.csv.gz' file below the given roots with the fixed nine-column schema.

    The schema applies by position and the header line is skipped; bad
    numbers and missing fields become null, extra fields are dropped, and
    'key=value' folders never turn into columns. Each row is tagged with
    the file it came from. Gzip files are not splittable, so each file is
    read by one task; many files spread across the cluster.
    """
    roots = [paths] if isinstance(paths, str) else list(paths)
    reader = (
        spark.read.schema(BRONZE_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("pathGlobFilter", "*.csv.gz")
    )
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.csv(roots).withColumn("source_file", F.col("_metadata.file_path"))


def read_archive_tree(spark: SparkSession, root: str) -> DataFrame:
    """All raw files below one root, `source_file` being the path relative to it, as in file listings."""
    return scan_bronze_csv(spark, root).withColumn("source_file", _relative("source_file", root))


def _relative(path: str, root: str) -> Column:
    """A file's path below the root, as archive keys are written."""
    return F.substring_index(F.col(path), _without_scheme(root.rstrip("/")) + "/", -1)


def _without_scheme(path: str) -> str:
    """A path with any 'scheme:' prefix and leading slashes removed."""
    tail = path.split(":", 1)[1] if ":" in path.split("/", 1)[0] else path
    return tail.lstrip("/")


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Files below a root with their size and modification time, without reading content.

    Returns key (path relative to the root), size_bytes and last_modified.
    Zero-byte files are not listed by the binary file source.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return listing.select(
        _relative("path", root).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )


def store_files(files: DataFrame, root: str) -> int:
    """Write texts (object_key, content) as files at their keys below `root` and return how many.

    Files ending '.gz' are compressed. Every task writes its own files, each under
    another name first, so that a reader never meets half a file and a repeated
    task replaces what it wrote. `root` is a URI of a file system that Arrow knows, or
    the path of a folder that all machines share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = root.removeprefix("file:")
        system, base = FileSystem.from_uri(root if "://" in local else Path(local).absolute().as_uri())
        for batch in batches:
            for key, content in zip(batch.column("object_key").to_pylist(), batch.column("content").to_pylist()):
                folder, name = f"{base}/{key}".rsplit("/", 1)
                system.create_dir(folder, recursive=True)
                data = (content or "").encode()
                with system.open_output_stream(f"{folder}/_{name}", compression=None) as out:
                    out.write(gzip.compress(data, mtime=0) if name.endswith(".gz") else data)
                system.move(f"{folder}/_{name}", f"{folder}/{name}")
            yield pa.record_batch({"written": pa.array([batch.num_rows], pa.int64())})

    written = files.select("object_key", "content").mapInArrow(write, "written long")
    return written.agg(F.coalesce(F.sum("written"), F.lit(0))).first()[0]
