"""Defaults shared by every job, and the helpers that prepare a session.

The defaults are parameters, never hidden constants: every operator that
uses one takes it as an argument with this value as its default.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

# The five pollutants the transform keeps, in the order reports list them.
ALLOWED_POLLUTANTS: tuple[str, ...] = ("pm25", "pm10", "no2", "co", "o3")

# Whole-value renames applied after trimming and lower-casing a parameter.
POLLUTANT_ALIASES: dict[str, str] = {"pm2.5": "pm25"}

# Columns that identify one reading. The value is part of the key, so two
# different values at one instant both survive, while two sensors reporting
# the same value collapse into one row. Sensor and unit are not part of it.
READING_KEY: tuple[str, ...] = (
    "city",
    "location_id",
    "measurement_datetime",
    "pollutant",
    "measurement_value",
)

# Column order of Silver and of the fact table.
SILVER_COLUMNS: tuple[str, ...] = (
    "city",
    "country",
    "location_id",
    "location_name",
    "sensor_id",
    "pollutant",
    "measurement_value",
    "measurement_unit",
    "measurement_datetime",
    "measurement_date",
    "latitude",
    "longitude",
    "batch_date",
    "source_file",
)

# Clock used by ingest selection when the caller gives none.
DEFAULT_AS_OF = dt.date(2026, 3, 10)

# Years of history a backfill reaches back to (January of as_of's year minus this).
BACKFILL_YEARS = 2

# Archive layout: station-day files live under this prefix.
RECORDS_PREFIX = "records/csv.gz/"
RECORDS_SUFFIX = ".csv.gz"

# Expected registry size for the scope validation (one station per city, five cities).
DEFAULT_EXPECTED_SCOPE_ROWS = 5

# Top-k of the extreme-events mart and the percentiles of the distribution mart.
EXTREME_EVENTS_K = 10
DISTRIBUTION_PERCENTILES = (0.5, 0.95)

# Bytes of rows that a Python task receives at once.
BATCH_BYTES = 4_000_000

# Readings that a task sorts or joins at a time where a job shuffles whole tables, and about their size when shuffled.
PART_ROWS = 500_000
PART_SIZE = "16m"


def build_session(app_name: str = "airlens", master: str | None = None) -> SparkSession:
    """Create or reuse a session configured for the jobs: UTC clock, AQE on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC: reading days are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def bound_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Let this session hand rows to Python tasks in batches of about `size` bytes.

    Spark's own bound is 64 MB, which the JVM and the Python worker of each task hold at the same time.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for the jobs that run within the `with` block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_parts(spark: SparkSession, rows: int, part_rows: int = PART_ROWS) -> AbstractContextManager[None]:
    """Shuffle a table of `rows` in parts of about `part_rows`, for the jobs that run within the `with` block.

    With a fixed number of parts, the memory of a task would grow with the table.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // part_rows + 1)
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.advisoryPartitionSizeInBytes": PART_SIZE}
    )


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the Spark context holds, if the session exposes a context."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except (AttributeError, PySparkNotImplementedError):
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from the session. When nothing is configured, a relative path is
    returned, which Hadoop resolves on the cluster's default file system.
    """
    root = _context_checkpoint_dir(spark) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = "airlens-checkpoints"
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared root for one run's output."""
    return f"{shared_root(spark)}/airlens/{label}-{uuid.uuid4().hex[:12]}"



def materialize(df: DataFrame, label: str = "stage", codec: str | None = None) -> DataFrame:
    """Write rows once to a fresh folder below the shared root and read them back.

    Cuts the lineage like a reliable checkpoint, in a single pass over the
    input (a checkpoint of an unpersisted DataFrame computes it twice), and
    the stored files outlive any executor. The folder belongs to this run.
    `codec` is the session's unless given; "zstd" takes less room and somewhat more time.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, label)
    df.write.mode("errorifexists").parquet(path, compression=codec)
    return spark.read.parquet(path)
