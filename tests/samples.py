"""Small invented tables for the tests, and comparison of Spark rows with DuckDB SQL."""

from __future__ import annotations

import math

import duckdb

from airlens.schemas import BRONZE_WITH_SOURCE_SCHEMA
from airlens.sources import tables

INPUT_TABLES = (tables.READINGS, tables.REGISTRY, tables.SNAPSHOT, tables.ARCHIVE, tables.LANDED)

# Invented stations, one in each of five towns.
STATIONS = [
    ("12", "Porto", "PT"),
    ("640", "Osaka", "JP"),
    ("77", "Lyon", "FR"),
    ("5008", "Quito", "EC"),
    ("31", "Tromsø", "NO"),
]


def file_key(station, day: str, ending: str = ".csv.gz") -> str:
    """Archive key of a station's file of a day written yyyymmdd."""
    return f"records/csv.gz/locationid={station}/year={day[:4]}/month={day[4:6]}/location-{station}-{day}{ending}"


def raw_frame(spark, rows):
    """Raw readings from dicts that override a PM2.5 reading of the first station at the start of 2024."""
    usual = {
        "location_id": "12", "sensors_id": "4", "location": " Rua Nova  ", "datetime": "2024-01-01T00:00:00Z", "lat": 41.25,
        "lon": -8.5, "parameter": "pm25", "units": " ug/m3 ", "value": 7.5, "source_file": file_key(12, "20240101"),
    }
    full = [tuple({**usual, **r}[f.name] for f in BRONZE_WITH_SOURCE_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, BRONZE_WITH_SOURCE_SCHEMA)


def registry_frame(spark, rows=STATIONS):
    return spark.createDataFrame(rows, "location_id string, city string, country string")


def run_duckdb(sql: str, root: str):
    """Run equivalent SQL over the input tables registered as views; return rows as tuples."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables.table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):+.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, sql_rows, columns=None):
    """Compare two row sets as multisets, floats within a tight tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} column {columns[j] if columns else j}: spark {a} vs sql {b}"
