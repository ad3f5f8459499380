"""Stored tables that are kept up to date equal tables built anew."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from airlens.config import READING_KEY, materialize
from airlens.operators.scope import load_scope
from airlens.plans import transform
from airlens.sources import tables
from samples import file_key, registry_frame

NAN = float("nan")


def reading(station, day, hour, value, **more):
    """A made-up reading of a station at an hour of a January day, from the file of that day."""
    file = more.pop("file", file_key(station, f"202401{day:02}"))
    return {"location_id": str(station), "datetime": f"2024-01-{day:02}T{hour:02}:00:00Z", "value": value, "source_file": file, **more}


BATCHES = [
    [reading(12, d, h, v, parameter=p, lat=41.0 + h) for d in (1, 2) for h, v in enumerate((3.25, 9.0, 4.5)) for p in ("pm25", "no2")]
    + [reading(640, 1, 5, NAN, parameter="pm10"), reading(77, 2, 6, 1e21, parameter="pm10")],
    [reading(12, 2, 7, 50.5), reading(12, 2, 0, 3.25, sensors_id="9"), reading(640, 3, 1, -2.0, parameter="PM10", units="ppm")],
    [reading(12, 2, 8, float("inf"), parameter="o3", file=file_key(12, "20240109")), reading(640, 1, 5, NAN, parameter="pm10")],
]


def tables_of(spark, root, **frames):
    for name, frame in frames.items():
        frame.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)


def keys(silver):
    return [tuple(r) for r in silver.select(*READING_KEY).collect()]


def test_silver_from_files_as_they_come(spark, tmp_path):
    head = "Station,anything\r\n"
    line = '12,4,"Rua, Nova",2024-01-01T0{}:00:00Z,{},-8.5,pm25,µg/m³,{}'
    first = head + "\r\n".join([line.format(1, "", 1.5), line.format(2, "north", "2.5,extra"), line.format(3, 41, "high"), "12,4,short"])
    files = [
        (file_key(12, "20240101"), first), (file_key(12, "20240102"), head.strip()), (file_key(12, "20240103"), None),
        (file_key(12, "20240104", ".csv"), head + line.format(4, 1, 9)), (file_key(12, "20240105", ".CSV.GZ"), head + line.format(5, 1, 9)),
        ("records/csv.gz/extra/deep/er/a.csv.gz", line.format(6, 1, 9) + "\n" + line.format(7, 1, -999) + "\n"),
    ]
    root = tables_of(spark, tmp_path, incoming_files=spark.createDataFrame(files, "object_key string, content string"), station_registry=registry_frame(spark))
    rows = transform.csv_archive_to_silver(spark, root, "2024-02-01", f"{root}/out").orderBy("measurement_datetime").collect()
    assert [(r.measurement_value, r.location_name, r.latitude, r.source_file, str(r.batch_date)) for r in rows] == [
        (1.5, "Rua, Nova", None, files[0][0], "2024-02-01"), (2.5, "Rua, Nova", None, files[0][0], "2024-02-01"),
        (-999.0, "Rua, Nova", 1.0, files[-1][0], "2024-02-01"),
    ]
    assert list(Path(f"{root}/out/silver_summary").glob("*.json"))
    tables_of(spark, tmp_path, incoming_files=spark.createDataFrame(files[1:3], "object_key string, content string"))
    with pytest.raises(transform.NoSilverRowsError):
        transform.csv_archive_to_silver(spark, root, "2024-02-01", f"{root}/none")
