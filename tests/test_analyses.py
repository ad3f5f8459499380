"""Iterative, approximate and learned analyses checked against brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from airlens.operators import analytics, iterative, models
from airlens.plans import analysis, reporting, transform


def test_sigma_clipping_matches_a_plain_loop(spark, sf0001):
    stg = reporting.staging(spark, sf0001)
    got = {(r["location_id"], r["pollutant"]): r for r in iterative.sigma_clipped_baseline(stg).collect()}
    groups: dict = {}
    for r in stg.select("location_id", "pollutant", "measurement_value").collect():
        v = r[2]
        if v is not None and math.isfinite(v):
            groups.setdefault((r[0], r[1]), []).append(v)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        kept = np.array(vals)
        passes = 0
        while True:
            passes += 1
            m, s = kept.mean(), kept.std()
            keep = np.abs(kept - m) <= 3 * s
            if keep.all():
                break
            kept = kept[keep]
        row = got[key]
        assert row["kept"] == len(kept) and row["removed"] == len(vals) - len(kept) and row["passes"] == passes
        assert math.isclose(row["baseline_mean"], m, rel_tol=1e-9, abs_tol=1e-9)


def test_sigma_clipping_removes_a_planted_outlier(spark):
    values = [10.0 + (i % 5) * 0.1 for i in range(50)] + [1000.0]
    df = spark.createDataFrame([(1, "pm25", v) for v in values], "location_id long, pollutant string, measurement_value double")
    row = iterative.sigma_clipped_baseline(df).first()
    assert row["removed"] == 1 and row["kept"] == 50 and row["passes"] == 2


def test_sigma_clipping_stores_the_readings_once(spark, monkeypatch):
    stored, store = [], iterative.materialize
    monkeypatch.setattr(iterative, "materialize", lambda df, label: stored.append(store(df, label)) or stored[-1])
    values = [10.0 + (i % 5) * 0.1 for i in range(200)] + [20.0, 1000.0, 100_000.0]
    df = spark.createDataFrame([(1, "pm25", v) for v in values], "location_id long, pollutant string, measurement_value double")
    row = iterative.sigma_clipped_baseline(df).first()
    assert (row["removed"], row["kept"], row["passes"]) == (3, 200, 4)
    assert [t.count() for t in stored].count(1) == len(stored) - 1


def _haversine(a, b, r=6371.0088):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def _brute_groups(points, radius):
    ids = sorted(points)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if points[a] and points[b] and _haversine(points[a], points[b]) <= radius:
                parent[find(a)] = find(b)
    comps: dict = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    return {i: (min(c), len(c)) for c in comps.values() for i in c}


def test_colocated_groups_match_pairwise_check(spark):
    # Made-up stations: a chain of three 0.8 km apart, a pair 1.2 km apart, one without position.
    base = (48.0, 11.0)
    step = 0.8 / 111.195
    pts = {1: base, 2: (base[0] + step, base[1]), 3: (base[0] + 2 * step, base[1]),
           4: (10.0, 10.0), 5: (10.0 + 1.2 / 111.195, 10.0), 6: None, 7: (10.0, 10.0)}
    nowhere = [(k, "pm25", 1.0, float("nan"), 10.0) for k in (8, 9)]
    rows = [(k, "pm25", 1.0, v[0] if v else None, v[1] if v else None) for k, v in pts.items()]
    df = spark.createDataFrame(rows, "location_id long, pollutant string, measurement_value double, latitude double, longitude double")
    df = df.unionByName(spark.createDataFrame(nowhere, df.schema))
    got = {r["location_id"]: (r["group_id"], r["group_size"]) for r in iterative.colocated_station_groups(df).collect()}
    assert got == _brute_groups(pts, 1.0) | {8: (8, 1), 9: (9, 1)}
    assert got[3] == (1, 3) and got[5] == (5, 1) and got[7] == (4, 2) and got[6] == (6, 1)


def test_colocated_groups_on_the_tables(spark, sf001):
    stg = reporting.staging(spark, sf001)
    got = {r["location_id"]: (r["group_id"], r["group_size"]) for r in analysis.colocated_station_groups(spark, sf001).collect()}
    pos = stg.groupBy("location_id").agg(F.avg("latitude").alias("a"), F.avg("longitude").alias("o")).collect()
    pts = {r[0]: ((r[1], r[2]) if r[1] is not None and r[2] is not None else None) for r in pos}
    assert got == _brute_groups(pts, 1.0)


def test_distinct_sensor_estimates_are_close(spark, sf001):
    stg = reporting.staging(spark, sf001)
    est = analytics.approx_distinct_sensors(stg)
    exact = stg.groupBy("city", "country", "measurement_date").agg(F.count_distinct("sensor_id").alias("exact"))
    rows = est.join(exact, ["city", "country", "measurement_date"]).collect()
    within5 = 0
    for r in rows:
        if r["exact"] < 100:
            assert r["sensors_estimate"] == r["exact"]
        assert abs(r["sensors_estimate"] - r["exact"]) <= 0.15 * r["exact"]
        within5 += abs(r["sensors_estimate"] - r["exact"]) <= 0.05 * r["exact"]
    assert within5 >= 0.95 * len(rows)


def test_station_percentiles_within_rank_tolerance(spark, sf001):
    stg = reporting.staging(spark, sf001).where(~F.isnan("measurement_value"))
    got = {(r[0], r[1], r[2]): r for r in analytics.approx_station_percentiles(stg).collect()}
    values: dict = {}
    for r in stg.select("location_id", "pollutant", F.trunc("measurement_date", "month"), "measurement_value").collect():
        values.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["readings"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            v = got[key][col]
            lo, hi = sum(x < v for x in vals) + 1, sum(x <= v for x in vals)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_repeatable_and_balanced(spark, sf001):
    silver = transform.silver(spark, sf001, batch_date="2024-02-01")
    a = analytics.sample_readings(silver, 0.01, 7)
    b = analytics.sample_readings(silver.repartition(5), 0.01, 7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    n = dict(silver.groupBy("city").count().collect())
    k = dict(a.groupBy("city").count().collect())
    for city, total in n.items():
        bound = 4 * math.sqrt(total * 0.01 * 0.99) + 1
        assert abs(k.get(city, 0) - 0.01 * total) <= bound


def test_forecast_beats_persistence(spark, sf001):
    out = analysis.pm25_next_day_forecast(spark, sf001).collect()
    assert out
    daily = {(r["city"], r["measurement_date"]): r["y"] for r in
             models.daily_city_pm25(reporting.staging(spark, sf001)).collect()}
    import datetime as dt

    model_err = persist_err = 0.0
    for r in out:
        prev = daily[(r["city"], r["measurement_date"] - dt.timedelta(days=1))]
        model_err += abs(r["predicted_pm25"] - r["actual_pm25"])
        persist_err += abs(prev - r["actual_pm25"])
    assert model_err <= persist_err


def test_correlation_matches_numpy(spark, sf0001):
    stg = reporting.staging(spark, sf0001)
    got = {r["city"]: r for r in analytics.city_pollutant_correlation(stg).collect()}
    rows = stg.where(F.col("pollutant").isin("pm25", "pm10")).collect()
    hourly: dict = {}
    for r in rows:
        v = r["measurement_value"]
        if v is None or not math.isfinite(v):
            continue
        h = r["measurement_datetime"].replace(minute=0, second=0, microsecond=0)
        hourly.setdefault((r["city"], h), {}).setdefault(r["pollutant"], []).append(v)
    for city, row in got.items():
        pairs = [(np.mean(d["pm25"]), np.mean(d["pm10"])) for (c, _), d in hourly.items()
                 if c == city and "pm25" in d and "pm10" in d]
        assert row["paired_hours"] == len(pairs)
        if len(pairs) >= 3 and np.std([p[0] for p in pairs]) > 0 and np.std([p[1] for p in pairs]) > 0:
            assert math.isclose(row["correlation"], np.corrcoef(np.array(pairs).T)[0, 1], rel_tol=1e-6, abs_tol=1e-9)


def test_anomaly_scores_cover_every_reading(spark, sf0001):
    silver = transform.silver(spark, sf0001)
    scored = models.reading_anomaly_scores(silver)
    assert scored.count() == silver.count()
    assert scored.where(F.col("anomaly_score") < 0).count() == 0


def test_station_clusters_assign_each_profiled_station(spark, sf001):
    out = analysis.station_profile_clusters(spark, sf001, k=3).collect()
    assert out and all(0 <= r["cluster"] < 3 for r in out)
    assert len({r["location_id"] for r in out}) == len(out)


def test_correlation_of_a_constant_is_null(spark):
    rows = [("A", "X", p, v, dt.datetime(2024, 1, 1, h, m)) for h in range(5) for m in range(h + 1) for p, v in (("pm25", 0.1), ("pm10", h + 0.3))]
    df = spark.createDataFrame(rows, "city string, country string, pollutant string, measurement_value double, measurement_datetime timestamp")
    assert [tuple(r) for r in analytics.city_pollutant_correlation(df).collect()] == [("A", "X", 5, None)]
