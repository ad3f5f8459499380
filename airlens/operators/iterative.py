"""Iterative analyses: sigma-clipped baselines and co-located station groups.

Both loop on the driver over distributed passes. Each pass is an
aggregation with map-side combine, and each pass's output is checkpointed
to the shared checkpoint folder, so the plan never grows with the number
of passes and a lost executor recomputes one pass, not the whole history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.config import materialize
from airlens.functions.columns import is_finite
from airlens.operators.components import connected_components

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def _reliable(df: DataFrame) -> DataFrame:
    """Cut lineage by writing the rows once to the session's shared folder."""
    return materialize(df, "pass")


def sigma_clipped_baseline(
    staging: DataFrame,
    group: tuple[str, ...] = ("location_id", "pollutant"),
    sigmas: float = 3.0,
) -> DataFrame:
    """Robust level per group by repeated clipping of values beyond `sigmas` deviations.

    Each pass computes the mean and population standard deviation of the
    values still kept and removes those farther than `sigmas` deviations;
    a group stops when a pass removes nothing. The result has the last mean
    and deviation, kept and removed counts and passes.

    Values are stored once. A group carries the limits of all its passes, and
    a pass is one aggregation over the values within them: the count it finds
    also tells whether the pass before removed anything. Converged groups
    leave the loop.
    """
    g = list(group)
    values = _reliable(staging.where(is_finite("measurement_value")).select(*g, F.col("measurement_value").alias("v")))

    def levels(kept: DataFrame) -> DataFrame:
        return kept.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), F.avg("v").alias("_m"), F.stddev_pop("v").alias("_s"))

    # A rounded mean can stand just off equal values: allow for that much.
    allowed = F.greatest(F.lit(sigmas) * F.col("_s"), F.abs("_m") * 1e-12)
    limit = F.array(F.struct(F.col("_m").alias("mean"), allowed.alias("allowed")))
    active = _reliable(levels(values).withColumn("_total", F.col("_n")).withColumn("_limits", limit))
    finished: list[DataFrame] = []
    passes = 0
    while True:
        passes += 1
        within = F.forall("_limits", lambda x: F.abs(F.col("v") - x["mean"]) <= x["allowed"])
        after = levels(values.join(active.select(*g, "_limits"), g).where(within))
        after = after.select(*g, *(F.col(c).alias(f"_next{c}") for c in ("_n", "_m", "_s")))
        step = _reliable(active.join(after, g))
        finished.append(step.where("_next_n = _n").select(*g, "_m", "_s", "_n", "_total", F.lit(passes).alias("passes")))
        changed = step.where("_next_n < _n").select(
            *g, "_total", "_limits", *(F.col(f"_next{c}").alias(c) for c in ("_n", "_m", "_s"))
        )
        if changed.isEmpty():
            break
        active = changed.withColumn("_limits", F.concat("_limits", limit))
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select(
        *g,
        F.col("_m").alias("baseline_mean"),
        F.col("_s").alias("baseline_sd"),
        F.col("_n").cast("bigint").alias("kept"),
        (F.col("_total") - F.col("_n")).cast("bigint").alias("removed"),
        F.col("passes").cast("int"),
    )


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM):
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def colocated_station_groups(staging: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Group stations within `radius_km` of each other, directly or through a chain.

    Positions go onto a 3-D grid of the unit sphere whose cells are small
    enough that any two stations in one cell are within the radius: those
    are linked to their cell's first station without forming pairs. Only
    stations in nearby cells are compared pairwise, and only across cells.
    A group is a connected component of these links.
    """
    stations = staging.groupBy("location_id").agg(
        F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")
    )
    positioned = stations.where(is_finite("lat") & is_finite("lon"))
    # Chord length matching the radius; cells of side chord/sqrt(3) have that diagonal.
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    side = chord / math.sqrt(3) * (1 - 1e-9)
    phi, lmb = F.radians("lat"), F.radians("lon")
    x = F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.cos(lmb)
    y = F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.sin(lmb)
    z = F.lit(EARTH_RADIUS_KM) * F.sin(phi)
    cells = _reliable(
        positioned.select(
            F.col("location_id").alias("id"), "lat", "lon",
            F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz"),
        )
    )
    # Links inside a cell: every station to the cell's smallest id.
    heads = cells.groupBy("cx", "cy", "cz").agg(F.min("id").alias("head"))
    in_cell = cells.join(heads, ["cx", "cy", "cz"]).where(F.col("id") != F.col("head")).select(
        F.col("id").alias("src"), F.col("head").alias("dst")
    )
    # Links across cells: pairs within reach (two cells per axis) that are close enough.
    reach = 2
    offsets = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1) for dz in range(-reach, reach + 1)
        if (dx, dy, dz) > (0, 0, 0)
    ])
    probes = cells.select(
        F.col("id").alias("a"), F.col("lat").alias("alat"), F.col("lon").alias("alon"),
        F.explode(offsets).alias("o"), "cx", "cy", "cz",
    ).select(
        "a", "alat", "alon",
        (F.col("cx") + F.col("o.dx")).alias("cx"),
        (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"),
    )
    across = (
        probes.join(cells, ["cx", "cy", "cz"])
        .where(haversine_km(F.col("alat"), F.col("alon"), F.col("lat"), F.col("lon")) <= F.lit(radius_km))
        .select(F.col("a").alias("src"), F.col("id").alias("dst"))
    )
    links = in_cell.unionByName(across).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    labels = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("label"))
    everyone = stations.select(F.col("location_id").alias("id")).join(labels, "id", "left").select(
        F.col("id").alias("location_id"), F.coalesce("label", "id").alias("group_id")
    )
    sizes = everyone.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return everyone.join(sizes, "group_id").select(
        "location_id", F.col("group_id").cast("bigint"), F.col("group_size").cast("bigint")
    )
