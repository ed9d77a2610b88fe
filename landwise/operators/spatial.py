"""Great-circle distance and a space-time grid for proximity links."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0


def fine_cell_degrees(max_metres: float) -> float:
    """Side of a fine cell in degrees of latitude: its diagonal stays under
    ``max_metres`` (with 1% margin), so any two points in it are within it."""
    return max_metres / math.sqrt(2) / METRES_PER_DEGREE * 0.99


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _band_width(band: Column, cell_deg: float, margin_bands: int, poleward: bool) -> Column:
    """Longitude width (degrees) of the cells of a latitude band, so that a
    cell spans at least ``cell_deg`` worth of metres east-west (poleward
    edge, widened by ``margin_bands``) or at most that (equatorward edge)."""
    lo = band * cell_deg
    hi = (band + 1) * cell_deg
    if poleward:
        edge = F.least(F.greatest(F.abs(lo), F.abs(hi)) + margin_bands * cell_deg, F.lit(90.0))
    else:
        edge = F.when(lo * hi <= 0, F.lit(0.0)).otherwise(F.least(F.abs(lo), F.abs(hi)))
    return F.least(F.lit(cell_deg) / F.cos(F.radians(edge)), F.lit(360.0))


def proximity_pairs(points: DataFrame, key: str, group: str, t_us: str, lat: str, lon: str,
                    max_seconds: float, max_metres: float, t_last_us: str | None = None) -> DataFrame:
    """Pairs (a, b), a < b, of points in the same group whose times differ by
    at most ``max_seconds`` and whose great-circle distance is at most
    ``max_metres``, with the fine-cell id of each point.

    Each point probes the 27 neighbouring cells of a grid whose cells are at
    least the thresholds wide (one hour of time, a latitude band of
    ``max_metres`` plus margin, and a per-band longitude width covering the
    same distance at the band's poleward edge).  Points in the same fine
    cell (a cell small enough that any two of its points are linked) are not
    paired: ``fine_cell`` returns that cell so callers can link its points
    through one node.

    A point may stand for several records at one position and in one time
    bucket: ``t_us`` and ``t_last_us`` are then its first and last time, and
    two points are close in time when the gap between their intervals is at
    most ``max_seconds``.
    """
    bucket_us = int(max_seconds * 1_000_000)
    t_last = F.col(t_last_us) if t_last_us else F.col(t_us)
    coarse_deg = max_metres * 1.12 / METRES_PER_DEGREE
    fine_deg = fine_cell_degrees(max_metres)
    p = points.select(
        F.col(key).alias("k"), F.col(group).alias("g"), F.col(t_us).alias("t"), t_last.alias("t2"),
        F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    p = p.withColumn("tb", F.floor(F.col("t") / bucket_us)).withColumn(
        "band", F.floor(F.col("lat") / coarse_deg))
    p = p.withColumn("fine", fine_cell(F.col("g"), F.col("tb"), F.col("lat"), F.col("lon"), fine_deg))
    home = p.select("k", "g", "t", "t2", "lat", "lon", "fine", "tb", "band",
                    F.floor(F.col("lon") / _band_width(F.col("band"), coarse_deg, 1, True)).alias("cell"))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probe = (p.select("k", "g", "t", "t2", "lat", "lon", "fine", "tb", "band",
                      F.explode(offsets).alias("dt"))
             .select("*", F.explode(offsets).alias("db"))
             .withColumn("pband", F.col("band") + F.col("db"))
             .withColumn("width", _band_width(F.col("pband"), coarse_deg, 1, True))
             # Points near the 180th meridian also probe the cells on its other side.
             .withColumn("turn", F.explode(F.when(F.abs("lon") + 2 * F.col("width") > 180, F.array(
                 F.lit(0.0), -360 * F.signum("lon"))).otherwise(F.array(F.lit(0.0)))))
             .withColumn("pcell0", F.floor((F.col("lon") + F.col("turn")) / F.col("width")))
             .select("k", "g", "t", "t2", "lat", "lon", "fine", (F.col("tb") + F.col("dt")).alias("ptb"), "pband",
                     F.explode(F.array(F.col("pcell0") - 1, F.col("pcell0"), F.col("pcell0") + 1)).alias("pcell")))
    a = probe.alias("a")
    b = home.alias("b")
    joined = a.join(b, (F.col("a.g") == F.col("b.g")) & (F.col("a.ptb") == F.col("b.tb"))
                    & (F.col("a.pband") == F.col("b.band")) & (F.col("a.pcell") == F.col("b.cell"))
                    & (F.col("a.k") < F.col("b.k")) & (F.col("a.fine") != F.col("b.fine")))
    close = joined.where(
        (F.greatest(F.col("b.t") - F.col("a.t2"), F.col("a.t") - F.col("b.t2"), F.lit(0)) <= bucket_us)
        & (haversine_m(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")) <= max_metres))
    return close.select(F.col("a.k").alias("a"), F.col("b.k").alias("b")).distinct()


def fine_cell(g: Column, tb: Column, lat: Column, lon: Column, fine_deg: float) -> Column:
    """Cell id small enough that any two points in it are within the
    distance threshold (diagonal under it) and the time threshold (same
    time bucket)."""
    band = F.floor(lat / fine_deg)
    width = _band_width(band, fine_deg, 0, False)
    return F.concat_ws("|", g, tb.cast("string"), band.cast("string"), F.floor(lon / width).cast("string"))
