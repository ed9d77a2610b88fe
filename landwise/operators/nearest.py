"""The nearest of many places on the globe for each given place, however far it is.

Places are points on the unit sphere, inside a cube that is cut into ever smaller
cells.  A search goes from the largest cells to the smallest.  At each size it keeps
only the cells that can hold a place nearer than the nearest one it has seen, so it
meets few cells, also where very many places lie close together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landwise.operators.spatial import haversine_m
from landwise.session import new_run_dir

# Cells of size n have sides of 2 / 2**n; those of the last size are 6 m wide.
SIZES = range(1, 22, 2)
AXES = ("x", "y", "z")


def _on_sphere(places: DataFrame) -> DataFrame:
    lat, long = F.radians("lat"), F.radians("long")
    return places.withColumns({"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)})


def _index(axis: Column, size: int) -> Column:
    return F.least(F.floor((axis + 1) * 2 ** (size - 1)), F.lit(2 ** size - 1)).cast("bigint")


def _cell(size: int) -> Column:
    return reduce(lambda a, b: F.shiftleft(a, size) + b, [_index(F.col(a), size) for a in AXES])


def _squares(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [p * p for p in parts])


def _to_cell(size: int) -> Column:
    """Squared distance from x, y, z to the cell in which the place ``near`` lies."""
    def gap(a: str) -> Column:
        low = _index(F.col(f"near.{a}"), size) / 2 ** (size - 1) - 1
        return F.greatest(low - F.col(a), F.col(a) - low - 2 / 2 ** size, F.lit(0.0))
    return _squares([gap(a) for a in AXES])


def nearest_places(wanted: DataFrame, places: DataFrame) -> DataFrame:
    """For each row of ``wanted`` (lat and long), the nearest row of ``places``.

    Neither may repeat a place or hold nulls.  Returns lat and long of the wanted place,
    ``nearest`` (a struct of the columns of the nearest one) and ``distance_m``.  There
    are no rows if there are no places.
    """
    work = new_run_dir(places.sparkSession, "nearest-places")
    _on_sphere(places.withColumn("place", F.struct(*places.columns))).select("place", *AXES).write.parquet(f"{work}/places")
    places = places.sparkSession.read.parquet(f"{work}/places")
    # Every cell that isn't empty, with the larger one around it and one of its places.
    sizes = F.explode(F.array(*[
        F.struct(F.lit(n).alias("size"), _cell(n).alias("cell"), (_cell(n - 2) if n > 1 else F.lit(0)).cast("bigint").alias("around"))
        for n in SIZES]))
    (places.select(F.struct(*AXES).alias("near"), sizes.alias("c")).groupBy("c.size", "c.cell", "c.around")
     .agg(F.min("near").alias("near")).write.partitionBy("size").parquet(f"{work}/cells"))
    cells = places.sparkSession.read.schema("cell bigint, around bigint, near struct<x:double,y:double,z:double>, size int").parquet(f"{work}/cells")

    search = _on_sphere(wanted.select("lat", "long")).withColumn("best", F.lit(float("inf")))
    one = Window.partitionBy("lat", "long")
    for n in SIZES:
        of_size = cells.where(F.col("size") == n).drop("size")
        if n == SIZES[0]:
            # At most eight cells.
            search = search.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(7)).cast("array<bigint>")))
            met = search.join(F.broadcast(of_size.drop("around")), "cell")
        else:
            met = search.withColumnRenamed("cell", "around").join(of_size, "around")
        seen = _squares([F.col(a) - F.col(f"near.{a}") for a in AXES])
        # The margin is far above rounding errors and far below a millimetre.
        search = (met.withColumn("best", F.least("best", F.min(seen).over(one)))
                  .where(_to_cell(n) <= F.col("best") * (1 + 1e-9) + 1e-24).select("lat", "long", *AXES, "best", "cell"))
    distance = haversine_m(F.col("lat"), F.col("long"), F.col("place.lat"), F.col("place.long"))
    return (search.join(places.select("place", _cell(SIZES[-1]).alias("cell")), "cell")
            .select("lat", "long", "place", distance.alias("distance_m"))
            .groupBy("lat", "long").agg(F.min_by("place", F.struct("distance_m", "place")).alias("nearest"),
                                        F.min("distance_m").alias("distance_m")))
