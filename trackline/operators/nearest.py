"""Nearest-neighbour search between two tables of positions on the globe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackline.functions.sphere import great_circle_km, unit_vector

# Each level cuts the cells of the one before into 8 along each axis; the cells of the last are about 400 m wide.
LEVELS = [3, 6, 9, 12, 15]
# Positions equally near to the millimetre tie, so cells are kept a little beyond the best bound.
SLACK = 1e-9


def nearest_site(points: DataFrame, sites: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Each point with the nearest site along the sphere, however far; see ``nearest_sites``."""
    return nearest_sites(points, sites, 1, within).drop("place")


def nearest_sites(points: DataFrame, sites: DataFrame, count: int, within: Sequence[str] = ()) -> DataFrame:
    """Each point with its ``count`` nearest sites along the sphere, however far, in ``place`` 1 and up.

    ``points`` has ``latitude``, ``longitude`` and any other columns, ``sites`` has ``latitude``
    and ``longitude``; all must be positions on the globe. Adds ``site_latitude``,
    ``site_longitude`` and ``distance_km``; distances equal to the millimetre go to the lowest latitude, then
    longitude. Without sites the result is empty. With columns ``within``, which both tables have, only sites
    that equal the point in them count.

    The positions are placed in a cube of nested cells, where neither the poles nor the 180th meridian
    are special. Level by level, each position keeps only the occupied cells that can still hold its nearest
    sites: those no farther away at their near side than enough others are at their far side. Every join is
    on a cell, and a position meets a few dozen cells a level, however many sites there are.
    """
    xyz = ["_x", "_y", "_z"]
    point = ["latitude", "longitude", *within]
    vector = [v.alias(c) for v, c in zip(unit_vector(F.col("latitude"), F.col("longitude")), xyz)]
    site = [F.col(c).alias(f"site_{c}") for c in ("latitude", "longitude")]
    placed = sites.select(*within, *site, *vector).distinct()
    search = points.select(*point).distinct().select("*", *vector, F.lit(0).cast("long").alias("_cell"))
    for level in LEVELS:
        cells = placed.select(*within, _cell(level).alias("_inner"), _cell(level - 3).alias("_cell"))
        cells = cells.groupBy(*cells.columns).agg(F.count(F.lit(1)).alias("_sites"))
        near, far = _reach(F.col("_inner"), level)
        met = search.join(cells, [*within, "_cell"])
        bounded = met.select(*point, *xyz, F.col("_inner").alias("_cell"), near.alias("_near"), far.alias("_far"), "_sites")
        if count > 1:
            bounded = bounded.withColumn("_sites", F.sum("_sites").over(Window.partitionBy(*point).orderBy("_far")))
        # With fewer sites than asked for, every cell is kept.
        best = F.coalesce(F.min(F.when(F.col("_sites") >= count, F.col("_far"))).over(Window.partitionBy(*point)), F.lit(float("inf")))
        kept = bounded.withColumn("_best", best).where(F.col("_near") <= F.col("_best") + SLACK)
        search = kept.drop("_near", "_far", "_best", "_sites")
    sites_by_cell = placed.select(*within, "site_latitude", "site_longitude", _cell(LEVELS[-1]).alias("_cell"))
    met = search.join(sites_by_cell, [*within, "_cell"])
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("site_latitude"), F.col("site_longitude"))
    rank = F.struct(F.round(distance, 6), "site_latitude", "site_longitude", distance.alias("distance_km"))
    if count == 1:
        nearest = met.groupBy(*point).agg(F.min(rank).alias("_site")).withColumn("place", F.lit(1))
    else:
        place = F.row_number().over(Window.partitionBy(*point).orderBy("_site"))
        nearest = met.select(*point, rank.alias("_site")).withColumn("place", place).where(F.col("place") <= count)
    return points.join(nearest, point).select(
        *points.columns, "_site.site_latitude", "_site.site_longitude", "_site.distance_km", "place"
    )


def _cell(level: int) -> Column:
    """The cell of a position in the cube cut into 2^level parts along each axis: 21 bits for each axis."""
    out = F.lit(0).cast("long")
    for axis in ("_x", "_y", "_z"):
        part = F.least(F.floor((F.col(axis) + 1) * 2.0 ** (level - 1)), F.lit((1 << level) - 1))
        out = F.shiftleft(out, 21) + part
    return out


def _reach(cell: Column, level: int) -> tuple[Column, Column]:
    """Straight distances from a position to the nearest and to the farthest point of a cell."""
    near, far = F.lit(0.0), F.lit(0.0)
    width = 2.0 ** (1 - level)
    for place, axis in enumerate(("_x", "_y", "_z")):
        low = F.shiftright(cell, 42 - 21 * place).bitwiseAND(F.lit((1 << 21) - 1)) * width - 1
        below, above = low - F.col(axis), F.col(axis) - (low + width)
        outside = F.greatest(below, above, F.lit(0.0))
        span = F.greatest(F.abs(below), F.abs(above))
        near, far = near + outside * outside, far + span * span
    return F.sqrt(near), F.sqrt(far)
