"""Positions on the globe: validity and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def on_globe(latitude: Column, longitude: Column) -> Column:
    """True for a latitude from -90 to 90 with a longitude from -180 to 180; null and NaN give false."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def great_circle_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Distance along a sphere of radius 6371 km, in the form that stays exact for near and for opposite points."""
    a, b = F.radians(latitude_a), F.radians(latitude_b)
    turn = F.radians(longitude_b) - F.radians(longitude_a)
    across = F.cos(b) * F.sin(turn)
    along = F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn)
    inward = F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(turn)
    return EARTH_RADIUS_KM * F.atan2(F.sqrt(across * across + along * along), inward)


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """The position as x, y and z on a sphere of radius 1; straight distances there rank as those along it."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
