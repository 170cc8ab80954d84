"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees.

    The result is exactly 0 for identical points and null if any coordinate is null.
    """
    lat_term, lon_term = (
        F.pow(sin(radians(delta) / 2), 2) for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    # Clamp to [0, 1]: floating-point error could otherwise yield NaN, which Spark orders above every threshold.
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(
        (lat_a + lon_a + lat_b + lon_b).isNotNull(),
        2 * EARTH_RADIUS_KM * asin(sqrt(clamped)),
    )
