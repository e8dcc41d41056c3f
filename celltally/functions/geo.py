"""Geospatial expressions for tower coordinates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    call_function,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from celltally.functions.records import as_column

EARTH_RADIUS_KM = 6371.0

# At least one decimal place, with enough optional digits to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle (haversine) distance between two structs with latitude and longitude in degrees."""
    sin_half_dlat = sin(radians(destination["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = sin(radians(destination["longitude"] - origin["longitude"]) / 2)
    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def format_coordinate(degrees: Column | str) -> Column:
    """Format a coordinate as the shortest decimal string that round-trips, without scientific notation."""
    degrees = as_column(degrees)
    default_str = degrees.cast("string")
    decimal_str = call_function("format_number", degrees, lit(_PLAIN_DECIMAL_FORMAT))
    return when(default_str.contains("E"), decimal_str).otherwise(default_str)
