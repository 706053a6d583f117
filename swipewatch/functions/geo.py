"""Distances and speeds on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.numbers import ratio_or_zero

EARTH_RADIUS_KM = 6371.0


def point(lat: Column, lon: Column) -> Column:
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def distance_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two ``lat``/``lon`` structs in degrees; null if any coordinate is null."""
    start_lat = F.radians(start["lat"])
    end_lat = F.radians(end["lat"])
    sin_half_dlat = F.sin((end_lat - start_lat) / 2)
    sin_half_dlon = F.sin((F.radians(end["lon"]) - F.radians(start["lon"])) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(start_lat) * F.cos(end_lat) * F.pow(
        sin_half_dlon, 2
    )
    # Floating-point error can push the term just outside [0, 1] at antipodes and beyond the poles.
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    has_coordinates = (
        start["lat"] + start["lon"] + end["lat"] + end["lon"]
    ).isNotNull()
    return F.when(has_coordinates, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))


def speed_kmh(km: Column, seconds: Column) -> Column:
    """Return the speed in km/h, or 0 if no time has elapsed, regardless of distance."""
    return ratio_or_zero(km, seconds / 3600)


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` coordinates in km."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }
