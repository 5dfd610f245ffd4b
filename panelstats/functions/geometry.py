"""Measures of GeoJSON geometries, in native expressions.

Coordinates are [longitude, latitude] in degrees, on a sphere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088

RING = "array<array<double>>"
POLYGON = f"array<{RING}>"


def polygons(geometry: Column) -> Column:
    """The polygons of a Polygon or MultiPolygon text, each an array of rings;
    null for other geometries."""
    kind = F.get_json_object(geometry, "$.type")
    coordinates = F.get_json_object(geometry, "$.coordinates")
    return F.when(kind == "Polygon", F.array(F.from_json(coordinates, POLYGON))).when(
        kind == "MultiPolygon", F.from_json(coordinates, f"array<{POLYGON}>")
    )


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def ring_area_km2(ring: Column) -> Column:
    """The area within a ring, whatever its direction and starting point."""
    edges = F.size(ring) - 1
    strips = F.zip_with(
        F.slice(ring, F.lit(1), F.greatest(edges, F.lit(0))),
        F.slice(ring, F.lit(2), F.greatest(edges, F.lit(0))),
        lambda a, b: F.radians(b[0] - a[0]) * (F.sin(F.radians(a[1])) + F.sin(F.radians(b[1]))),
    )
    return F.abs(_sum(strips)) * (EARTH_RADIUS_KM * EARTH_RADIUS_KM / 2)


def area_km2(geometry: Column) -> Column:
    """The area of a Polygon or MultiPolygon text without its holes; polygons
    that overlap count each time."""

    def polygon(rings: Column) -> Column:
        sizes = F.transform(rings, ring_area_km2)
        return F.coalesce(2 * F.get(sizes, F.lit(0)), F.lit(0.0)) - _sum(sizes)

    return _sum(F.transform(polygons(geometry), polygon))
