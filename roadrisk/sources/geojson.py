"""GeoJSON sinks: map-ready lon/lat features as line-delimited JSON.

Features are serialised with ``to_json`` on the executors and written with
``write.text``; nothing is collected to the driver.  NULL properties are
written as ``null`` rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import hexagon as hx
from roadrisk.functions.projection import unproject_points, unproject_polygons

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _coords(points: Column) -> Column:
    return F.transform(points, lambda p: F.array(p["x"], p["y"]))


def feature(geometry: Column, properties: Column) -> Column:
    """The JSON text of one GeoJSON Feature."""
    return F.to_json(
        F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), properties.alias("properties")),
        JSON_OPTIONS,
    )


def hexagon_features(hexes: DataFrame, s: float, property_cols: list[str]) -> DataFrame:
    """hex_id and feature: each hexagon as a lon/lat Polygon with its properties.

    ``property_cols`` are written in order; hex_id is written as ``id``.
    """
    ring = unproject_points(hx.ring(F.col("i"), F.col("j"), s))
    geometry = F.struct(F.lit("Polygon").alias("type"), F.array(_coords(ring)).alias("coordinates"))
    props = F.struct(F.col("hex_id").alias("id"), *[F.col(c) for c in property_cols])
    return hexes.select("hex_id", feature(geometry, props).alias("feature"))


def state_features(states: DataFrame) -> DataFrame:
    """adm1_code and feature: each state as a lon/lat MultiPolygon with its name."""
    lonlat = unproject_polygons(F.col("geom"))
    coords = F.transform(lonlat, lambda part: F.transform(part, _coords))
    geometry = F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates"))
    return states.select("adm1_code", feature(geometry, F.struct("name")).alias("feature"))



def segment_features(segments: DataFrame, property_cols: list[str]) -> DataFrame:
    """segment_id and feature: each road piece, from its start to its end, as a lon/lat LineString."""
    ends = unproject_points(F.array(*[F.struct(F.col(f"x{n}").alias("x"), F.col(f"y{n}").alias("y")) for n in (1, 2)]))
    geometry = F.struct(F.lit("LineString").alias("type"), _coords(ends).alias("coordinates"))
    return segments.select("segment_id", feature(geometry, F.struct(*property_cols)).alias("feature"))
