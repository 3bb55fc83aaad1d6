"""Loaders for vector feature layers and raster cell tables.

Vector layers come as Parquet (nested ``geom`` columns) or as line-delimited
GeoJSON features, one per line; either way the result is a typed table whose
``geom`` is a multi-geometry (``Lines`` or ``Polys``).  Single geometries
become one-part multis and 3D coordinates lose z.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.projection import project_lines, project_polygons

SCENE_COLUMNS = ["scene_id", "file_name", "srid", "x0", "y0", "dx", "dy", "width", "height", "nodata"]
_LINE_GEOM = "struct<type:string, coordinates:string>"


def _positions(arr):
    """JSON position arrays [[x, y(, z)], ...] to array<struct<x, y>>."""
    return F.transform(arr, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def _geojson_geometry(geom_col: str, kind: str):
    """Parse a GeoJSON geometry struct (type + raw coordinates text) to Lines or Polys."""
    t = F.col(f"{geom_col}.type")
    raw = F.col(f"{geom_col}.coordinates")
    if kind == "lines":
        single = F.from_json(raw, "array<array<double>>")
        multi = F.from_json(raw, "array<array<array<double>>>")
        return (
            F.when(t == "LineString", F.array(_positions(single)))
            .when(t == "MultiLineString", F.transform(multi, _positions))
        )
    single = F.from_json(raw, "array<array<array<double>>>")
    multi = F.from_json(raw, "array<array<array<array<double>>>>")
    return (
        F.when(t == "Polygon", F.array(F.transform(single, _positions)))
        .when(t == "MultiPolygon", F.transform(multi, lambda part: F.transform(part, _positions)))
    )


def load_vector_layer(spark: SparkSession, path: str, kind: str, fmt: str = "parquet",
                      properties: dict[str, str] | None = None, to_albers: bool = True,
                      geom: str = "geom") -> DataFrame:
    """Load a feature layer into a table with a ``geom`` multi-geometry column.

    ``kind`` is "lines" or "polygons".  For ``fmt="geojson"`` each line of the
    text files under ``path`` is one Feature; ``properties`` maps property
    names to Spark types to keep as columns, and ``source_file`` names the file
    that a feature came from.  Vertices are moved from lon/lat to EPSG:5070
    unless ``to_albers`` is False.
    """
    if kind not in ("lines", "polygons"):
        raise ValueError(f"unknown layer kind {kind!r}")
    if fmt == "parquet":
        df = spark.read.parquet(path)
        keep = [c for c in df.columns if c != geom]
        two_d = (
            F.transform(F.col(geom), lambda pts: F.transform(pts, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))))
            if kind == "lines"
            else F.transform(F.col(geom), lambda part: F.transform(part, lambda pts: F.transform(
                pts, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))))
        )
        out = df.select(*keep, two_d.alias("geom"))
    elif fmt == "geojson":
        props = properties or {}
        prop_type = "struct<" + ",".join(f"`{k}`:{v}" for k, v in props.items()) + ">" if props else "struct<_x:string>"
        schema = f"struct<type:string, geometry:{_LINE_GEOM}, properties:{prop_type}>"
        lines = spark.read.option("recursiveFileLookup", "true").text(path)
        raw = lines.select(F.from_json("value", schema).alias("f"), F.col("_metadata.file_path").alias("source_file"))
        cols = [F.col(f"f.properties.`{k}`").alias(k) for k in props]
        out = raw.select(*cols, "source_file", F.col("f.geometry").alias("_g")).select(*props, "source_file", _geojson_geometry("_g", kind).alias("geom"))
    else:
        raise ValueError(f"unknown format {fmt!r}")
    if to_albers:
        out = out.withColumn("geom", project_lines(F.col("geom")) if kind == "lines" else project_polygons(F.col("geom")))
    return out


def load_scene_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Append all elevation scene files under ``path``: ``(scenes, cells)``, overlaps kept.

    A file holds one scene: rows with the scene's columns and a cell's ``col``,
    ``row`` and ``value``, which are NULL if it has none.
    """
    rows = spark.read.option("recursiveFileLookup", "true").parquet(path)
    scene = [F.first(name).alias(name) for name in SCENE_COLUMNS[1:]]
    return rows.groupBy("scene_id").agg(*scene), rows.where(F.col("col").isNotNull()).select("scene_id", "col", "row", "value")
