"""Runs on a delivery of source files instead of ready tables.

A delivery has a folder for each of ``flowlines`` and ``waterbodies``
(line-delimited GeoJSON, any number of files, one for each basin as a rule) and
``elevation`` (one Parquet file for each scene).  Files of a layer are appended
into one raw stage, whatever their order.  All later stages follow as in any
other run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.raster import RES
from roadrisk.plans.pipeline import FloodRiskRun
from roadrisk.sources.vector import load_scene_files, load_vector_layer

FEATURE_PROPERTIES = {"objectid": "bigint", "ftype": "int", "fcode": "int", "vpuid": "string"}
FEATURE_KINDS = {"flowlines": "lines", "waterbodies": "polygons"}


class DeliveryRun(FloodRiskRun):
    """A run whose water and elevation come from the files of a delivery; other layers lie in ``inputs``."""

    def __init__(self, spark: SparkSession, inputs: str, flowlines: str, waterbodies: str, elevation: str, **params):
        folders = {"flowlines": flowlines, "waterbodies": waterbodies, "dem_scenes": elevation, "dem_cells": elevation}
        super().__init__(spark, inputs, layer_paths=folders, **params)

    def raw(self, name: str) -> DataFrame:
        if name in FEATURE_KINDS:
            return load_vector_layer(self.spark, self.path_of(name), FEATURE_KINDS[name], "geojson", FEATURE_PROPERTIES, to_albers=False)
        if name in ("dem_scenes", "dem_cells"):
            return load_scene_files(self.spark, self.path_of(name))[name == "dem_cells"]
        return super().raw(name)


def _report(layer: str, rows: DataFrame, source: Column, loaded: Column, empty: Column, box: list[Column]) -> DataFrame:
    totals = [F.sum(loaded).cast("bigint").alias("loaded"), F.sum(empty).cast("bigint").alias("empty")]
    extent = [step(side).alias(name) for step, side, name in zip((F.min, F.min, F.max, F.max), box, ("xmin", "ymin", "xmax", "ymax"))]
    return rows.groupBy(source.alias("source")).agg(*totals, *extent).select(F.lit(layer).alias("layer"), "*")


def load_delivery(run: DeliveryRun) -> DataFrame:
    """Write the raw water and elevation stages and report what each source brought.

    One row per ``layer`` and ``source``, the basin or scene: ``loaded``
    distinct features or lattice cells, ``empty`` ones among them without
    geometry or value, and their extent in Albers metres (``xmin, ymin, xmax,
    ymax``; NULL if there is none).
    """
    reports = []
    for layer, stage in (("flowlines", run.raw_flowlines()), ("waterbodies", run.raw_waterbodies())):
        basins = run.raw(layer).select("objectid", "vpuid").distinct()
        points = F.flatten("geom") if FEATURE_KINDS[layer] == "lines" else F.flatten(F.flatten("geom"))
        sides = [step(F.transform(points, lambda p: p[axis])) for step in (F.array_min, F.array_max) for axis in ("x", "y")]
        found = basins.join(stage, basins["objectid"].eqNullSafe(stage["objectid"]))
        reports.append(_report(layer, found, F.col("vpuid"), F.lit(1), F.col("geom").isNull().cast("int"), sides))

    empty = F.size(F.filter("values", lambda value: value.isNull()))
    sides = [F.col("tcol_min") * RES + RES / 2, -F.col("trow_max") * RES - RES / 2, F.col("tcol_max") * RES + RES / 2, -F.col("trow_min") * RES - RES / 2]
    tiles = run.raw("dem_scenes").select("scene_id").join(run.raw_dem_tiles(), "scene_id", "left")
    reports.append(_report("elevation", tiles, F.col("scene_id").cast("string"), F.coalesce("n_cells", F.lit(0)), F.coalesce(empty, F.lit(0)), sides))
    return reduce(DataFrame.unionByName, reports)
