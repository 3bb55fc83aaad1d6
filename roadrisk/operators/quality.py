"""Load-time checks and profiles of the raw input layers.

Each check is a handful of aggregates per layer, unioned into one small
report table.  A FAIL is reported in the table, never raised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.geometry import all_vertices, vertex_count
from roadrisk.operators import osm
from roadrisk.sources.tables import LAYER_KEYS, layer_exists, read_layer


def _key_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(any_null, 1).otherwise(0)).alias("null_keys"),
        F.count_distinct(F.when(~any_null, F.struct(*keys))).alias("distinct_keys"),
    )


def validate_layers(spark: SparkSession, folder: str) -> DataFrame:
    """OK or FAIL per required layer: present, non-empty, keyed, no orphans.

    duplicate_rows = rows - null_keys - distinct non-NULL keys.  Orphans are
    references of current ways to nodes without any row, and elevation cells
    whose scene is not in the scene table.
    """
    parts = []
    present = {name: layer_exists(spark, folder, name) for name in LAYER_KEYS}
    for name, keys in LAYER_KEYS.items():
        if not present[name]:
            parts.append(spark.createDataFrame(
                [(name, 0, 0, 0, 0)], "layer string, rows bigint, null_keys bigint, distinct_keys bigint, orphan_rows bigint"))
            continue
        df = read_layer(spark, folder, name)
        stats = _key_stats(df, keys)
        if name == "osm_ways" and present["osm_nodes"]:
            refs = osm.way_references(osm.current_ways(df))
            known = read_layer(spark, folder, "osm_nodes").select("node_id").distinct()
            orphans = refs.join(known, "node_id", "left_anti").agg(F.count(F.lit(1))).scalar()
        elif name == "dem_cells" and present["dem_scenes"]:
            scenes = read_layer(spark, folder, "dem_scenes").select("scene_id")
            orphans = df.join(scenes, "scene_id", "left_anti").agg(F.count(F.lit(1))).scalar()
        else:
            orphans = F.lit(0)
        parts.append(stats.select(F.lit(name).alias("layer"), "*", orphans.cast("bigint").alias("orphan_rows")))
    report = reduce(DataFrame.unionByName, parts)
    report = report.select(
        "layer",
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(F.col("null_keys"), F.lit(0)).cast("bigint").alias("null_keys"),
        (F.col("rows") - F.coalesce(F.col("null_keys"), F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("duplicate_rows"),
        F.col("orphan_rows").cast("bigint").alias("orphan_rows"),
    )
    ok = (F.col("rows") > 0) & (F.col("null_keys") == 0) & (F.col("duplicate_rows") == 0) & (F.col("orphan_rows") == 0)
    return report.withColumn("status", F.when(ok, F.lit("OK")).otherwise(F.lit("FAIL")))


def _profile(df: DataFrame, layer: str, geom: str, depth: int) -> DataFrame:
    verts = all_vertices(F.col(geom), depth)
    xs = F.transform(verts, lambda p: p["x"])
    ys = F.transform(verts, lambda p: p["y"])
    per_row = df.select(
        F.col(geom).isNull().alias("_null"),
        vertex_count(F.col(geom), depth).alias("_n"),
        F.array_min(xs).alias("_xmin"), F.array_max(xs).alias("_xmax"),
        F.array_min(ys).alias("_ymin"), F.array_max(ys).alias("_ymax"),
    )
    return per_row.agg(
        F.count(F.lit(1)).alias("features"),
        F.sum(F.when(F.col("_null"), 1).otherwise(0)).alias("null_geometries"),
        F.sum("_n").alias("vertices"),
        F.min("_xmin").alias("xmin"), F.min("_ymin").alias("ymin"),
        F.max("_xmax").alias("xmax"), F.max("_ymax").alias("ymax"),
    ).select(F.lit(layer).alias("layer"), "*")


def profile_vector_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Feature counts, NULL geometries, vertex counts and lon/lat extents per layer.

    Roads are the ways as assembled from nodes, before reprojection.
    """
    roads = osm.assemble_roads_lonlat(read_layer(spark, folder, "osm_nodes"), read_layer(spark, folder, "osm_ways"))
    parts = [
        _profile(read_layer(spark, folder, "states"), "states", "geom", 3),
        _profile(read_layer(spark, folder, "flowlines"), "flowlines", "geom", 2),
        _profile(read_layer(spark, folder, "waterbodies"), "waterbodies", "geom", 3),
        _profile(roads, "roads", "way", 2),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "layer",
        F.col("features").cast("bigint").alias("features"),
        F.coalesce(F.col("null_geometries"), F.lit(0)).cast("bigint").alias("null_geometries"),
        F.coalesce(F.col("vertices"), F.lit(0)).cast("bigint").alias("vertices"),
        "xmin", "ymin", "xmax", "ymax",
    )


def profile_raster_scenes(scenes: DataFrame, cells: DataFrame) -> DataFrame:
    """Per scene: size, corners and statistics of valid cells."""
    valid = cells.join(scenes.select("scene_id", "nodata"), "scene_id").select(
        "scene_id", F.when(F.col("value").isNotNull() & (F.col("value") != F.col("nodata")), F.col("value").cast("double")).alias("v")
    )
    stats = valid.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("v").alias("valid"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"),
        F.stddev_pop("v").alias("stddev_value"),
    )
    out = scenes.join(stats, "scene_id", "left")
    return out.select(
        F.col("scene_id").cast("bigint").alias("scene_id"),
        "width",
        "height",
        F.col("x0").alias("west"),
        F.col("y0").alias("north"),
        (F.col("x0") + F.col("width") * F.col("dx")).alias("east"),
        (F.col("y0") + F.col("height") * F.col("dy")).alias("south"),
        F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"),
        "min_value",
        "max_value",
        "mean_value",
        F.when(F.col("valid") > 0, F.col("stddev_value")).alias("stddev_value"),
        (100.0 * F.coalesce(F.col("valid"), F.lit(0)) / (F.col("width").cast("double") * F.col("height"))).alias("valid_percent"),
    )
