"""OpenStreetMap node and way tables to road line features.

OSM history tables carry several versions per id, exact repeats and rows in
any order.  The current object is the highest version; rows equal in
(id, version) are copies, so any one of them stands for the version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.projection import albers_xy


def current_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node_id: the position of its highest version (NULL when deleted).

    A hash aggregate with map-side partial aggregation; only fixed-width
    values are carried, so it never falls back to sorting.
    """
    return nodes.groupBy("node_id").agg(
        F.max_by("lon", "version").alias("lon"),
        F.max_by("lat", "version").alias("lat"),
    )


def current_ways(ways: DataFrame) -> DataFrame:
    """One row per way_id with the node references and tags of its highest version."""
    return ways.groupBy("way_id").agg(
        F.max_by(F.struct("node_ids", "tags"), "version").alias("w")
    ).select("way_id", "w.node_ids", "w.tags")


def way_references(ways_cur: DataFrame) -> DataFrame:
    """One row per node reference of each current way: way_id, position, node_id."""
    return ways_cur.select("way_id", F.posexplode("node_ids").alias("position", "node_id"))


def projected_nodes(nodes_cur: DataFrame) -> DataFrame:
    """Current nodes that have a position, with EPSG:5070 coordinates."""
    x, y = albers_xy(F.col("lon"), F.col("lat"))
    return nodes_cur.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "node_id", x.alias("x"), y.alias("y"), "lon", "lat"
    )


def assemble_lines(ways_cur: DataFrame, nodes_pos: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Ordered vertex arrays per way from resolvable references.

    References to nodes without a position are skipped; ways left with fewer
    than two vertices are dropped.  Returns way_id and ``pts``
    (array<struct<x,y>>).  Each way's group is bounded by its own reference
    count, so no group grows with the data.
    """
    refs = way_references(ways_cur)
    located = refs.join(nodes_pos.select("node_id", F.col(x).alias("vx"), F.col(y).alias("vy")), "node_id")
    grouped = located.groupBy("way_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "vx", "vy"))).alias("seq")
    )
    return grouped.where(F.size("seq") >= 2).select(
        "way_id",
        F.transform("seq", lambda p: F.struct(p["vx"].alias("x"), p["vy"].alias("y"))).alias("pts"),
    )


def road_vertices(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """The node behind each vertex of the assembled road lines: osm_id, vertex (from 0), node_id."""
    located = current_nodes(nodes).where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("node_id")
    kept = way_references(current_ways(ways)).join(located, "node_id").groupBy("way_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "node_id"))).alias("seq")
    )
    return kept.where(F.size("seq") >= 2).select(F.col("way_id").alias("osm_id"), F.posexplode("seq.node_id").alias("vertex", "node_id"))


def assemble_roads(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Road line features in EPSG:5070: osm_id, highway, tags, way (one part)."""
    ways_cur = current_ways(ways)
    nodes_pos = projected_nodes(current_nodes(nodes))
    lines = assemble_lines(ways_cur, nodes_pos)
    return ways_cur.join(lines, "way_id").select(
        F.col("way_id").alias("osm_id"),
        F.try_element_at("tags", F.lit("highway")).alias("highway"),
        "tags",
        F.array("pts").alias("way"),
    )


def assemble_roads_lonlat(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """As :func:`assemble_roads` but with vertices left in lon/lat (x = lon, y = lat)."""
    ways_cur = current_ways(ways)
    nodes_pos = projected_nodes(current_nodes(nodes))
    lines = assemble_lines(ways_cur, nodes_pos, x="lon", y="lat")
    return ways_cur.join(lines, "way_id").select(
        F.col("way_id").alias("osm_id"),
        F.try_element_at("tags", F.lit("highway")).alias("highway"),
        F.array("pts").alias("way"),
    )


def unresolved_references(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Node references of current ways that cannot be resolved to a position.

    problem is 'missing' (no node row) or 'no_position' (current row has no
    lon/lat); will_drop is true when the way keeps fewer than two resolvable
    references.
    """
    ways_cur = current_ways(ways)
    nodes_cur = current_nodes(nodes).select(
        "node_id", (F.col("lon").isNotNull() & F.col("lat").isNotNull()).alias("has_pos")
    )
    refs = way_references(ways_cur).join(nodes_cur, "node_id", "left")
    refs = refs.withColumn(
        "problem",
        F.when(F.col("has_pos").isNull(), F.lit("missing")).when(~F.col("has_pos"), F.lit("no_position")),
    )
    resolvable = refs.groupBy("way_id").agg(
        F.sum(F.when(F.col("problem").isNull(), 1).otherwise(0)).alias("ok_refs"),
        F.max(F.col("problem").isNotNull()).alias("any_bad"),
    )
    bad = refs.where(F.col("problem").isNotNull())
    return bad.join(resolvable.where("any_bad"), "way_id").select(
        "way_id",
        F.col("position").cast("int").alias("position"),
        "node_id",
        "problem",
        (F.col("ok_refs") < 2).alias("will_drop"),
    )
