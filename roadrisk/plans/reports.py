"""Summaries built on the scored segments and prepared layers.

Every report is a DataFrame function: aggregates keyed on road, highway
class, hexagon, state or water feature, plus the exact spatial joins of
:mod:`roadrisk.operators.region` and :mod:`roadrisk.operators.nearest` where a
report needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.geometry import (
    all_vertices,
    edges_to_cells,
    line_edges,
    point_segment_dist,
    segments_meet,
    vertex_count,
)
from roadrisk.operators import hexgrid, region
from roadrisk.operators.components import connected_components
from roadrisk.operators.lines import segment_length
from roadrisk.operators.raster import sample_tiles


def with_length(segments: DataFrame) -> DataFrame:
    """segment_id and length_m: the distance between each piece's ends."""
    return segments.select("segment_id", segment_length().alias("length_m"))


def highway_value_profile(roads: DataFrame) -> DataFrame:
    """Counts per raw highway value (NULL included) with its trimmed lower-case form."""
    norm = F.lower(F.regexp_replace(F.col("highway"), r"^\s+|\s+$", ""))
    return roads.groupBy("highway").agg(
        F.count(F.lit(1)).alias("ways"),
        F.sum(vertex_count(F.col("way"), 2)).cast("bigint").alias("vertices"),
    ).select("highway", norm.alias("normalized"), "ways", "vertices")


def road_low_points(scored: DataFrame) -> DataFrame:
    """Per road, the segment with the lowest elevation (ties to the lowest segment_id).

    relief = the road's highest minus lowest elevation.  Each group holds one
    road's segments only.
    """
    with_elev = scored.where(F.col("elevation").isNotNull())
    low = with_elev.groupBy("osm_id").agg(
        F.min(F.struct("elevation", "segment_id", "mid_x", "mid_y", "hydro_risk_score")).alias("low"),
        (F.max("elevation") - F.min("elevation")).alias("relief"),
    )
    return low.select(
        "osm_id", "low.segment_id", "low.mid_x", "low.mid_y", "low.elevation", "low.hydro_risk_score", "relief"
    )


def road_risk_rollup(scored: DataFrame, segments: DataFrame) -> DataFrame:
    """Per road: length, segment count, mean and peak risk, closest water distances."""
    df = scored.join(with_length(segments), "segment_id")
    return df.groupBy("osm_id", "highway").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("length_m").alias("length_m"),
        F.avg("hydro_risk_score").alias("mean_risk"),
        F.max("hydro_risk_score").alias("max_risk"),
        F.min("dist_flowline").alias("min_dist_flowline"),
        F.min("dist_waterbody").alias("min_dist_waterbody"),
    )


def segment_risk_by_highway(scored: DataFrame, segments: DataFrame) -> DataFrame:
    """Risk summary per exact highway value over all scored segments."""
    df = scored.join(with_length(segments), "segment_id")
    return df.groupBy("highway").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count("hydro_risk_score").alias("scored"),
        F.avg("hydro_risk_score").alias("mean_risk"),
        F.max("hydro_risk_score").alias("max_risk"),
        F.sum("length_m").alias("length_m"),
    )


def top_risk_segments(scored: DataFrame, k: int = 100) -> DataFrame:
    """The k highest-risk segments (ties to the lowest segment_id), ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only k rows per partition move; the final rank runs over k rows.
    """
    order = [F.col("hydro_risk_score").desc(), F.col("segment_id").asc()]
    top = scored.where(F.col("hydro_risk_score").isNotNull()).select(
        "segment_id", "osm_id", "highway", "hydro_risk_score"
    ).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "segment_id", "osm_id", "highway", "hydro_risk_score"
    )


def _placed_in_states(segments: DataFrame, area: region.Region, measures: list[str]) -> DataFrame:
    """``measures`` of the segments whose midpoint lies in a state, with that state; ties go to the lowest code.

    The measures travel with the points, so segments are not joined to themselves afterwards.
    """
    points = segments.select("segment_id", F.col("mid_x").alias("px"), F.col("mid_y").alias("py"), F.struct(*measures).alias("m"))
    parts = area.containing_parts(points, ["segment_id", "m"], boundary=True)
    return parts.groupBy("segment_id").agg(F.min("r_iso").alias("iso_3166_2"), F.first("m").alias("m")).select("iso_3166_2", "m.*")


def state_risk_summary(scored: DataFrame, states: DataFrame, area: region.Region) -> DataFrame:
    """Per selected state: segment counts and risk over midpoints inside it."""
    placed = _placed_in_states(scored, area, ["hydro_risk_score", "dist_flowline"])
    stats = placed.groupBy("iso_3166_2").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count("hydro_risk_score").alias("scored"),
        F.avg("hydro_risk_score").alias("mean_risk"),
        F.max("hydro_risk_score").alias("max_risk"),
        F.avg("dist_flowline").alias("mean_dist_flowline"),
    )
    out = states.select("iso_3166_2", "name").join(stats, "iso_3166_2", "left")
    return out.select(
        "iso_3166_2", "name",
        F.coalesce("segments", F.lit(0)).cast("bigint").alias("segments"),
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
        "mean_risk", "max_risk", "mean_dist_flowline",
    )


def road_length_by_state(segments: DataFrame, area: region.Region) -> DataFrame:
    """Segments and length per state and exact highway value, by midpoint location."""
    placed = _placed_in_states(segments, area, ["highway", "x1", "y1", "x2", "y2"])
    return placed.groupBy("iso_3166_2", "highway").agg(
        F.count(F.lit(1)).alias("segments"), F.sum(segment_length()).alias("length_m")
    )


def hex_risk_by_highway(scored: DataFrame, s: float = hexgrid.DEFAULT_SIZE) -> DataFrame:
    """Per hexagon and highway value: segments and unrounded mean risk."""
    placed = hexgrid.assign_hex(scored, s)
    return placed.groupBy("i", "j", "highway").agg(
        F.count(F.lit(1)).alias("segments"), F.avg("hydro_risk_score").alias("mean_risk")
    )


def hex_riparian_road_length(scored: DataFrame, segments: DataFrame, s: float = hexgrid.DEFAULT_SIZE,
                             near: float = 100.0) -> DataFrame:
    """Per hexagon: road length, length within ``near`` of a stream, and their share."""
    placed = hexgrid.assign_hex(scored.join(with_length(segments), "segment_id"), s)
    near_len = F.when(F.col("dist_flowline") <= near, F.col("length_m")).otherwise(F.lit(0.0))
    out = placed.groupBy("i", "j").agg(
        F.sum("length_m").alias("road_length_m"), F.sum(near_len).alias("near_length_m")
    )
    return out.withColumn(
        "near_share", F.col("near_length_m") / F.nullif(F.col("road_length_m"), F.lit(0.0))
    )


def risk_class_counts(classified: DataFrame) -> DataFrame:
    """Hexagons per display class (NULL class included)."""
    return classified.groupBy("risk_class").agg(F.count(F.lit(1)).alias("hexes"))


def flowline_road_exposure(nearest_ids: DataFrame, segments: DataFrame, near: float = 100.0) -> DataFrame:
    """Per flowline: segments for which it is nearest and within ``near``."""
    df = nearest_ids.where(F.col("dist_flowline") <= near).join(
        segments.select("segment_id", "osm_id", segment_length().alias("length_m")), "segment_id"
    )
    return df.groupBy("objectid").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("length_m").alias("road_length_m"),
        F.count_distinct("osm_id").alias("roads"),
    )


def waterbody_road_exposure(nearest_ids: DataFrame, segments: DataFrame, near: float = 50.0) -> DataFrame:
    """Per waterbody: segments for which it is nearest and within ``near``.

    ``nearest_ids`` has segment_id, objectid (the nearest waterbody) and
    dist_waterbody (0 inside).
    """
    ids = nearest_ids.where(F.col("dist_waterbody") <= near)
    df = ids.join(segments.select("segment_id", "osm_id", segment_length().alias("length_m")), "segment_id")
    return df.groupBy("objectid").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum(F.when(F.col("dist_waterbody") == 0, 1).otherwise(0)).cast("bigint").alias("inside"),
        F.sum("length_m").alias("road_length_m"),
        F.count_distinct("osm_id").alias("roads"),
    )


def road_stream_crossings(roads: DataFrame, flowlines: DataFrame, cell: float = 500.0) -> DataFrame:
    """Road and flowline pairs whose lines touch or cross, with the count of meeting edge pairs.

    Edges of both layers are keyed by the grid cells their boxes cover; an
    edge pair meeting in several cells is counted once.
    """
    r = edges_to_cells(line_edges(roads, "geom", ["osm_id"]), cell).select(
        "gx", "gy", "osm_id", F.col("part").alias("rpart"), F.col("edge").alias("redge"),
        F.col("x1").alias("ax"), F.col("y1").alias("ay"), F.col("x2").alias("bx"), F.col("y2").alias("by"),
    )
    f = edges_to_cells(line_edges(flowlines.where(F.col("geom").isNotNull()), "geom", ["objectid"]), cell).select(
        "gx", "gy", "objectid", F.col("part").alias("fpart"), F.col("edge").alias("fedge"), "x1", "y1", "x2", "y2"
    )
    hits = r.join(f, ["gx", "gy"]).where(segments_meet("ax", "ay", "bx", "by", "x1", "y1", "x2", "y2"))
    pairs = hits.select("osm_id", "rpart", "redge", "objectid", "fpart", "fedge").distinct()
    counts = pairs.groupBy("osm_id", "objectid").agg(F.count(F.lit(1)).alias("crossings"))
    return counts.join(roads.select("osm_id", "highway"), "osm_id").select("osm_id", "objectid", "highway", "crossings")


def scene_overlap_conflicts(cells: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Lattice cells covered by several scenes that disagree (NULL vs value, or values apart)."""
    big = F.lit(1 << 62)
    order = F.col("scene_id") + F.when(F.col("value").isNull(), big).otherwise(F.lit(0))
    g = cells.groupBy("tcol", "trow").agg(
        F.count(F.lit(1)).cast("int").alias("scenes"),
        F.count("value").cast("int").alias("valid"),
        F.min(F.col("value").cast("double")).alias("min_value"),
        F.max(F.col("value").cast("double")).alias("max_value"),
        F.min_by("scene_id", order).alias("chosen_scene"),
    )
    disagree = ((F.col("valid") > 0) & (F.col("valid") < F.col("scenes"))) | (
        F.col("max_value") - F.col("min_value") > tolerance
    )
    return g.where((F.col("scenes") >= 2) & disagree)


def split_extents(states_lonlat: DataFrame, n_rows: int = 2, n_cols: int = 3) -> DataFrame:
    """Cut the lon/lat extent of the given states into an n_rows x n_cols grid of boxes.

    Tiles are numbered row by row from the south-west: tile = i * n_cols + j.
    """
    verts = all_vertices(F.col("geom"), 3)
    per_row = states_lonlat.select(
        F.array_min(F.transform(verts, lambda p: p["x"])).alias("w"),
        F.array_max(F.transform(verts, lambda p: p["x"])).alias("e"),
        F.array_min(F.transform(verts, lambda p: p["y"])).alias("s"),
        F.array_max(F.transform(verts, lambda p: p["y"])).alias("n"),
    )
    ext = per_row.agg(F.min("w").alias("west"), F.max("e").alias("east"), F.min("s").alias("south"), F.max("n").alias("north"))
    cells = ext.where(F.col("west").isNotNull()).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_rows * n_cols - 1))))
    i = F.floor(F.col("tile") / n_cols)
    j = F.col("tile") % n_cols
    dlat = (F.col("north") - F.col("south")) / n_rows
    dlon = (F.col("east") - F.col("west")) / n_cols
    south = F.col("south") + i * dlat
    west = F.col("west") + j * dlon
    return cells.select(
        F.col("tile").cast("int").alias("tile"),
        south.alias("south"), (south + dlat).alias("north"),
        west.alias("west"), (west + dlon).alias("east"),
    )


def high_risk_road_stretches(scored: DataFrame, segments: DataFrame, limit: float = 50.0) -> DataFrame:
    """Longest runs of consecutive segments of one road, each with a risk of ``limit`` or more."""
    high = scored.where(F.col("hydro_risk_score") >= limit).select("segment_id", "osm_id", "highway", "hydro_risk_score")
    along = Window.partitionBy("osm_id").orderBy("segment_id")
    runs = high.join(with_length(segments), "segment_id").withColumn(
        "_run", F.col("segment_id") - F.row_number().over(along)
    )
    return runs.groupBy("osm_id", "_run").agg(
        F.min("segment_id").alias("first_segment_id"), F.max("segment_id").alias("last_segment_id"), F.first("highway").alias("highway"),
        F.count(F.lit(1)).alias("segments"), F.sum("length_m").alias("length_m"),
        F.avg("hydro_risk_score").alias("mean_risk"), F.max("hydro_risk_score").alias("max_risk"),
    ).select("first_segment_id", "last_segment_id", "osm_id", "highway", "segments", "length_m", "mean_risk", "max_risk")


def height_above_stream(segments: DataFrame, candidates: DataFrame, elevation: DataFrame, cell: float = 250.0) -> DataFrame:
    """Height of segment midpoints above the closest point of their nearest stream.

    ``segments`` has segment_id, osm_id, elevation, mid_x, mid_y and its nearest
    stream as objectid, dist_flowline.  ``candidates`` are the stream edges that
    the nearest-stream search left for each cell; no others are looked at.  Among equally close
    points the lowest elevation counts.
    """
    keys = segments.select("segment_id", "osm_id", "objectid", "elevation")
    points = segments.withColumns({"px": F.col("mid_x"), "py": F.col("mid_y"), "cx": F.floor(F.col("mid_x") / cell), "cy": F.floor(F.col("mid_y") / cell)})
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    along = ((F.col("px") - F.col("x1")) * dx + (F.col("py") - F.col("y1")) * dy) / F.nullif(dx * dx + dy * dy, F.lit(0.0))
    share = F.least(F.greatest(F.coalesce(along, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    # Written before anything is worked out from them: few edges are left, and they are read twice.
    edges = (
        points.select("segment_id", "objectid", "dist_flowline", "px", "py", "cx", "cy").join(candidates, ["cx", "cy", "objectid"])
        .where(point_segment_dist("px", "py", "x1", "y1", "x2", "y2") <= F.col("dist_flowline") + 1e-9)
        .select("segment_id", "px", "py", "x1", "y1", "x2", "y2").checkpoint()
    )
    closest = edges.select("segment_id", (F.col("x1") + share * dx).alias("mid_x"), (F.col("y1") + share * dy).alias("mid_y"))
    levels = sample_tiles(closest, stream_elevation=elevation).groupBy("segment_id").agg(F.min("stream_elevation").alias("stream_elevation"))
    return keys.join(levels, "segment_id", "left").withColumn("height_m", F.col("elevation") - F.col("stream_elevation"))


def flood_cut_off_roads(vertices: DataFrame, segments: DataFrame, scored: DataFrame, limit: float = 50.0) -> DataFrame:
    """Islands that remain of each road network once edges at ``limit`` or more risk are closed.

    ``vertices`` has osm_id, vertex, node_id.  One row per island: its network,
    vertices and open road length, and whether it is cut off from the network's
    largest island.
    """
    risks = scored.select("segment_id", "hydro_risk_score")
    lengths = segments.select("segment_id", "osm_id", "edge", segment_length().alias("length_m"))
    pieces = lengths.join(risks, "segment_id", "left").groupBy("osm_id", "edge").agg(
        F.sum("length_m").alias("length_m"), F.coalesce(F.max("hydro_risk_score") >= limit, F.lit(False)).alias("closed")
    )
    # A road's vertices between two closed edges hang together.  Each such run is
    # named for its smallest vertex, and only runs are searched for connections.
    along = Window.partitionBy("osm_id").orderBy("vertex")
    joined = vertices.select("osm_id", "vertex", "node_id", (F.col("vertex") - 1).alias("edge")).join(pieces, ["osm_id", "edge"], "left")
    runs = (
        joined.withColumn("_run", F.sum(F.when(~F.col("closed"), 0).otherwise(1)).over(along))
        .withColumn("run", F.min("node_id").over(Window.partitionBy("osm_id", "_run")))
        .select("node_id", "run", "closed", "length_m", F.lag("run").over(along).alias("before"))
        .checkpoint()
    )
    nodes = runs.groupBy("node_id").agg(F.min("run").alias("run"), F.max("run").alias("last")).checkpoint()
    shared = nodes.where("run < last").select("node_id", F.col("run").alias("a"))
    islands = connected_components(runs.join(shared, "node_id").select("a", F.col("run").alias("b")))

    def on_island(df: DataFrame, run: str, name: str) -> DataFrame:
        found = islands.select(F.col("node").alias(run), F.col("component").alias(name))
        return df.join(found, run, "left").withColumn(name, F.coalesce(name, run))

    closed = on_island(on_island(runs.where("closed").select("before", "run").distinct(), "before", "a"), "run", "b")
    networks = connected_components(closed).select(F.col("node").alias("island_id"), F.col("component").alias("network_id"))
    sizes = nodes.groupBy("run").agg(F.count(F.lit(1)).alias("vertices"))
    lengths = runs.where("not closed").groupBy("run").agg(F.sum("length_m").alias("open_length_m"))
    totals = lambda df, name: on_island(df, "run", "island_id").groupBy("island_id").agg(F.sum(name).alias(name))
    found = totals(sizes, "vertices").join(networks, "island_id", "left").select(
        F.coalesce("network_id", "island_id").alias("network_id"), "island_id", "vertices"
    )
    largest = found.groupBy("network_id").agg(F.max_by("island_id", F.struct("vertices", -F.col("island_id"))).alias("_largest"))
    return found.join(largest, "network_id").join(totals(lengths, "open_length_m"), "island_id", "left").select(
        "network_id", "island_id", "vertices", F.coalesce("open_length_m", F.lit(0.0)).alias("open_length_m"),
        (F.col("island_id") != F.col("_largest")).alias("cut_off"),
    )
