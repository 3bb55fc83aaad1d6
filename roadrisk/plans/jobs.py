"""Runnable jobs: one function per published table or report.

Every job takes a SparkSession and the folder holding the raw input layers
(plus optional parameters) and returns a DataFrame.  Jobs share stages
through :class:`roadrisk.plans.pipeline.FloodRiskRun`, so running several
jobs over the same inputs builds each stage once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import hexagon as hx
from roadrisk.functions.projection import ALBERS_SRID
from roadrisk.operators import hexgrid, osm, quality
from roadrisk.plans import reports
from roadrisk.operators.lines import segment_roads as cut_roads
from roadrisk.operators.scoring import score_segments, terrain_ranges
from roadrisk.plans.pipeline import HEX_COLUMNS, STREAM, STUDY_AREA_CODES, FloodRiskRun
from roadrisk.sources.tables import layer_path, read_layer
from roadrisk.streaming import road_ingest


def run_for(spark: SparkSession, folder: str, **params) -> FloodRiskRun:
    return FloodRiskRun(spark, folder, **params)


# ------------------------------------------------------------------ ingest


def ingest_state_boundaries(spark: SparkSession, folder: str, codes=STUDY_AREA_CODES) -> DataFrame:
    """States stage: boundaries whose ISO code is selected, in Albers metres."""
    return run_for(spark, folder, codes=tuple(codes)).raw_states()


def ingest_osm_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw road lines assembled from the current OSM node and way versions."""
    return run_for(spark, folder).raw_roads()


def ingest_flowlines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flowline table: one 2D Albers line feature per objectid."""
    return run_for(spark, folder).raw_flowlines()


def ingest_waterbodies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw waterbody table: one 2D Albers polygon feature per objectid."""
    return run_for(spark, folder).raw_waterbodies()


def ingest_elevation(spark: SparkSession, folder: str) -> DataFrame:
    """Warped elevation cells (the tile stage unpacked): scene_id, tcol, trow, value."""
    return run_for(spark, folder).warped_cells().select("scene_id", "tcol", "trow", "value")


# ------------------------------------------------------------------ checks


def validate_source_data(spark: SparkSession, folder: str) -> DataFrame:
    """OK or FAIL per required input layer; written as the validation report."""
    run = run_for(spark, folder)
    return run.validation_report()


def profile_vector_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, NULL geometries, vertices and lon/lat extents of the vector inputs."""
    return quality.profile_vector_layers(spark, folder)


def profile_raster_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Per elevation scene: size, corners and statistics of valid cells."""
    return quality.profile_raster_scenes(read_layer(spark, folder, "dem_scenes"), read_layer(spark, folder, "dem_cells"))


def osm_reference_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolvable node references of current ways, written to a quarantine table."""
    run = run_for(spark, folder)
    return run._stage(
        "reports", "osm_quarantine", [run._input_fp("osm_nodes", "osm_ways")], {},
        lambda: osm.unresolved_references(run.raw("osm_nodes"), run.raw("osm_ways")),
    )


def split_extents(spark: SparkSession, folder: str, n_rows: int = 2, n_cols: int = 3, codes=STUDY_AREA_CODES) -> DataFrame:
    """Equal lon/lat request boxes over the extent of the selected states."""
    states = read_layer(spark, folder, "states").where(F.col("iso_3166_2").isin(list(codes)))
    return reports.split_extents(states, n_rows, n_cols)


def streaming_road_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw road table kept current by streaming the node and way rows.

    State and checkpoint lie in one folder for each input folder, so a later
    run reads only what has arrived since.  Files must not change once they
    are there: the stream doesn't read a file again that is replaced under its name.
    """
    nodes, ways = layer_path(folder, "osm_nodes"), layer_path(folder, "osm_ways")
    root = f"{run_for(spark, folder).store.root}/stream/road-parts-{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    road_ingest.run_road_stream(spark, nodes, ways, root)
    return road_ingest.streamed_roads(spark, root)


def highway_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw highway values with their normalised form, way and vertex counts."""
    return reports.highway_value_profile(run_for(spark, folder).raw_roads())


# ------------------------------------------------------------------ prepare


def region_cover(spark: SparkSession, folder: str) -> DataFrame:
    """The grid cells that cover the study region: border and interior cells with their states."""
    return run_for(spark, folder).region_cover()


def prep_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared roads: lines with a highway value that meet the study region."""
    return run_for(spark, folder).prep_roads()


def prep_flowlines(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared flowlines: every flowline meeting the study region."""
    return run_for(spark, folder).prep_flowlines()


def prep_waterbodies(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared waterbodies: every waterbody meeting the study region."""
    return run_for(spark, folder).prep_waterbodies()


def raster_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Albers rectangle and cell count of each warped elevation tile."""
    return run_for(spark, folder).tile_footprints()


def tiles_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation tiles whose footprint meets the study region."""
    return run_for(spark, folder).tiles_in_region()


def clip_elevation(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped elevation cells: scene_id, tcol, trow, value (NULL outside the region)."""
    return run_for(spark, folder).clipped_cells().select("scene_id", "tcol", "trow", "value")


def slope_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Horn slope in degrees per clipped cell, computed tile by tile."""
    return run_for(spark, folder).slope_cells().select("scene_id", "tcol", "trow", "slope")


def prepare_study_area(spark: SparkSession, folder: str) -> DataFrame:
    """The whole preparation run; returns the prepared roads."""
    return run_for(spark, folder).prepare_study_area()


def scene_overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lattice cells where overlapping warped scenes disagree."""
    return reports.scene_overlap_conflicts(run_for(spark, folder).warped_cells())


# ------------------------------------------------------------------ analysis


def segment_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Road segments stage: pieces of at most 40 m with ends, midpoints and dense ids."""
    return run_for(spark, folder).road_segments()


def assign_terrain(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation and slope under each segment midpoint; off-raster segments dropped."""
    return run_for(spark, folder).road_terrain()


def assign_water_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distances to the nearest flowline and waterbody, no search radius."""
    return run_for(spark, folder).water_distances().select("segment_id", "dist_flowline", "dist_waterbody")


def calculate_segment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Component scores and the 0-100 composite per segment."""
    return run_for(spark, folder).scored_segments().select(
        "segment_id", "score_flowline", "score_waterbody", "score_elevation", "score_slope", "hydro_risk_score"
    )


def score_road_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis run: one scored feature row per segment."""
    return run_for(spark, folder).scored_segments()


def capped_water_distances(spark: SparkSession, folder: str, radius: float = 2000.0) -> DataFrame:
    """Water distances up to ``radius``, NULL beyond it; the search itself has no radius and is shared."""
    water = run_for(spark, folder).water_distances()
    within = lambda name: F.when(F.col(name) <= radius, F.col(name)).alias(name)
    return water.select("segment_id", within("dist_flowline"), within("dist_waterbody"))


def layer_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of all scored segment midpoints."""
    return hexgrid.layer_extent(run_for(spark, folder).scored_segments())


def nearest_flowline_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: the nearest flowline (ties to the lowest objectid) and its distance.

    Read from the water-distance stage, which finds the nearest feature in
    the same search as the distance.
    """
    water = run_for(spark, folder).water_distances()
    return water.select("segment_id", F.col("flowline_id").alias("objectid"), "dist_flowline")


def flowline_road_exposure(spark: SparkSession, folder: str, near: float = 100.0) -> DataFrame:
    """Per flowline: segments for which it is the nearest stream within ``near``."""
    run = run_for(spark, folder)
    ids = run.water_distances().select("segment_id", F.col("flowline_id").alias("objectid"), "dist_flowline")
    return reports.flowline_road_exposure(ids, run.road_segments(), near)


def waterbody_road_exposure(spark: SparkSession, folder: str, near: float = 50.0) -> DataFrame:
    """Per waterbody: segments for which it is the nearest waterbody within ``near``."""
    run = run_for(spark, folder)
    ids = run.water_distances().select("segment_id", F.col("waterbody_id").alias("objectid"), "dist_waterbody")
    return reports.waterbody_road_exposure(ids, run.road_segments(), near)


def road_stream_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of prepared roads and flowlines that touch or cross."""
    run = run_for(spark, folder)
    return reports.road_stream_crossings(run.prep_roads(), run.prep_flowlines())


def road_low_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per road, its lowest-lying scored segment and its relief."""
    return reports.road_low_points(run_for(spark, folder).scored_segments())


def road_risk_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per road: length, segments, mean and peak risk, closest water."""
    run = run_for(spark, folder)
    return reports.road_risk_rollup(run.scored_segments(), run.road_segments())


def segment_risk_by_highway(spark: SparkSession, folder: str) -> DataFrame:
    """Risk summary per highway value."""
    run = run_for(spark, folder)
    return reports.segment_risk_by_highway(run.scored_segments(), run.road_segments())


def top_risk_segments(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k highest-risk segments."""
    return reports.top_risk_segments(run_for(spark, folder).scored_segments(), k)


def state_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Risk summary per selected state by midpoint location."""
    run = run_for(spark, folder)
    return reports.state_risk_summary(run.scored_segments(), run.raw_states(), run.region())


def road_length_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Road length and segments per state and highway value."""
    run = run_for(spark, folder)
    return reports.road_length_by_state(run.road_segments(), run.region())


def high_risk_road_stretches(spark: SparkSession, folder: str, limit: float = 50.0) -> DataFrame:
    """Runs of neighbouring segments of a road whose risk is ``limit`` or more."""
    run = run_for(spark, folder)
    return reports.high_risk_road_stretches(run.scored_segments(), run.road_segments(), limit)


def height_above_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Height of each scored segment above the closest point of its nearest stream."""
    run = run_for(spark, folder)
    scored = run.scored_segments().select("segment_id", "osm_id", "elevation", "mid_x", "mid_y")
    streams = run.water_distances().select("segment_id", F.col("flowline_id").alias("objectid"), "dist_flowline")
    edges = run.water_candidates().where(F.col("layer") == STREAM)
    return reports.height_above_stream(scored.join(streams, "segment_id", "left"), edges, run.prep_dem_tiles(), run.nearest_cell)


def flood_cut_off_roads(spark: SparkSession, folder: str, limit: float = 50.0) -> DataFrame:
    """Parts of the road network that closing all sections at ``limit`` or more risk would cut off."""
    run = run_for(spark, folder)
    vertices = osm.road_vertices(run.raw("osm_nodes"), run.raw("osm_ways")).join(run.prep_roads().select("osm_id"), "osm_id", "left_semi")
    return reports.flood_cut_off_roads(vertices, run.road_segments(), run.scored_segments(), limit)


# ------------------------------------------------------------------ hexagons


def hex_grid(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE) -> DataFrame:
    """All hexagons covering the scored midpoints' extent: i, j, cx, cy."""
    return run_for(spark, folder).hex_grid(s).select("i", "j", "cx", "cy")


def hexes_in_region(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE) -> DataFrame:
    """Every grid hexagon with kept = it meets the study region."""
    return run_for(spark, folder).hex_grid(s).select("i", "j", "kept")


def assign_hex(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE) -> DataFrame:
    """The hexagon of each scored segment's midpoint."""
    scored = run_for(spark, folder).scored_segments()
    return hexgrid.assign_hex(scored, s).select("segment_id", "i", "j")


def hex_averages(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE) -> DataFrame:
    """Five rounded means per hexagon holding segments."""
    return run_for(spark, folder).hex_averages(s)


def hex_neighbors(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE,
                  distance: float = hexgrid.DEFAULT_DISTANCE) -> DataFrame:
    """Ordered pairs of kept hexagons within ``distance`` of each other."""
    kept = run_for(spark, folder).hex_grid(s).where("kept")
    return hexgrid.hex_neighbors(kept, s, distance)


def fill_from_neighbors(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE,
                        distance: float = hexgrid.DEFAULT_DISTANCE) -> DataFrame:
    """Kept hexagons with risk filled once from scored neighbours."""
    return run_for(spark, folder).filled_hexagons(s, distance).select("i", "j", "avg_hydro_risk", "risk_source")


def risk_percentile(spark: SparkSession, folder: str, p: float = 0.99) -> DataFrame:
    """Exact interpolated percentile of hexagon risk after the fill."""
    filled = run_for(spark, folder).filled_hexagons()
    return hexgrid.exact_percentile(filled, "avg_hydro_risk", p)


def approx_risk_percentile(spark: SparkSession, folder: str, p: float = 0.99, rank_error: float = 0.01) -> DataFrame:
    """Approximate percentile of hexagon risk after the fill, within ``rank_error``."""
    filled = run_for(spark, folder).filled_hexagons()
    return hexgrid.approx_percentile(filled, "avg_hydro_risk", p, rank_error)


def cap_at_percentile(spark: SparkSession, folder: str, fill_null: bool = True, p: float = 0.99) -> DataFrame:
    """Hexagon risk capped at the percentile; empty hexagons take the cap by default."""
    filled = run_for(spark, folder).filled_hexagons()
    p99 = hexgrid.exact_percentile(filled, "avg_hydro_risk", p)
    return hexgrid.cap_at_percentile(filled, p99, fill_null=fill_null).select("i", "j", "avg_hydro_risk")


def iterative_hex_fill(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE,
                       distance: float = hexgrid.DEFAULT_DISTANCE, p: float = 0.99) -> DataFrame:
    """Fill empty hexagons round after round, then cap at the percentile (NULLs stay)."""
    run = run_for(spark, folder)
    hexes = run.kept_hexagons(s).select("i", "j", "avg_hydro_risk")
    filled = hexgrid.iterative_fill(hexes, hexgrid.hex_neighbors(hexes, s, distance)).checkpoint(eager=True)
    p99 = hexgrid.exact_percentile(filled, "avg_hydro_risk", p)
    return hexgrid.cap_at_percentile(filled, p99, fill_null=False).select("i", "j", "avg_hydro_risk", "rounds")


def hex_risk_surface(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE,
                     distance: float = hexgrid.DEFAULT_DISTANCE) -> DataFrame:
    """The published hexagon flood-risk surface (the flagship table)."""
    return run_for(spark, folder).hex_surface(s, distance)


def multi_resolution_hex_risk(spark: SparkSession, folder: str,
                              pairs=((500.0, 625.0), (2000.0, 2500.0))) -> DataFrame:
    """The hexagon surface at several (edge, fill distance) pairs, tagged by size."""
    run = run_for(spark, folder)
    out = None
    for s, d in pairs:
        part = run.hex_surface(s, d).select(F.lit(float(s)).alias("size"), *HEX_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def classify_risk(spark: SparkSession, folder: str, bins: int = 6) -> DataFrame:
    """Equal-width display classes of the capped hexagon risk."""
    surface = run_for(spark, folder).hex_surface()
    return hexgrid.classify_risk(surface, bins=bins).select("hex_id", "i", "j", "risk_class")


def risk_class_counts(spark: SparkSession, folder: str, bins: int = 6) -> DataFrame:
    """Hexagons per display risk class (the map legend counts)."""
    return reports.risk_class_counts(classify_risk(spark, folder, bins))


def hex_geometries(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE) -> DataFrame:
    """Polygon of every kept hexagon in Albers metres."""
    surface = run_for(spark, folder).hex_surface(s)
    return surface.select(
        "hex_id", "i", "j", F.lit(ALBERS_SRID).alias("srid"), hx.polygon(F.col("i"), F.col("j"), s).alias("geom")
    )


def hex_risk_by_highway(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE) -> DataFrame:
    """Mean risk per hexagon and highway value."""
    return reports.hex_risk_by_highway(run_for(spark, folder).scored_segments(), s)


def hex_riparian_road_length(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE,
                             near: float = 100.0) -> DataFrame:
    """Per hexagon: road length and the length near a stream."""
    run = run_for(spark, folder)
    return reports.hex_riparian_road_length(run.scored_segments(), run.road_segments(), s, near)


def sampled_hex_risk(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 17,
                     s: float = hexgrid.DEFAULT_SIZE) -> DataFrame:
    """Quick hexagon risk preview from a random sample of road segments.

    Only sampled segments are measured against terrain and water, which is
    what the full surface spends its time on.  Returns per sampled hexagon the
    number of sampled segments, their rounded mean risk and the fraction.
    """
    run = run_for(spark, folder)
    sample = cut_roads(run.prep_roads(), run.max_len).sample(fraction=fraction, seed=seed)
    terrain = run.measure_terrain(sample).checkpoint()
    scored = score_segments(run.measure_water(terrain), terrain_ranges(terrain))
    return hexgrid.hex_averages(hexgrid.assign_hex(scored, s)).select(
        "i", "j", F.col("segments").alias("sampled_segments"), "avg_hydro_risk", F.lit(float(fraction)).alias("fraction")
    )


# ------------------------------------------------------------------ publish


def export_hex_geojson(spark: SparkSession, folder: str, s: float = hexgrid.DEFAULT_SIZE) -> DataFrame:
    """Hexagon risk surface as lon/lat GeoJSON features, written as text files."""
    run = run_for(spark, folder)
    return run.publish_hexagons(s)


def road_segment_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored road piece as a lon/lat GeoJSON line with its risk, written as text files."""
    return run_for(spark, folder).publish_segments()


def export_state_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Study-area state boundaries as lon/lat GeoJSON features, written as text files."""
    return run_for(spark, folder).publish_states()


def flood_risk_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, load, prepare, score and publish; returns the hexagon surface."""
    return run_for(spark, folder).full_run()

