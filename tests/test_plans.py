"""Plan shape: spatial joins are equi-joins, ids never funnel through one task."""

import re

import pytest
from pyspark.sql import functions as F

from roadrisk.functions.geometry import line_edges
from roadrisk.operators import hexgrid, raster
from roadrisk.operators.ids import number_rows
from roadrisk.operators.nearest import nearest_distance
from roadrisk.plans.pipeline import water_distances

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_clean(df, global_aggregate: bool = False):
    """No cartesian or nested-loop join; no single-partition step unless it only
    merges the per-partition partial results of a global aggregate."""
    plan = physical(df)
    for word in FORBIDDEN:
        if word == "SinglePartition" and global_aggregate:
            assert "partial_" in plan
            continue
        assert word not in plan, word


def test_region_membership_plans(run001):
    region = run001.region()
    roads = run001.raw_roads().select("osm_id", F.col("way").alias("geom"))
    _assert_clean(region.lines_meeting(roads, "osm_id", "geom"))
    wb = run001.raw_waterbodies().where(F.col("geom").isNotNull())
    _assert_clean(region.polygons_meeting(wb, "objectid", "geom"))
    _assert_clean(region.row_spans(run001.warped_cells().select("trow").distinct(), raster.RES))


def test_nearest_and_terrain_plans(run001):
    pts = run001.road_terrain().select("segment_id", F.col("mid_x").alias("px"), F.col("mid_y").alias("py"))
    edges = line_edges(run001.prep_flowlines(), "geom", ["objectid"])
    _assert_clean(nearest_distance(pts, "segment_id", edges, "objectid", "d", "oid"))
    _assert_clean(raster.sample_tiles(run001.road_segments(), elevation=run001.prep_dem_tiles(), slope=run001.prep_slope_tiles()))
    assert "Exchange" not in physical(raster.slope_tiles(run001.prep_dem_tiles()))


def test_hexagon_plans(run001):
    scored = run001.scored_segments()
    _assert_clean(hexgrid.hex_averages(hexgrid.assign_hex(scored)))
    kept = run001.hex_grid().where("kept")
    _assert_clean(hexgrid.hex_neighbors(kept))
    _assert_clean(hexgrid.hex_grid(hexgrid.layer_extent(scored)), global_aggregate=True)


def test_dense_ids_spread_over_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = number_rows(df, ["k"], "n", num_partitions=6)
    assert out.rdd.getNumPartitions() == 6
    sizes = out.rdd.glom().map(len).collect()
    assert max(sizes) < 5000 / 2


def test_numbered_rows_are_kept_before_they_are_cut_up(spark):
    """Sub-rows are made from the fixed rows when they are read, and still numbered without gaps in order."""
    df = spark.range(0, 300).select((F.col("id") * 7 % 300).alias("k"))
    out = number_rows(df, ["k"], "n", num_partitions=4, then=lambda d: d.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("k") % 3))))
    assert "Generate" in physical(out)
    rows = sorted((r["n"], r["k"], r["piece"]) for r in out.collect())
    assert [n for n, _, _ in rows] == list(range(1, 601))
    assert [(k, piece) for _, k, piece in rows] == [(k, piece) for k in range(300) for piece in range(k % 3 + 1)]


def test_warp_shuffles_source_cells_once(spark, sf0001):
    """Cells go to their blocks as they are, and only finished tile parts are shuffled after that."""
    from roadrisk.sources.tables import read_layer

    warped = physical(raster.warp_tiles(read_layer(spark, sf0001, "dem_cells"), read_layer(spark, sf0001, "dem_scenes")))
    assert warped.count("CoGroup") >= 1 and "CartesianProduct" not in warped and "BroadcastNestedLoopJoin" not in warped


def test_distances_to_water_shuffle_no_pairs(spark):
    """Points are grouped with the edges of their cell; pairs of point and edge are never shuffled."""
    points = spark.range(1, 41).selectExpr("id as segment_id", "id * 2D as mid_x", "5D as mid_y")
    line = "array(array(struct(0D as x, {0} as y), struct(50D as x, {0} as y), struct(100D as x, {0} as y))) as geom"
    streams = spark.range(1, 31).selectExpr("id as objectid", line.format("cast(id as double) * 2"))
    lake = "array(array(array(struct(70D as x, 0D as y), struct(90D as x, 0D as y), struct(90D as x, 90D as y), struct(70D as x, 0D as y)))) as geom"
    lakes = spark.range(7, 9).selectExpr("id as objectid", lake)
    found = water_distances(points, streams, lakes, 250.0)
    rows = {r["segment_id"]: r for r in found.collect()}
    assert len(rows) == 40
    assert {(r["dist_flowline"], r["flowline_id"]) for r in rows.values()} == {(1.0, 2)}
    assert {i for i, r in rows.items() if r["dist_waterbody"] == 0} == set(range(36, 41))
    assert {r["waterbody_id"] for r in rows.values()} == {7}
    assert rows[1]["dist_waterbody"] == pytest.approx(68.184, abs=0.001)
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().toString())
    assert keys and not [k for k in keys if "layer" in k or k.startswith("segment_id") and "part" not in k]


def test_segments_keep_their_terrain_in_the_search_for_water(spark):
    """All columns come back with the distances, so that scores need no join."""
    points = spark.range(1, 5).selectExpr("id as segment_id", "if(id = 4, null, concat('road ', id)) as highway", "id * 2D as mid_x", "5D as mid_y", "id * 10D as elevation")
    streams = spark.range(1, 2).selectExpr("id as objectid", "array(array(struct(0D as x, 0D as y), struct(100D as x, 0D as y))) as geom")
    lakes = spark.range(0).selectExpr("id as objectid", "array(array(array(struct(0D as x, 0D as y)))) as geom")
    found = water_distances(points, streams, lakes, 250.0)
    rows = [(r["segment_id"], r["highway"], r["mid_x"], r["elevation"], r["dist_flowline"], r["dist_waterbody"]) for r in found.orderBy("segment_id").collect()]
    assert rows == [(i, f"road {i}" if i < 4 else None, i * 2.0, i * 10.0, 5.0, None) for i in range(1, 5)]
