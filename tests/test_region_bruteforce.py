"""Region membership and water distances against all-pairs NumPy references."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute


def _state_parts(run):
    parts = []
    for r in run.raw_states().collect():
        for part in r["geom"]:
            rings = [np.array([[p["x"], p["y"]] for p in ring]) for ring in part]
            parts.append((r["iso_3166_2"], rings))
    return parts


def _line_meets(lines, parts):
    edges = brute.rings_to_edges(lines)
    for _, rings in parts:
        if brute.segments_meet_any(edges, brute.rings_to_edges(rings)):
            return True
        ring_edges = brute.rings_to_edges(rings)
        for line in lines:
            if len(line) and brute.inside_even_odd(line[:, 0], line[:, 1], ring_edges).any():
                return True
    return False


def _polygon_meets(poly_parts, parts):
    for prings in poly_parts:
        pe = brute.rings_to_edges(prings)
        for _, rings in parts:
            re_ = brute.rings_to_edges(rings)
            if brute.segments_meet_any(pe, re_):
                return True
            verts = np.vstack(prings)
            if brute.inside_even_odd(verts[:, 0], verts[:, 1], re_).any():
                return True
            rverts = np.vstack(rings)
            if brute.inside_even_odd(rverts[:, 0], rverts[:, 1], pe).any():
                return True
    return False


@pytest.mark.slow
def test_prep_roads_matches_all_pairs(run001):
    parts = _state_parts(run001)
    roads = run001.raw_roads().where(F.col("highway").isNotNull()).collect()
    expected = set()
    for r in roads:
        lines = [np.array([[p["x"], p["y"]] for p in part]) for part in r["way"]]
        if _line_meets(lines, parts):
            expected.add(r["osm_id"])
    got = {r["osm_id"] for r in run001.prep_roads().select("osm_id").collect()}
    assert got == expected


def test_prep_flowlines_and_waterbodies_match_all_pairs(run001):
    parts = _state_parts(run001)
    expected_fl = set()
    for r in run001.raw_flowlines().where(F.col("geom").isNotNull()).collect():
        lines = [np.array([[p["x"], p["y"]] for p in part]).reshape(-1, 2) for part in r["geom"]]
        if _line_meets(lines, parts):
            expected_fl.add(r["objectid"])
    got_fl = {r["objectid"] for r in run001.prep_flowlines().select("objectid").collect()}
    assert got_fl == expected_fl

    expected_wb = set()
    for r in run001.raw_waterbodies().where(F.col("geom").isNotNull()).collect():
        polys = [[np.array([[p["x"], p["y"]] for p in ring]) for ring in part] for part in r["geom"]]
        if _polygon_meets(polys, parts):
            expected_wb.add(r["objectid"])
    got_wb = {r["objectid"] for r in run001.prep_waterbodies().select("objectid").collect()}
    assert got_wb == expected_wb


def test_water_distances_match_all_pairs(run001):
    terrain = run001.road_terrain().select("segment_id", "mid_x", "mid_y").toPandas()
    px, py = terrain["mid_x"].to_numpy(), terrain["mid_y"].to_numpy()
    # Per feature: distance from every point to the feature's nearest edge.
    fl_ids, fl_d = [], []
    for r in run001.prep_flowlines().collect():
        fl_ids.append(r["objectid"])
        edges = brute.rings_to_edges([np.array([[p["x"], p["y"]] for p in part]) for part in r["geom"]])
        fl_d.append(brute.point_seg_dist(px, py, edges).min(axis=1))
    wb_ids, wb_d, inside = [], [], np.zeros(len(px), dtype=bool)
    for r in run001.prep_waterbodies().collect():
        parts = [[np.array([[p["x"], p["y"]] for p in ring]) for ring in part] for part in r["geom"]]
        d = brute.point_seg_dist(px, py, brute.rings_to_edges([ring for part in parts for ring in part])).min(axis=1)
        within = np.zeros(len(px), dtype=bool)
        for part in parts:
            within |= brute.inside_even_odd(px, py, brute.rings_to_edges(part))
        inside |= within
        wb_ids.append(r["objectid"])
        wb_d.append(np.where(within, 0.0, d))

    def nearest(ids, dists):
        # Minimum distance, ties to the lowest id.
        ids = np.asarray(ids)
        dists = np.vstack(dists)
        order = np.lexsort((np.broadcast_to(ids[:, None], dists.shape), dists), axis=0)[0]
        return dists.min(axis=0), ids[order]

    d_fl, id_fl = nearest(fl_ids, fl_d)
    d_wb, id_wb = nearest(wb_ids, wb_d)
    got = run001.water_distances().toPandas().set_index("segment_id").loc[terrain["segment_id"]]
    np.testing.assert_allclose(got["dist_flowline"].to_numpy(), d_fl, rtol=0, atol=1e-6)
    np.testing.assert_allclose(got["dist_waterbody"].to_numpy(), d_wb, rtol=0, atol=1e-6)
    assert inside.any()
    # Ids are compared where the runner-up is clearly farther, so rounding
    # in the last digits cannot swap two near-equal features.
    for ids, dists, got_ids, best in ((fl_ids, fl_d, got["flowline_id"], d_fl), (wb_ids, wb_d, got["waterbody_id"], d_wb)):
        second = np.sort(np.vstack(dists), axis=0)[1] if len(ids) > 1 else np.full(len(px), np.inf)
        exact_tie = second == best
        clear = (second - best > 1e-6) | exact_tie
        want = nearest(ids, dists)[1]
        assert clear.mean() > 0.99
        assert (got_ids.to_numpy()[clear] == want[clear]).all()


def test_hexes_and_tiles_in_region_match_all_pairs(run001):
    from roadrisk.operators import hexgrid, raster

    parts = _state_parts(run001)
    for s in (2000.0, 500.0):
        grid = hexgrid.hex_grid(hexgrid.layer_extent(run001.scored_segments()), s)
        flags = hexgrid.hexes_in_region(grid, run001.region(), s).collect()
        h = math.sqrt(3) * s
        for r in flags:
            cx, cy = 1.5 * s * r["i"], h * (r["j"] + (r["i"] % 2) / 2)
            ring = np.array([(cx + s, cy), (cx + s / 2, cy + h / 2), (cx - s / 2, cy + h / 2), (cx - s, cy),
                             (cx - s / 2, cy - h / 2), (cx + s / 2, cy - h / 2), (cx + s, cy)])
            assert _polygon_meets([[ring]], parts) == r["kept"], (s, r["i"], r["j"])
    fps = raster.tile_footprints(run001.raw_dem_tiles()).collect()
    kept = {(r[0], r[1], r[2]) for r in run001.tiles_in_region().collect()}
    for f in fps:
        ring = np.array([(f["xmin"], f["ymin"]), (f["xmax"], f["ymin"]), (f["xmax"], f["ymax"]),
                         (f["xmin"], f["ymax"]), (f["xmin"], f["ymin"])])
        assert _polygon_meets([[ring]], parts) == ((f["scene_id"], f["tile_col"], f["tile_row"]) in kept)
