"""Raster operators: warp, slope, clip and sampling."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from roadrisk.operators import raster
from roadrisk.operators.region import Region


def test_warp_matches_numpy_bilinear(spark, sf001, run001):
    scenes = spark.read.parquet(f"{sf001}/dem_scenes.parquet").toPandas()
    cells = spark.read.parquet(f"{sf001}/dem_cells.parquet").toPandas()
    got = run001.warped_cells().toPandas()
    for _, sc in scenes.iterrows():
        sid = sc["scene_id"]
        grid = np.full((sc["height"], sc["width"]), np.nan)
        c = cells[cells.scene_id == sid]
        vals = c["value"].astype(float).to_numpy()
        vals[vals == sc["nodata"]] = np.nan
        grid[c["row"].to_numpy(), c["col"].to_numpy()] = vals
        lon0, lon1 = sc["x0"] + 0.5 * sc["dx"], sc["x0"] + (sc["width"] - 0.5) * sc["dx"]
        lat0, lat1 = sc["y0"] + (sc["height"] - 0.5) * sc["dy"], sc["y0"] + 0.5 * sc["dy"]
        cx, cy = brute.albers([lon0, lon1, lon0, lon1], [lat0, lat0, lat1, lat1])
        tc = np.arange(math.floor(cx.min() / 30) - 3, math.floor(cx.max() / 30) + 4)
        tr = np.arange(math.floor(-cy.max() / 30) - 3, math.floor(-cy.min() / 30) + 4)
        TC, TR = np.meshgrid(tc, tr)
        lon, lat = brute.inverse_albers(TC * 30 + 15.0, -TR * 30 - 15.0)
        keep = (lon >= lon0) & (lon <= lon1) & (lat >= lat0) & (lat <= lat1)
        fc = (lon - sc["x0"]) / sc["dx"] - 0.5
        fr = (lat - sc["y0"]) / sc["dy"] - 0.5
        c0, r0 = np.floor(fc).astype(int), np.floor(fr).astype(int)
        wx, wy = fc - c0, fr - r0
        num = np.zeros_like(fc)
        den = np.zeros_like(fc)
        for dc, dr, w in ((0, 0, (1 - wx) * (1 - wy)), (1, 0, wx * (1 - wy)), (0, 1, (1 - wx) * wy), (1, 1, wx * wy)):
            cc, rr = c0 + dc, r0 + dr
            ok = keep & (cc >= 0) & (cc < sc["width"]) & (rr >= 0) & (rr < sc["height"])
            v = np.full(fc.shape, np.nan)
            v[ok] = grid[rr[ok], cc[ok]]
            valid = ~np.isnan(v)
            num += np.where(valid, w * np.nan_to_num(v), 0)
            den += np.where(valid, w, 0)
        with np.errstate(invalid="ignore", divide="ignore"):
            ref = np.where(den > 0, num / den, np.nan).astype(np.float32)
        exp = pd.DataFrame({"tcol": TC[keep], "trow": TR[keep], "ref": ref[keep]})
        mine = got[got.scene_id == sid]
        merged = exp.merge(mine, on=["tcol", "trow"], how="outer", indicator=True)
        assert (merged["_merge"] == "both").all(), merged[merged["_merge"] != "both"].head()
        a = merged["ref"].to_numpy(dtype=float)
        b = merged["value"].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b))
        np.testing.assert_allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=0, atol=1e-3)


def _tiles(spark, cells):
    """Tiles from (scene_id, tile_col, tile_row, tcol, trow, value) rows."""
    tiles = defaultdict(dict)
    for scene, tile_col, tile_row, tcol, trow, value in cells:
        tiles[scene, tile_col, tile_row][trow, tcol] = value
    rows = []
    for keys, held in tiles.items():
        (north, south), (west, east) = [(min(places), max(places)) for places in zip(*held)]
        values = [held.get((r, c), math.nan) for r in range(north, south + 1) for c in range(west, east + 1)]
        rows.append((*keys, west, east, north, south, len(held), values))
    return spark.createDataFrame(rows, raster.TILE_SCHEMA)


def _plane(width=6, height=6):
    return [(1, 0, 0, c, r, float(3 * c)) for r in range(height) for c in range(width)]


def _slopes(tiles):
    return {(r["tcol"], r["trow"]): r["slope"] for r in raster.raster_cells(raster.slope_tiles(tiles), "slope").collect()}


def test_horn_slope_plane_inside_and_edges(spark):
    out = _slopes(_tiles(spark, _plane()))
    assert out[(2, 2)] == pytest.approx(5.710593, abs=1e-5)
    assert out[(0, 2)] == pytest.approx(2.862405, abs=1e-5)
    assert out[(2, 0)] == pytest.approx(4.289153, abs=1e-5)


def test_horn_slope_null_centre_and_neighbours(spark):
    rows = [(1, 0, 0, c, r, None if (c, r) == (1, 1) else float(3 * c)) for r in range(3) for c in range(3)]
    out = _slopes(_tiles(spark, rows))
    assert out[(1, 1)] is None
    assert out[(0, 0)] is not None


def test_slope_matches_numpy_per_tile(run001):
    elev = run001.clipped_cells().toPandas()
    slope = run001.slope_cells().toPandas().merge(elev, on=["scene_id", "tile_col", "tile_row", "tcol", "trow"])
    for key, g in slope.groupby(["scene_id", "tile_col", "tile_row"]):
        c0, r0 = g.tcol.min(), g.trow.min()
        w, h = g.tcol.max() - c0 + 1, g.trow.max() - r0 + 1
        z = np.full((h + 2, w + 2), np.nan)
        z[g.trow - r0 + 1, g.tcol - c0 + 1] = g.value.astype(float)
        for _, row in g.sample(min(len(g), 300), random_state=1).iterrows():
            rr, cc = int(row.trow - r0 + 1), int(row.tcol - c0 + 1)
            e = z[rr, cc]
            win = z[rr - 1: rr + 2, cc - 1: cc + 2].copy()
            if np.isnan(e):
                assert pd.isna(row.slope)
                continue
            win[np.isnan(win)] = e
            (a, b, c), (d, _, f), (gg, hh, i) = win
            gx = ((c + 2 * f + i) - (a + 2 * d + gg)) / 240
            gy = ((gg + 2 * hh + i) - (a + 2 * b + c)) / 240
            ref = np.float32(math.degrees(math.atan(math.hypot(gx, gy))))
            assert row.slope == pytest.approx(float(ref), abs=1e-4), key


def test_sampling_prefers_valid_lowest_scene(spark):
    tiles = _tiles(
        spark,
        [(0, 0, 0, 10, 20, None), (1, 0, 0, 10, 20, 7.0), (0, 0, 0, 11, 20, None), (2, 0, 0, 12, 20, 4.0), (1, 0, 0, 12, 20, 5.0),
         (3, 0, 0, 98, 20, 1.0), (3, 0, 0, 100, 20, 1.0)],
    )
    pts = spark.createDataFrame(
        [(1, 10 * 30 + 5.0, -20 * 30 - 5.0), (2, 11 * 30 + 5.0, -20 * 30 - 5.0),
         (3, 12 * 30 + 5.0, -20 * 30 - 5.0), (4, 99 * 30 + 5.0, -20 * 30 - 5.0)],
        "segment_id long, mid_x double, mid_y double",
    )
    rows = raster.sample_tiles(pts, elevation=tiles, slope=raster.slope_tiles(tiles)).collect()
    assert {r["segment_id"]: r["elevation"] for r in rows} == {1: 7.0, 2: None, 3: 5.0}
    assert {r["segment_id"]: r["slope"] for r in rows} == {1: 0.0, 2: None, 3: 0.0}


def test_slopes_are_flattened_at_seams_and_gaps(spark):
    rows = [(5, c // 4, r // 4, 100 + c, 40 + r, float(3 * c)) for r in range(5) for c in range(7) if (c, r) != (0, 0)]
    slope = _slopes(_tiles(spark, rows))
    assert len(slope) == 34 and (100, 40) not in slope
    whole = math.degrees(math.atan(3 / 30))
    assert slope[(101, 42)] == pytest.approx(whole, abs=1e-5)
    # The last column of a tile has no neighbour to the east, so it rises half as much.
    assert slope[(103, 41)] == pytest.approx(math.degrees(math.atan(3 / 60)), abs=1e-5)
    assert slope[(105, 41)] == pytest.approx(whole, abs=1e-5)


def _scene(spark, width, height, step, scene_id=1):
    columns = "scene_id long, x0 double, y0 double, dx double, dy double, width int, height int, nodata double"
    return spark.createDataFrame([(scene_id, -77.0, 43.0, step, -step, width, height, -999999.0)], columns)


def _cells(spark, cells):
    return spark.createDataFrame(cells, "scene_id long, col int, row int, value float")


def test_small_tiles_hold_the_same_cells_with_exact_footprints(spark, monkeypatch):
    """Blocks and tiles far smaller than a scene change no value, and each footprint is the box of its cells."""
    values = [(1, c, r, float(c * c + 7 * r)) for r in range(40) for c in range(50) if (c * r) % 11]
    scenes, cells = _scene(spark, 50, 40, 1 / 3600), _cells(spark, values)
    whole = {(r["tcol"], r["trow"]): r["value"] for r in raster.raster_cells(raster.warp_tiles(cells, scenes)).collect()}
    monkeypatch.setattr(raster, "BLOCK", 9)
    tiles = raster.warp_tiles(cells, scenes, size=16)
    west, north = min(c for c, _ in whole), min(r for _, r in whole)
    boxes = defaultdict(list)
    found = raster.raster_cells(tiles).collect()
    assert {(r["tcol"], r["trow"]): r["value"] for r in found} == pytest.approx(whole, abs=1e-3)
    assert len(found) == len(whole)
    for c, r in whole:
        boxes[(c - west) // 16, (r - north) // 16].append((c, r))
    footprints = {(t["tile_col"], t["tile_row"]): t for t in raster.tile_footprints(tiles).collect()}
    assert footprints.keys() == boxes.keys()
    for key, held in boxes.items():
        cols, rows = zip(*held)
        box = (min(cols) * 30, -max(rows) * 30 - 30, max(cols) * 30 + 30, -min(rows) * 30, len(held))
        assert tuple(footprints[key][name] for name in ("xmin", "ymin", "xmax", "ymax", "cells")) == box


def test_warp_of_odd_scenes(spark):
    scenes = _scene(spark, 6, 5, 1 / 3600)
    full = [(1, c, r, 8.0) for r in range(5) for c in range(6)]
    values = lambda cells, heads=scenes: [r["value"] for r in raster.raster_cells(raster.warp_tiles(_cells(spark, cells), heads)).collect()]
    expected = values(full)
    assert expected and set(expected) == {8.0}
    # Repeated rows, cells outside the scene and cells of unknown scenes change nothing.
    assert values(full * 2 + [(1, 77, 0, 5.0), (1, -1, 0, 5.0), (9, 0, 0, 5.0), (None, 0, 0, 5.0)], scenes.union(scenes)) == expected
    # A scene without a single value still has its cells.
    assert values([(1, 2, 2, -999999.0), (1, 3, 2, None)]) == [None] * len(expected)
    assert values([]) == [None] * len(expected)
    assert values(full, scenes.limit(0)) == []
    # A source much coarser than the lattice is cut into small blocks.
    coarse = values([(1, c, r, 8.0) for r in range(3) for c in range(3)], _scene(spark, 3, 3, 0.05))
    assert len(coarse) > 80_000 and set(coarse) == {8.0}


def test_clip_keeps_centres_on_the_border(spark):
    """A square whose sides run through cell centres, with a hole, and a triangle that touches one centre."""
    square = [(45.0, -165.0), (165.0, -165.0), (165.0, -45.0), (45.0, -45.0), (45.0, -165.0)]
    hole = [(80.0, -130.0), (130.0, -130.0), (130.0, -80.0), (80.0, -80.0), (80.0, -130.0)]
    triangle = [(225.0, -105.0), (240.0, -160.0), (210.0, -160.0), (225.0, -105.0)]
    point = "struct<x:double,y:double>"
    states = spark.createDataFrame(
        [("A", "US-A", [[square, hole]]), ("B", "US-B", [[triangle]])], f"adm1_code string, iso_3166_2 string, geom array<array<array<{point}>>>"
    )
    tiles = _tiles(spark, [(1, 0, 0, c, r, 1.0) for r in range(8) for c in range(10)])
    clipped = raster.raster_cells(raster.clip_tiles(tiles, tiles, Region(states, cell=100.0))).collect()
    # Centres from x = 45 to 225 and y = -45 to -135 or -165 lie in the bounding box.
    assert {(r["tcol"], r["trow"]) for r in clipped} == {(c, r) for c in range(1, 8) for r in range(1, 6)}
    inside = {(c, r) for c in range(1, 6) for r in range(1, 6)} - {(3, 3)} | {(7, 3), (7, 4)}
    assert {(r["tcol"], r["trow"]) for r in clipped if r["value"] is not None} == inside


def test_clip_masks_outside_region(run001):
    import brute as b

    parts = []
    for r in run001.raw_states().collect():
        for part in r["geom"]:
            parts.append(b.rings_to_edges([np.array([[p["x"], p["y"]] for p in ring]) for ring in part]))
    clipped = run001.clipped_cells().toPandas()
    px = clipped.tcol.to_numpy() * 30 + 15.0
    py = -clipped.trow.to_numpy() * 30 - 15.0
    inside = np.zeros(len(px), dtype=bool)
    for e in parts:
        inside |= b.inside_even_odd(px, py, e)
    warped = run001.warped_cells().toPandas().rename(columns={"value": "orig"})
    m = clipped.merge(warped[["scene_id", "tcol", "trow", "orig"]], on=["scene_id", "tcol", "trow"])
    exp = np.where(inside, m.orig.to_numpy(dtype=float), np.nan)
    got = m.value.to_numpy(dtype=float)
    assert np.array_equal(np.isnan(exp), np.isnan(got))
    assert (~inside).any() and inside.any()


def test_terrain_drops_off_raster_segments(run001):
    seg = run001.road_segments().count()
    ter = run001.road_terrain()
    assert 0 < ter.count() < seg
    assert ter.groupBy("segment_id").count().where("count > 1").count() == 0
    assert ter.where(F.col("elevation").isNull()).count() < ter.count()
