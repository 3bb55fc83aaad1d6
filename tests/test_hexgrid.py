"""Hexagon grid, assignment, neighbours, fill, percentile, cap and classes."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadrisk.functions import hexagon as hx
from roadrisk.operators import hexgrid, scoring


def test_assign_worked_points(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 3000.0, 1732.0), (3, -3000.0, 1732.0)], "id long, mid_x double, mid_y double")
    out = {r["id"]: (r["i"], r["j"]) for r in hexgrid.assign_hex(pts, 2000.0).collect()}
    assert out == {1: (0, 0), 2: (1, 0), 3: (-1, 0)}


def test_assign_is_nearest_centre(spark):
    rng = np.random.default_rng(3)
    xy = rng.uniform(-20000, 20000, size=(4000, 2))
    pts = spark.createDataFrame([(k, float(x), float(y)) for k, (x, y) in enumerate(xy)], "id long, mid_x double, mid_y double")
    got = {r["id"]: (r["i"], r["j"]) for r in hexgrid.assign_hex(pts, 500.0).collect()}
    s, h = 500.0, math.sqrt(3) * 500.0
    for k, (x, y) in enumerate(xy):
        i, j = got[k]
        cx, cy = 1.5 * s * i, h * (j + (i % 2) / 2)
        best = min(
            math.hypot(x - 1.5 * s * ii, y - h * (jj + (ii % 2) / 2))
            for ii in range(i - 2, i + 3)
            for jj in range(j - 2, j + 3)
        )
        assert math.hypot(x - cx, y - cy) <= best + 1e-9


@pytest.mark.parametrize("distance,count", [(1999.0, 6), (2500.0, 12), (3500.0, 18)])
def test_neighbour_counts(distance, count):
    offs = hx.neighbor_offsets(2000.0, distance)
    assert len(offs[0]) == count and len(offs[1]) == count


def test_neighbour_offsets_symmetric():
    for s, d in ((500.0, 625.0), (2000.0, 2500.0), (2000.0, 3500.0)):
        offs = hx.neighbor_offsets(s, d)
        for parity in (0, 1):
            for di, dj in offs[parity]:
                assert (-di, -dj) in offs[(parity + di) % 2]


def test_grid_ids_follow_i_j_order(spark):
    ext = spark.createDataFrame([(-5300.0, -4100.0, 9100.0, 7700.0)], "xmin double, ymin double, xmax double, ymax double")
    grid = hexgrid.hex_grid(ext, 2000.0)
    ranked = grid.withColumn("rn", F.row_number().over(Window.orderBy("i", "j")))
    assert ranked.where(F.col("rn") != F.col("hex_id")).count() == 0
    s = 2000.0
    i0, i1 = math.ceil((-5300 - s) / (1.5 * s)), math.floor((9100 + s) / (1.5 * s))
    assert grid.agg(F.min("i"), F.max("i")).first() == (i0, i1)


def test_empty_extent_gives_no_grid(spark):
    ext = spark.createDataFrame([(None, None, None, None)], "xmin double, ymin double, xmax double, ymax double")
    assert hexgrid.hex_grid(ext, 2000.0).count() == 0


def test_averages_round_half_to_even(spark):
    rows = [(0, 0, 2.0, 1.0, 1.0, 1.0, 1.0), (0, 0, 3.0, None, 1.0, 1.0, 1.0),
            (1, 0, 3.0, None, None, 1.0, 1.0), (1, 0, 4.0, None, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "i long, j long, hydro_risk_score double, dist_flowline double, dist_waterbody double, elevation double, slope double")
    out = {(r["i"], r["j"]): r for r in hexgrid.hex_averages(df).collect()}
    assert out[(0, 0)]["avg_hydro_risk"] == 2.0
    assert out[(1, 0)]["avg_hydro_risk"] == 4.0
    assert out[(0, 0)]["avg_dist_flowline"] == 1.0
    assert out[(1, 0)]["avg_dist_flowline"] is None
    assert out[(0, 0)]["segments"] == 2


def test_updated_sums_give_the_averages_of_a_new_build(spark):
    rng = np.random.default_rng(8)
    schema = "segment_id long, i long, j long, elevation double, slope double, dist_flowline double, dist_waterbody double"
    rows = [(k, int(rng.integers(0, 4)), 0 if k < 150 else 7, *(None if rng.random() < 0.1 else float(v) for v in rng.uniform(0, 900, 4)))
            for k in range(300)]
    rows += [(300, 9, 9, None, None, None, None), (301, 5, 5, 2000.0, 1.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, schema)
    # Row 301 holds the highest elevation and is alone in its hexagon; it goes, as do all segments of row 7 but a few.
    before, after = df.where("segment_id < 200 or segment_id = 301"), df.where("segment_id between 100 and 300")
    scored = scoring.score_segments(after)
    sums = hexgrid.update_hex_sums(hexgrid.hex_sums(scoring.score_segments(before)), scoring.score_segments(before.where("segment_id < 100 or segment_id = 301")),
                                   scored.where("segment_id >= 200"))
    got = hexgrid.averages_from_sums(sums, scoring.terrain_ranges(after))
    plain = lambda found: sorted(found.select("i", "j", "segments", *hexgrid.AVG_COLUMNS).collect(), key=lambda r: (r["i"], r["j"]))
    assert plain(got) == plain(hexgrid.hex_averages(scored))
    assert sorted(hexgrid.hex_sums(scored).collect()) == sorted(sums.select(*hexgrid.hex_sums(scored).columns).collect())


def test_fill_from_neighbors(spark):
    hexes = spark.createDataFrame(
        [(0, 0, None), (0, 1, 10.0), (1, 0, 15.0), (5, 5, None)], "i long, j long, avg_hydro_risk double"
    )
    nbrs = hexgrid.hex_neighbors(hexes, 2000.0, 2500.0)
    out = {(r["i"], r["j"]): (r["avg_hydro_risk"], r["risk_source"]) for r in hexgrid.fill_from_neighbors(hexes, nbrs).collect()}
    assert out[(0, 0)] == (12.5, "neighbor")
    assert out[(0, 1)] == (10.0, "observed")
    assert out[(5, 5)] == (None, "none")


def test_exact_percentile_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.uniform(0, 100, 777), 1)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "avg_hydro_risk double")
    got = hexgrid.exact_percentile(df, "avg_hydro_risk", 0.99).first()[0]
    assert got == pytest.approx(float(np.percentile(vals, 99)), abs=1e-9)


def test_cap_worked_example(spark):
    df = spark.createDataFrame([(k, v) for k, v in enumerate([10.0, 20.0, 30.0, 100.0, None])], "k long, avg_hydro_risk double")
    p99 = hexgrid.exact_percentile(df, "avg_hydro_risk", 0.99)
    assert p99.first()[0] == pytest.approx(97.9)
    capped = [r["avg_hydro_risk"] for r in hexgrid.cap_at_percentile(df, p99).orderBy("k").collect()]
    assert capped == pytest.approx([10, 20, 30, 97.9, 97.9])
    kept_null = [r["avg_hydro_risk"] for r in hexgrid.cap_at_percentile(df, p99, fill_null=False).orderBy("k").collect()]
    assert kept_null[-1] is None


def test_percentile_of_empty_is_null(spark):
    df = spark.createDataFrame([(None,)], "avg_hydro_risk double")
    assert hexgrid.exact_percentile(df, "avg_hydro_risk", 0.99).first()[0] is None


def test_approx_percentile_within_rank_error(spark):
    rng = np.random.default_rng(9)
    vals = rng.uniform(0, 100, 5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "avg_hydro_risk double")
    got = hexgrid.approx_percentile(df, "avg_hydro_risk", 0.99, 0.01).first()[0]
    srt = np.sort(vals)
    n = len(srt)
    lo, hi = math.floor(0.98 * (n - 1)), math.ceil(1.0 * (n - 1))
    assert got in set(srt[lo: hi + 1])


def test_classify_equal_width(spark):
    df = spark.createDataFrame([(k, v) for k, v in enumerate([0.0, 10.0, 59.0, 60.0, None])], "k long, avg_hydro_risk double")
    out = [r["risk_class"] for r in hexgrid.classify_risk(df).orderBy("k").collect()]
    assert out == [1, 2, 6, 6, None]
    same = spark.createDataFrame([(1, 5.0), (2, 5.0)], "k long, avg_hydro_risk double")
    assert [r["risk_class"] for r in hexgrid.classify_risk(same).collect()] == [1, 1]


def test_iterative_fill_rounds(spark):
    rows = [(i, 0, 8.0 if i == 0 else None) for i in range(0, 8, 2)]
    hexes = spark.createDataFrame(rows, "i long, j long, avg_hydro_risk double")
    nbrs = hexgrid.hex_neighbors(hexes, 2000.0, 2500.0)
    out = {r["i"]: (r["avg_hydro_risk"], r["rounds"]) for r in hexgrid.iterative_fill(hexes, nbrs).collect()}
    assert out == {0: (8.0, 0), 2: (8.0, 1), 4: (8.0, 2), 6: (8.0, 3)}


def test_surface_invariants(run001):
    surface = run001.hex_surface()
    rows = surface.collect()
    assert len({(r["i"], r["j"]) for r in rows}) == len(rows)
    assert all(r["avg_hydro_risk"] is not None for r in rows)
    assert {r["risk_source"] for r in rows} <= {"observed", "neighbor", "none"}


def test_small_hexes_reach_empty_cells(run001):
    surface = run001.hex_surface(500.0, 625.0)
    sources = {r["risk_source"] for r in surface.select("risk_source").distinct().collect()}
    assert "neighbor" in sources
    p99 = max(r["avg_hydro_risk"] for r in surface.collect())
    none_rows = surface.where("risk_source = 'none'").collect()
    assert all(r["avg_hydro_risk"] == pytest.approx(p99) for r in none_rows)
