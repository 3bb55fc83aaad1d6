"""Segmentation, dense ids, projection and scoring worked cases."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from roadrisk.functions import projection as P
from roadrisk.operators import lines, scoring
from roadrisk.operators.ids import number_rows


def _roads(spark, rows):
    data = [(oid, "residential", [[{"x": float(x), "y": float(y)} for x, y in pts]]) for oid, pts in rows]
    return spark.createDataFrame(data, "osm_id long, highway string, geom array<array<struct<x:double,y:double>>>")


def test_midpoints_worked_line(spark):
    segs = lines.segment_roads(_roads(spark, [(1, [(0, 0), (100, 0), (100, 30)])])).orderBy("segment_id").collect()
    mids = [(round(r["mid_x"], 3), round(r["mid_y"], 3)) for r in segs]
    assert mids == [(16.667, 0.0), (50.0, 0.0), (83.333, 0.0), (100.0, 15.0)]
    assert [r["segment_id"] for r in segs] == [1, 2, 3, 4]


def test_piece_counts(spark):
    rows = [(k, [(0, 0), (length, 0)]) for k, length in enumerate([0.0, 40.0, 80.0, 80.1])]
    segs = lines.segment_roads(_roads(spark, rows))
    counts = {r["osm_id"]: r["count"] for r in segs.groupBy("osm_id").count().collect()}
    assert counts == {0: 1, 1: 1, 2: 2, 3: 3}


def test_ids_follow_osm_part_edge_piece(spark):
    rows = [(k * 7 % 23, [(0, 0), (90, 0), (90, 50)]) for k in range(23)]
    segs = lines.segment_roads(_roads(spark, rows), num_partitions=5).toPandas()
    ordered = segs.sort_values(["osm_id", "part", "edge", "piece"])
    assert list(ordered["segment_id"]) == list(range(1, len(segs) + 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.floats(-500, 500), st.floats(-500, 500)), min_size=2, max_size=6))
def test_pieces_cover_line(spark, pts):
    segs = lines.segment_roads(_roads(spark, [(1, pts)])).toPandas()
    seg_len = ((segs.x2 - segs.x1) ** 2 + (segs.y2 - segs.y1) ** 2) ** 0.5
    total = sum(math.dist(a, b) for a, b in zip(pts[:-1], pts[1:]))
    assert seg_len.sum() == pytest.approx(total, abs=1e-6)
    assert (seg_len <= 40 + 1e-9).all()


def test_number_rows_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    out = number_rows(df, ["k"], "n", num_partitions=6).toPandas().sort_values("k")
    assert list(out["n"]) == list(range(1, 1001))


def test_projection_worked_values(spark):
    df = spark.createDataFrame([(-96.0, 23.0), (-70.0, 44.2)], "lon double, lat double")
    out = P.to_albers_columns(df, "lon", "lat").collect()
    assert (out[0]["x"], out[0]["y"]) == pytest.approx((0.0, 0.0), abs=1e-6)
    assert (out[1]["x"], out[1]["y"]) == pytest.approx((2045951.838, 2638251.994), abs=1e-3)


def test_projection_round_trip_and_reference(spark):
    pts = [(-74.0 + k * 0.37, 41.0 + k * 0.23) for k in range(20)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    fwd = P.to_albers_columns(df, "lon", "lat")
    back = P.to_lonlat_columns(fwd, "x", "y", "lon2", "lat2").collect()
    for r in back:
        assert r["lon2"] == pytest.approx(r["lon"], abs=1e-9)
        assert r["lat2"] == pytest.approx(r["lat"], abs=1e-9)
        bx, by = brute.albers([r["lon"]], [r["lat"]])
        assert r["x"] == pytest.approx(float(bx[0]), abs=1e-6)
        assert r["y"] == pytest.approx(float(by[0]), abs=1e-6)


def _scored(spark, rows):
    df = spark.createDataFrame(rows, "id long, elevation double, slope double, dist_flowline double, dist_waterbody double")
    return {r["id"]: r for r in scoring.score_segments(df).collect()}


def test_terrain_scores(spark):
    out = _scored(spark, [(1, 0.0, 0.0, 5.0, 5.0), (2, 100.0, 10.0, 5.0, 5.0), (3, 500.0, None, 5.0, 5.0)])
    assert (out[1]["score_elevation"], out[1]["score_slope"]) == (1.0, 1.0)
    assert (out[2]["score_elevation"], out[2]["score_slope"]) == (0.0, 0.0)
    assert out[3]["score_elevation"] is None and out[3]["hydro_risk_score"] is None


def test_composite_worked_value(spark):
    df = spark.createDataFrame([(1, 100.0, 200.0, 0.5, 0.75)],
                               "id long, dist_flowline double, dist_waterbody double, score_elevation double, score_slope double")
    r = scoring.composite_score(scoring.proximity_scores(df)).first()
    assert r["hydro_risk_score"] == pytest.approx(42.421883, abs=1e-6)


def test_null_distance_scores_floor(spark):
    out = _scored(spark, [(1, 0.0, 0.0, None, 3000.0), (2, 1.0, 1.0, 0.0, 0.0)])
    assert out[1]["score_flowline"] == 1e-6 and out[1]["score_waterbody"] == 1e-6
    assert out[2]["score_flowline"] == 1.0


def test_zero_range_gives_null_composite(spark):
    out = _scored(spark, [(1, 5.0, 2.0, 1.0, 1.0), (2, 5.0, 2.0, 1.0, 1.0)])
    assert out[1]["score_elevation"] is None and out[1]["hydro_risk_score"] is None
