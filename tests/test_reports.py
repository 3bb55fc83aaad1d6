"""Reports against pandas / NumPy recomputations from the stage tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from roadrisk.operators import hexgrid
from roadrisk.operators.nearest import nearest_distance
from roadrisk.plans import reports
from roadrisk.plans.pipeline import water_edges


def _frames(run):
    scored = run.scored_segments().toPandas()
    segs = run.road_segments().toPandas()
    segs["length_m"] = np.hypot(segs.x2 - segs.x1, segs.y2 - segs.y1)
    return scored, segs


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_rollups_match_pandas(run001):
    scored, segs = _frames(run001)
    df = scored.merge(segs[["segment_id", "length_m"]], on="segment_id")
    got = reports.road_risk_rollup(run001.scored_segments(), run001.road_segments()).toPandas().set_index("osm_id")
    exp = df.groupby("osm_id").agg(segments=("segment_id", "size"), length_m=("length_m", "sum"),
                                   mean_risk=("hydro_risk_score", "mean"), max_risk=("hydro_risk_score", "max"),
                                   min_dist_flowline=("dist_flowline", "min"))
    assert set(got.index) == set(exp.index)
    for oid, row in exp.iterrows():
        g = got.loc[oid]
        assert g.segments == row.segments
        assert _close(g.length_m, row.length_m) and _close(g.mean_risk, row.mean_risk) and _close(g.max_risk, row.max_risk)

    by_hw = reports.segment_risk_by_highway(run001.scored_segments(), run001.road_segments()).toPandas()
    exp_hw = df.groupby("highway", dropna=False).agg(segments=("segment_id", "size"), scored=("hydro_risk_score", "count"))
    assert sorted(by_hw.segments) == sorted(exp_hw.segments)
    assert by_hw.scored.sum() == exp_hw.scored.sum()


def test_top_and_low_points(run001):
    scored, _ = _frames(run001)
    top = reports.top_risk_segments(run001.scored_segments(), 25).toPandas()
    exp = scored.dropna(subset=["hydro_risk_score"]).sort_values(["hydro_risk_score", "segment_id"], ascending=[False, True]).head(25)
    assert list(top.segment_id) == list(exp.segment_id) and list(top["rank"]) == list(range(1, 26))
    low = reports.road_low_points(run001.scored_segments()).toPandas().set_index("osm_id")
    withe = scored.dropna(subset=["elevation"])
    for oid, g in withe.groupby("osm_id"):
        best = g.sort_values(["elevation", "segment_id"]).iloc[0]
        assert low.loc[oid].segment_id == best.segment_id
        assert low.loc[oid].relief == pytest.approx(g.elevation.max() - g.elevation.min())
    assert len(low) == withe.osm_id.nunique()


def test_hex_reports_match_pandas(run001):
    scored, segs = _frames(run001)
    s, h = 2000.0, math.sqrt(3) * 2000.0
    placed = hexgrid.assign_hex(run001.scored_segments()).select("segment_id", "i", "j").toPandas()
    df = scored.merge(placed, on="segment_id").merge(segs[["segment_id", "length_m"]], on="segment_id")
    rip = reports.hex_riparian_road_length(run001.scored_segments(), run001.road_segments()).toPandas().set_index(["i", "j"])
    for key, g in df.groupby(["i", "j"]):
        near = g.loc[g.dist_flowline <= 100, "length_m"].sum()
        assert rip.loc[key].road_length_m == pytest.approx(g.length_m.sum())
        assert rip.loc[key].near_length_m == pytest.approx(near)
    byh = reports.hex_risk_by_highway(run001.scored_segments()).toPandas()
    assert byh.segments.sum() == len(scored)
    assert len(byh) == df.groupby(["i", "j", "highway"], dropna=False).ngroups


def test_state_assignment_matches_numpy(run001):
    segs = run001.road_segments().select("segment_id", "highway", "mid_x", "mid_y", "x1", "y1", "x2", "y2").toPandas()
    states = run001.raw_states().collect()
    owner = pd.Series([None] * len(segs), dtype=object)
    for r in sorted(states, key=lambda r: r["iso_3166_2"], reverse=True):
        inside = np.zeros(len(segs), dtype=bool)
        for part in r["geom"]:
            e = brute.rings_to_edges([np.array([[p["x"], p["y"]] for p in ring]) for ring in part])
            inside |= brute.inside_even_odd(segs.mid_x.to_numpy(), segs.mid_y.to_numpy(), e)
        owner[inside] = r["iso_3166_2"]
    segs["iso"] = owner.to_numpy()
    got = reports.road_length_by_state(run001.road_segments(), run001.region()).toPandas()
    exp = segs.dropna(subset=["iso"]).groupby(["iso", "highway"], dropna=False).size()
    assert got.segments.sum() == exp.sum()
    summary = reports.state_risk_summary(run001.scored_segments(), run001.raw_states(), run001.region()).toPandas()
    assert len(summary) == len(states)


def test_crossings_match_numpy(run001):
    got = reports.road_stream_crossings(run001.prep_roads(), run001.prep_flowlines()).toPandas()
    roads = run001.prep_roads().collect()
    fls = run001.prep_flowlines().collect()
    exp = {}
    for f in fls:
        fe = brute.rings_to_edges([np.array([[p["x"], p["y"]] for p in part]).reshape(-1, 2) for part in f["geom"]])
        for r in roads:
            re_ = brute.rings_to_edges([np.array([[p["x"], p["y"]] for p in part]) for part in r["geom"]])
            if brute.segments_meet_any(re_, fe):
                exp[(r["osm_id"], f["objectid"])] = True
    assert set(zip(got.osm_id, got.objectid)) == set(exp)
    assert (got.crossings >= 1).all()


def test_scene_conflicts_match_pandas(run001):
    cells = run001.warped_cells().toPandas()
    got = reports.scene_overlap_conflicts(run001.warped_cells()).toPandas().set_index(["tcol", "trow"])
    rows = []
    for key, g in cells.groupby(["tcol", "trow"]):
        if len(g) < 2:
            continue
        v = g.value.dropna().astype(float)
        mixed = 0 < len(v) < len(g)
        spread = len(v) > 0 and v.max() - v.min() > 0.01
        if mixed or spread:
            rows.append(key)
    assert set(got.index) == set(rows)


def test_exposures(run001):
    # Each layer searched on its own gives the stored distances and features.
    points = run001.road_terrain().select("segment_id", F.col("mid_x").alias("px"), F.col("mid_y").alias("py"))
    streams, shores = water_edges(run001.prep_flowlines(), run001.prep_waterbodies())
    dist = run001.water_distances().toPandas().set_index("segment_id")
    stream = nearest_distance(points, "segment_id", streams, "objectid", "d", "oid").toPandas().set_index("segment_id")
    assert np.allclose(stream.d, dist.loc[stream.index].dist_flowline)
    assert (stream.oid == dist.loc[stream.index].flowline_id).all()
    shore = nearest_distance(points, "segment_id", shores, "objectid", "d", "oid").toPandas().set_index("segment_id")
    stored = dist.loc[shore.index]
    outside = stored.dist_waterbody > 0
    assert np.allclose(shore.d[outside], stored.dist_waterbody[outside])
    assert (shore.oid[outside] == stored.waterbody_id[outside]).all()
    exp = reports.flowline_road_exposure(
        run001.water_distances().select("segment_id", F.col("flowline_id").alias("objectid"), "dist_flowline"), run001.road_segments()
    ).toPandas()
    assert exp.segments.sum() == (dist.dist_flowline <= 100).sum()
    wb_exp = reports.waterbody_road_exposure(
        run001.water_distances().select("segment_id", F.col("waterbody_id").alias("objectid"), "dist_waterbody"),
        run001.road_segments(),
    ).toPandas()
    assert wb_exp.segments.sum() == (dist.dist_waterbody <= 50).sum()
    assert wb_exp.inside.sum() == (dist.dist_waterbody == 0).sum()


def test_capped_distances(spark, sf001, run001):
    from roadrisk.plans import jobs

    capped = jobs.capped_water_distances(spark, sf001).toPandas().set_index("segment_id")
    exact = run001.water_distances().toPandas().set_index("segment_id").loc[capped.index]
    for col in ("dist_flowline", "dist_waterbody"):
        near = exact[col] <= 2000
        assert np.allclose(capped.loc[near, col], exact.loc[near, col], atol=1e-9)
        far = capped.loc[~near, col]
        assert (far.isna() | (far > 2000)).all()


def test_highway_profile_keeps_variants(spark):
    # Made-up OSM rows: dirty highway values, a NULL tag map, a repeated node reference.
    nodes = spark.createDataFrame(
        [(1, -71.0, 43.0, 1), (2, -71.001, 43.0, 1), (3, -71.002, 43.0, 1), (3, -71.5, 43.5, 0)],
        "node_id long, lon double, lat double, version int")
    ways = spark.createDataFrame(
        [(10, [1, 2], {"highway": "Residential"}, 1), (11, [2, 3], {"highway": "residential "}, 1),
         (12, [1, 1, 2], None, 1), (13, [1, 99], {"highway": "track"}, 1)],
        "way_id long, node_ids array<long>, tags map<string,string>, version int")
    from roadrisk.operators import osm

    roads = osm.assemble_roads(nodes, ways)
    prof = {r["highway"]: r for r in reports.highway_value_profile(roads).collect()}
    assert set(prof) == {"Residential", "residential ", None}
    assert prof["Residential"]["normalized"] == "residential" == prof["residential "]["normalized"]
    assert prof[None]["vertices"] == 3
