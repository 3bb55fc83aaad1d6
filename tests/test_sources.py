"""Vector and raster loaders, GeoJSON round trip and reprojection."""

import json

import pytest

from roadrisk.functions.projection import reproject_layer
from roadrisk.operators.lines import segment_midpoints
from roadrisk.operators.region import select_regions
from roadrisk.sources import geojson
from roadrisk.sources.vector import load_vector_layer


def test_geojson_lines_and_polygons_load(spark, tmp_path):
    # Made-up features for the test.
    feats = [
        {"type": "Feature", "properties": {"name": "a", "ftype": 460},
         "geometry": {"type": "LineString", "coordinates": [[-71.0, 43.0, 5.0], [-71.1, 43.1, 0.0]]}},
        {"type": "Feature", "properties": {"name": "b", "ftype": 558},
         "geometry": {"type": "MultiLineString", "coordinates": [[[-71.0, 43.0], [-71.2, 43.0]], [[-70.0, 44.0], [-70.1, 44.0]]]}},
    ]
    (tmp_path / "l.json").write_text("\n".join(json.dumps(f) for f in feats))
    df = load_vector_layer(spark, str(tmp_path / "l.json"), "lines", fmt="geojson",
                           properties={"name": "string", "ftype": "int"}, to_albers=False)
    rows = {r["name"]: r for r in df.collect()}
    assert len(rows["a"]["geom"]) == 1 and len(rows["b"]["geom"]) == 2
    assert rows["a"]["geom"][0][1]["x"] == -71.1 and rows["a"]["ftype"] == 460
    polys = [{"type": "Feature", "properties": {"name": "p"},
              "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}}]
    (tmp_path / "p.json").write_text(json.dumps(polys[0]))
    p = load_vector_layer(spark, str(tmp_path / "p.json"), "polygons", fmt="geojson", properties={"name": "string"},
                          to_albers=False).first()
    assert len(p["geom"]) == 1 and len(p["geom"][0][0]) == 4


def test_state_geojson_round_trip(spark, sf0001, tmp_path):
    states = select_regions(spark.read.parquet(f"{sf0001}/states.parquet"), ["US-VT", "US-MA"])
    albers = reproject_layer(states, "geom", "polygons")
    feats = geojson.state_features(albers)
    feats.select("feature").write.text(str(tmp_path / "out"))
    back = load_vector_layer(spark, str(tmp_path / "out"), "polygons", fmt="geojson",
                             properties={"name": "string"}, to_albers=False)
    orig = {r["name"]: r["geom"] for r in states.collect()}
    got = {r["name"]: r["geom"] for r in back.collect()}
    assert set(got) == set(orig)
    for name, g in got.items():
        o = orig[name]
        assert [len(r) for part in g for r in part] == [len(r) for part in o for r in part]
        assert g[0][0][5]["x"] == pytest.approx(o[0][0][5]["x"], abs=1e-9)
        assert g[0][0][5]["y"] == pytest.approx(o[0][0][5]["y"], abs=1e-9)


def test_segment_midpoints_fraction(spark):
    df = spark.createDataFrame([(0.0, 0.0, 10.0, 20.0)], "x1 double, y1 double, x2 double, y2 double")
    r = segment_midpoints(df, 0.25).first()
    assert (r["mid_x"], r["mid_y"]) == (2.5, 5.0)
