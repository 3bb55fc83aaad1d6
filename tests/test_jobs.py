"""Jobs against their reference SQL, worked geometry cases and stage reuse."""

import duckdb
import pytest
from pyspark.sql import functions as F

from roadrisk.operators import region
from roadrisk.operators.nearest import distance_within, nearest_distance
from roadrisk.plans import jobs, oracles
from roadrisk.plans.pipeline import FloodRiskRun

LAYERS = ["states", "osm_nodes", "osm_ways", "flowlines", "waterbodies", "dem_scenes", "dem_cells"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in LAYERS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    ref = con.sql(oracles.ORACLES[name])
    df = getattr(jobs, name)(spark, path)
    assert df.columns == ref.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(_norm(x) for x in r) for r in ref.fetchall()), key=repr)
    assert got == exp


def _square(spark, key, x0, y0, x1, y1, hole=None):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    rings = [[{"x": float(x), "y": float(y)} for x, y in ring]]
    if hole:
        hx0, hy0, hx1, hy1 = hole
        rings.append([{"x": float(x), "y": float(y)} for x, y in [(hx0, hy0), (hx1, hy0), (hx1, hy1), (hx0, hy1), (hx0, hy0)]])
    return (key, "US-XX", [rings])


STATE_SCHEMA = "adm1_code string, iso_3166_2 string, geom array<array<array<struct<x:double,y:double>>>>"


def test_lines_and_polygons_meeting_square(spark):
    states = spark.createDataFrame([_square(spark, "A", 0, 0, 10, 10)], STATE_SCHEMA)
    reg = region.Region(states, cell=4.0, box_cell=8.0)
    lines = spark.createDataFrame(
        [(1, [[{"x": -5.0, "y": 5.0}, {"x": 15.0, "y": 5.0}]]), (2, [[{"x": 10.0, "y": 10.0}, {"x": 20.0, "y": 20.0}]]),
         (3, [[{"x": 11.0, "y": 0.0}, {"x": 11.0, "y": 10.0}]]), (4, [[{"x": 2.0, "y": 2.0}, {"x": 3.0, "y": 3.0}]])],
        "k long, geom array<array<struct<x:double,y:double>>>",
    )
    assert {r["k"] for r in reg.lines_meeting(lines, "k", "geom").collect()} == {1, 2, 4}
    polys = spark.createDataFrame([_square(spark, "P", -5, -5, 15, 15), _square(spark, "Q", 20, 20, 30, 30)], STATE_SCHEMA)
    assert {r["adm1_code"] for r in reg.polygons_meeting(polys.select("adm1_code", "geom"), "adm1_code", "geom").collect()} == {"P"}


def test_most_lines_are_settled_by_their_first_cell(spark):
    states = spark.createDataFrame([_square(spark, "A", 0, 0, 20, 20)], STATE_SCHEMA)
    reg = region.Region(states, cell=4.0, box_cell=8.0)
    line = lambda *points: [{"x": float(x), "y": float(y)} for x, y in points]
    lines = spark.createDataFrame(
        [(1, [line((6, 6), (7, 7))]), (2, [line((30, 30), (31, 31))]), (3, [line((-10, 6), (30, 6))]), (4, [line((1, 1), (2, 2))]),
         (5, [line((30, 30), (50, 50))]), (6, [line((6, 6), (7, 7)), line((40, 40), (41, 41))]), (7, [[], line((9, 9), (9, 10))]), (None, [line((6, 6), (7, 7))])],
        "k long, geom array<array<struct<x:double,y:double>>>",
    )
    settled = {r["k"]: r["meets"] for r in reg.settle_lines(lines.where("k is not null"), "geom").collect()}
    assert settled == {1: True, 2: False, 3: None, 4: None, 5: None, 6: True, 7: None}
    found = reg.select_lines(lines, "k", "geom")
    assert found.columns == lines.columns
    assert sorted(r["k"] for r in found.collect()) == [1, 3, 4, 6, 7]


def test_distances_worked_cases(spark):
    edges = spark.createDataFrame([(1, 0.0, 0.0, 10.0, 0.0)], "objectid long, x1 double, y1 double, x2 double, y2 double")
    pts = spark.createDataFrame([(1, 5.0, 3.0), (2, 13.0, 4.0), (3, 5.0, 500000.0)], "id long, px double, py double")
    out = {r["id"]: r["dist"] for r in nearest_distance(pts, "id", edges, "objectid").collect()}
    assert out == pytest.approx({1: 3.0, 2: 5.0, 3: 500000.0})
    empty = edges.limit(0)
    assert {r["dist"] for r in nearest_distance(pts, "id", empty).collect()} == {None}
    capped = {r["id"]: r["dist"] for r in distance_within(pts, "id", edges, 2000.0).collect()}
    assert capped[1] == pytest.approx(3.0) and capped[3] is None


def test_inside_waterbody_with_island(spark):
    from roadrisk.plans.pipeline import water_distances

    wb = spark.createDataFrame([(1, 390, 39004, [_square(spark, "x", 0, 0, 10, 10, hole=(4, 4, 6, 6))[2][0]])],
                               "objectid long, ftype int, fcode int, geom array<array<array<struct<x:double,y:double>>>>")
    fl = spark.createDataFrame([], "objectid long, ftype int, fcode int, geom array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame([(1, 2.0, 2.0), (2, 5.0, 5.0), (3, 13.0, 14.0)], "segment_id long, mid_x double, mid_y double")
    out = {r["segment_id"]: (r["dist_flowline"], r["dist_waterbody"]) for r in water_distances(pts, fl, wb, 4.0).collect()}
    assert out[1] == (None, 0.0)
    assert out[2][1] == pytest.approx(1.0)
    assert out[3][1] == pytest.approx(5.0)


def _versions(folder):
    return {p.name: p.stat().st_mtime_ns for p in folder.glob("v-*.json")}


def test_flagship_runs_and_reuses_stages(spark, sf0001, tmp_path):
    run = FloodRiskRun(spark, sf0001, stage_root=str(tmp_path / "stages"))
    n = run.hex_surface().count()
    before = _versions(tmp_path / "stages/analysis/hex_surface_2000_2500")
    # Another setting has a version of its own, and going back finds the first again.
    FloodRiskRun(spark, sf0001, stage_root=str(tmp_path / "stages"), percentile=0.5).hex_surface()
    assert FloodRiskRun(spark, sf0001, stage_root=str(tmp_path / "stages")).hex_surface().count() == n
    after = _versions(tmp_path / "stages/analysis/hex_surface_2000_2500")
    assert len(after) == 2 and before.items() <= after.items()


def test_failed_validation_leaves_no_version(spark, tmp_path):
    from roadrisk.sources.stages import StageStore

    store = StageStore(spark, str(tmp_path))

    def reject(df):
        raise ValueError("bad stage")

    with pytest.raises(ValueError):
        store.write(spark.range(5), "analysis", "t", "one", validate=reject)
    assert store.finished("analysis", "t", "one") is None
    assert store.build("analysis", "t", "one", lambda: spark.range(3)).count() == 3


def test_a_copy_stopped_halfway_is_no_version(spark, tmp_path):
    import shutil
    from pathlib import Path

    from roadrisk.sources.stages import StageStore

    def copied(number: int, files: list) -> StageStore:
        """A store with only the given files of the first one."""
        root = tmp_path / f"copy{number}"
        for file in files:
            target = root / file.relative_to(tmp_path / "first")
            target.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, target)
        return StageStore(spark, str(root))

    first = StageStore(spark, str(tmp_path / "first"))
    written = Path(first.write(spark.range(100).repartition(3), "analysis", "t", "one"))
    files = sorted(x for x in (tmp_path / "first").rglob("*") if x.is_file() and not x.name.endswith(".crc"))
    assert written / "_SUCCESS" in files and len(files) == 5
    for number, missing in enumerate(files):
        store = copied(number, [x for x in files if x != missing])
        assert store.finished("analysis", "t", "one") is None
        assert store.build("analysis", "t", "one", lambda: spark.range(7)).count() == 7
    whole = copied(9, files)
    manifest = Path(whole.manifest("analysis", "t", "one"))
    assert spark.read.parquet(whole.finished("analysis", "t", "one")).count() == 100
    manifest.write_text(manifest.read_text()[:40])
    assert whole.finished("analysis", "t", "one") is None


def test_rerun_after_a_stop(spark, sf0001, tmp_path):
    from pathlib import Path

    run = FloodRiskRun(spark, sf0001, stage_root=str(tmp_path))
    run.publish_states()
    files = Path(run.published_files("state_features"))
    expected = spark.read.text(str(files)).count()
    # What a stop leaves behind: files without a manifest.
    next(files.parent.glob("v-*.json")).rename(files.parent / "lost.json")
    (files / "part-half.txt").write_bytes(b"half")
    again = FloodRiskRun(spark, sf0001, stage_root=str(tmp_path))
    again.publish_states()
    assert spark.read.text(again.published_files("state_features")).count() == expected


def test_full_run_publishes_geojson(spark, sf0001, tmp_path):
    import json

    run = FloodRiskRun(spark, sf0001, stage_root=str(tmp_path / "stages"))
    surface = run.full_run()
    feats = run.publish_hexagons().collect()
    assert len(feats) == surface.count()
    f = json.loads(feats[0]["feature"])
    assert f["geometry"]["type"] == "Polygon" and len(f["geometry"]["coordinates"][0]) == 7
    assert set(f["properties"]) == {"id", "avg_hydro_risk", "avg_dist_flowline", "avg_dist_waterbody", "avg_elevation", "avg_slope", "risk_class"}
    text = spark.read.text(run.published_files("hex_features_2000"))
    assert text.count() == len(feats)
    states = run.publish_states().collect()
    g = json.loads(states[0]["feature"])
    assert g["geometry"]["type"] == "MultiPolygon"
    raw = {r["adm1_code"]: r["geom"] for r in spark.read.parquet(f"{sf0001}/states.parquet").collect()}
    first = raw[states[0]["adm1_code"]][0][0][0]
    lon, lat = g["geometry"]["coordinates"][0][0][0]
    assert lon == pytest.approx(first["x"], abs=1e-9) and lat == pytest.approx(first["y"], abs=1e-9)
    assert run.validation_report().where(F.col("status") == "OK").count() >= 1
