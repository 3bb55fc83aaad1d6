"""Loading a delivery of source files: GeoJSON by basin and one elevation file per scene."""

import json

import pytest

from roadrisk.functions.projection import project_lines
from roadrisk.plans.delivery import DeliveryRun, load_delivery

SCENE = "scene_id long, file_name string, srid int, x0 double, y0 double, dx double, dy double, width int, height int, nodata double, col int, row int, value float"


def feature(objectid, basin, kind, coordinates):
    geometry = kind and {"type": kind, "coordinates": coordinates}
    return json.dumps({"type": "Feature", "geometry": geometry, "properties": {"objectid": objectid, "ftype": 460, "fcode": 46006, "vpuid": basin}})


def test_files_are_appended_and_reported(spark, tmp_path):
    # Made-up features and scenes for the test.
    line, ring = [[-71.0, 43.0, 5.0], [-71.1, 43.1, 0.0]], [[-71, 43], [-70.9, 43], [-70.9, 43.1], [-71, 43]]
    files = {
        "flowlines/a/one.json": [feature(1, "0101", "LineString", line), feature(2, "0101", None, None)],
        "flowlines/a/two.json": [feature(1, "0101", "LineString", line), feature(3, "0101", "MultiLineString", [line, line[::-1]])],
        "flowlines/b.json": [feature(4, "02", None, None)],
        "waterbodies/b.json": [feature(9, "02", "Polygon", [ring])],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    for scene in (1, 2):
        cells = [(scene, f"{scene}.tif", 4269, -71.0, 43.0, 1 / 3600, -1 / 3600, 9, 9, -1.0, c, r, -1.0 if scene == 2 else 7.0) for c in range(9) for r in range(9)]
        spark.createDataFrame(cells, SCENE).coalesce(1).write.parquet(str(tmp_path / f"elevation/{scene}"))

    run = DeliveryRun(spark, str(tmp_path), *[str(tmp_path / x) for x in ("flowlines", "waterbodies", "elevation")], stage_root=str(tmp_path / "stages"))
    report = {(r["layer"], r["source"]): r for r in load_delivery(run).collect()}
    count = lambda *key: (report[key]["loaded"], report[key]["empty"])
    assert report.keys() == {("flowlines", "0101"), ("flowlines", "02"), ("waterbodies", "02"), ("elevation", "1"), ("elevation", "2")}
    assert count("flowlines", "0101") == (3, 1) and count("flowlines", "02") == (1, 1) and count("waterbodies", "02") == (1, 0)
    assert report["flowlines", "02"]["xmin"] is None
    ends = spark.createDataFrame([([[(-71.0, 43.0), (-71.1, 43.1)]],)], "g array<array<struct<x:double,y:double>>>").select(project_lines("g")).first()[0][0]
    found = report["flowlines", "0101"]
    assert [found[x] for x in ("xmin", "ymin", "xmax", "ymax")] == pytest.approx([f(p[a] for p in ends) for f in (min, max) for a in ("x", "y")])
    cells = run.warped_cells()
    assert count("elevation", "1") == (cells.where("scene_id = 1").count(), 0)
    assert count("elevation", "2") == (cells.where("scene_id = 2").count(),) * 2
    assert cells.where("scene_id = 1").select("value").distinct().first()[0] == pytest.approx(7)
    assert {r["source_file"].split("/")[-1] for r in run.raw("flowlines").collect()} == {"one.json", "two.json", "b.json"}
