"""Streaming road ingest: out-of-order, repeated and late rows across batches."""

import pyarrow.parquet as pq
import pytest

from roadrisk.operators import osm
from roadrisk.streaming import road_ingest


def _split(src, dst, parts):
    table = pq.read_table(src)
    n = table.num_rows
    dst.mkdir()
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), dst / f"part-{k:03d}.parquet")


def _rows(df):
    return sorted((r["osm_id"], r["highway"], tuple(sorted((r["tags"] or {}).items())),
                   tuple(tuple((round(p["x"], 6), round(p["y"], 6)) for p in part) for part in r["way"])) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_batch_assembly(spark, data_root, tmp_path, folder):
    src = f"{data_root}/{folder}"
    # Ways arrive in more batches than nodes, so many ways precede their nodes.
    _split(f"{src}/osm_nodes.parquet", tmp_path / "nodes", 3)
    _split(f"{src}/osm_ways.parquet", tmp_path / "ways", 5)
    root = str(tmp_path / "stream")
    late = tmp_path / "ways" / "part-004.parquet"
    held_back = late.rename(tmp_path / "late.parquet")
    first = road_ingest.run_road_stream(spark, str(tmp_path / "nodes"), str(tmp_path / "ways"), root, max_files_per_trigger=1)
    assert len([p for p in first.recentProgress if p["numInputRows"]]) > 1
    # A file that arrives between runs is the only one the next run reads.
    held_back.rename(late)
    second = road_ingest.run_road_stream(spark, str(tmp_path / "nodes"), str(tmp_path / "ways"), root, max_files_per_trigger=1)
    assert sum(p["numInputRows"] for p in second.recentProgress) == pq.read_metadata(late).num_rows
    got = road_ingest.streamed_roads(spark, root)
    expected = osm.assemble_roads(spark.read.parquet(f"{src}/osm_nodes.parquet"), spark.read.parquet(f"{src}/osm_ways.parquet"))
    assert _rows(got) == _rows(expected)
    # A restart with no new files changes nothing and repeats nothing.
    road_ingest.run_road_stream(spark, str(tmp_path / "nodes"), str(tmp_path / "ways"), root, max_files_per_trigger=1)
    assert _rows(road_ingest.streamed_roads(spark, root)) == _rows(expected)


def test_a_batch_writes_only_the_parts_it_touches(spark, tmp_path):
    schema = "kind string, id bigint, version int, lon double, lat double, node_ids array<bigint>, tags map<string,string>"
    node = lambda i, version=1, lon=-70.0: ("n", i, version, lon, 44.0 + i / 1000, None, None)
    way = lambda i, nodes, version=1: ("w", i, version, None, None, nodes, {"highway": "track"})
    state = road_ingest.RoadStreamState(spark, str(tmp_path / "state"), span=10)
    batch = lambda epoch, *rows: road_ingest.apply_batch(state, spark.createDataFrame(rows, schema), epoch)
    batch(0, *map(node, range(40)), way(1, [1, 2]), way(12, [11, 35]), way(25, [21, 22]), ("n", None, 1, -70.0, 44.0, None, None))
    _, first = state.committed()
    assert {name: sorted(parts) for name, parts in first.items()} == {"nodes": ["0", "1", "2", "3"], "ways": ["0", "1", "2"], "roads": ["0", "1", "2"]}
    # Node 35 moves, and way 25 loses all but one of its nodes.
    batch(1, node(35, 2, -71.0), way(25, [21], 2))
    epoch, second = state.committed()
    anew = {name: [part for part in first[name] if second[name].get(part) != first[name][part]] for name in first}
    assert epoch == 1 and anew == {"nodes": ["3"], "ways": ["2"], "roads": ["1", "2"]}
    assert "2" not in second["roads"]
    assert sorted(r["osm_id"] for r in state.roads().collect()) == [1, 12]
    # A manifest that a stop cut short does not count, and its epoch is applied again.
    (tmp_path / "state" / "epoch-000000000002.json").write_text('{"nodes": {"0"')
    assert road_ingest.RoadStreamState(spark, state.root, 10).committed() == (1, second)
    batch(2, way(1, [1], 2))
    assert [r["osm_id"] for r in state.roads().collect()] == [12]
    assert state.committed()[0] == 2
