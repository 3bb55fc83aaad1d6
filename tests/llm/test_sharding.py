import zlib
from collections import defaultdict

from roadrisk.llm import sharding

SCHEMA = "doc_id long, text string, size string, range string"


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rows = [(i, "w" * (i * 7 % 90)) for i in range(3000)] + [(9000, None), (9001, ""), (9002, "z" * 4000)]
    rows += [(10_000 + i, "copied text") for i in range(1500)]  # a third of all rows
    df = spark.createDataFrame([(i, t, "s", "r") for i, t in rows], SCHEMA)
    found = sharding.shard_documents(df, 6).collect()
    texts = dict(rows)
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    shards, places = defaultdict(list), defaultdict(set)
    for r in found:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        shards[r["shard"]].append(r)
        places[raw].add(r["shard"])
    sizes = [sum(r["size"] for r in shard) for shard in shards.values()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 2 * 4008 + 0.1 * sum(sizes) / 6
    assert all(sorted(r["slot"] for r in shard) == list(range(len(shard))) for shard in shards.values())
    assert all(len(where) == 1 for raw, where in places.items() if len(raw) < 3)


def test_empty_and_single(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA), 4).count() == 0
    one = sharding.shard_documents(spark.createDataFrame([(1, "a", None, None)], SCHEMA), 4).first()
    assert (one["shard"], one["slot"]) == (0, 0)


def test_written_shards_hold_all_rows(spark, tmp_path):
    df = spark.createDataFrame([(i, f"text {i}", "s", "r") for i in range(50)], SCHEMA)
    sharding.write_shards(df, str(tmp_path / "out"), 3)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 50 and back.select("shard").distinct().count() == 3


def test_written_shards_hold_repeated_rows_once_each(spark, tmp_path):
    rows = [(i % 9, f"text {i % 40}", "s", "r") for i in range(90)] + [(None, None, "s", "r")] * 3 + [(None, "x", "s", "r")]
    df = spark.createDataFrame(rows, SCHEMA)
    sharding.write_shards(df, str(tmp_path / "out"), 5)
    back = spark.read.parquet(str(tmp_path / "out")).select(*df.columns).collect()
    assert sorted(map(str, back)) == sorted(map(str, df.collect()))
