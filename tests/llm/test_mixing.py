from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadrisk.llm import mixing
from roadrisk.llm.shared import word_count

SCHEMA = "doc_id long, text string, source string, target string, block string"


def _targets(sizes):
    """Share the total by weight; cap at three times a source's size and share the rest again."""
    names = sorted((n for n in sizes if n is not None)) + ([None] if None in sizes else [])
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    left, free, target = float(sum(sizes.values())), set(names), {}
    while free:
        unit = left / sum(weight[n] for n in free)
        over = {n for n in free if unit * weight[n] > 3 * sizes[n]}
        for n in over or free:
            target[n] = 3.0 * sizes[n] if over else unit * weight[n]
            left -= target[n]
        free -= over or free
    return target


def test_words_taken_follow_the_targets(spark):
    rows = [(i, "w " * (i % 40), "a") for i in range(900)] + [(1000 + i, "v\tw\n" * 20, "b") for i in range(30)]
    rows += [(2000, "one two", "c"), (2001, None, "c"), (2002, "x " * 5000, None), (2003, "", "d")]
    df = spark.createDataFrame([(i, t, s, "t", "b") for i, t, s in rows], SCHEMA)
    found = mixing.words_taken(df).collect()
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    target = _targets(sizes)
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    taken = Counter()
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = mixing.words_taken(df.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_every_stretch_of_the_schedule_is_mixed(spark):
    sizes = spark.createDataFrame([("a", 6000), ("b", 6000), ("c", 6000)], "source string, size long")
    slots = mixing.schedule(mixing.source_targets(sizes)).filter("slot < 600").groupBy("source_no").count().collect()
    assert {r["source_no"]: r["count"] for r in slots} == pytest.approx({1: 100, 2: 200, 3: 300}, abs=3)


def test_mixed_documents_keep_their_columns_and_odd_inputs(spark):
    df = spark.createDataFrame([(i, "a b c", "s", "t", "b") for i in range(20)], SCHEMA)
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns and mixed.count() == 20
    assert mixing.words_taken(df.limit(0)).count() == 0
    assert mixing.words_taken(df.withColumn("text", F.lit(None).cast("string"))).agg(F.sum("taken")).first()[0] == 0


def test_documents_without_identifier_stay_in_the_mix(spark):
    df = spark.createDataFrame([(i, "a b c", "s", "t", "b") for i in range(20)] + [(None, "x", "s", "t", "b"), (None, "y", "s", "t", "b")], SCHEMA)
    assert sorted(r["text"] for r in mixing.mixed_documents(df).filter("doc_id is null").collect()) == ["x", "y"]


def test_word_count(spark):
    texts = [None, "", " ", "a", " a\x0bb\x0c ", "a b c"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(word_count(F.col("t"))).collect()] == [0, 0, 0, 1, 2, 2]


def test_repeated_rows_are_not_multiplied(spark):
    rows = [(i // 2, "a b c", "s", "t", "b") for i in range(40)] + [(100, "a b c d", "s", "t", "b"), (100, "e", "s", "t", "b")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(mixing.mixed_documents(df).collect()) == sorted(df.collect())
