import hashlib
import re

from roadrisk.llm import exact_dedup

SCHEMA = "doc_id long, text string, head string, salt string"  # extra columns whose names the operator uses itself


def test_groups_match_a_plain_reckoning(spark):
    rows = [(1, "a b"), (2, "ab"), (3, "a  b\n"), (4, None), (5, ""), (6, " \t"), (7, "x" * 50_000), (8, "x " * 50_000), (9, "a b"), (10, "ab"), (10, "ab")]
    rows += [(100 + i, "same text") for i in range(60)]
    df = spark.createDataFrame([(i, t, "h", "s") for i, t in rows], SCHEMA)
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = sorted(
        (i, min(groups[body])[1], len(groups[body]), i == min(groups[body])[1], hashlib.sha256(body.encode()).hexdigest())
        for body in groups for _, i in groups[body]
    )
    assert sorted(tuple(r) for r in exact_dedup.mark_copies(df).collect()) == expected
    kept = exact_dedup.drop_copies(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {row[0] for row in expected if row[3]}


def test_missing_and_repeated_identifiers_keep_their_other_texts(spark):
    rows = [(1, "same"), (None, "same"), (None, "only here"), (None, None), (2, "same"), (2, "also only here")]
    df = spark.createDataFrame([(i, t, "h", "s") for i, t in rows], SCHEMA)
    kept = {(r["doc_id"], r["text"]) for r in exact_dedup.drop_copies(df).collect()}
    assert kept == {(1, "same"), (None, "only here"), (None, None), (2, "also only here")}


def test_empty_table(spark):
    assert exact_dedup.mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0
