import random

import numpy as np

from roadrisk.llm import near_dedup

SCHEMA = "doc_id long, text string, id string, bucket string"


def _classes(rows):
    """Classes by comparing all pairs."""
    runs = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := (t or "").split()) else {i} for i, t in rows}
    found = {i: i for i in sorted(runs)}
    for a in sorted(runs):
        for b in runs:
            if a < b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = {i: low if c == high else c for i, c in found.items()}
    return found


def test_classes_match_all_pairs(spark):
    pick = random.Random(5)
    words = lambda n: [str(pick.randrange(5000)) for _ in range(n)]
    base = words(200)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "one  two"), (6, "one two three"), (7, " ".join(words(30_000)))]
    for i in range(150):  # near copies of one text, some of them with too many changes
        copy = list(base)
        for _ in range(pick.choice([1, 2, 3, 12])):
            copy[pick.randrange(len(copy))] = words(1)[0]
        rows.append((100 + i, " ".join(copy)))
    rows += [(300 + i, " ".join(base)) for i in range(50)] + [(400 + i, " ".join(words(60))) for i in range(40)]
    df = spark.createDataFrame([(i, t, "i", "b") for i, t in rows], SCHEMA)
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(df).collect()}
    assert {i: r["class_id"] for i, r in found.items()} == _classes(rows)
    assert all(r["kept"] == (i == r["class_id"]) for i, r in found.items())
    kept = near_dedup.drop_near_duplicates(df)
    assert kept.columns == df.columns and kept.count() == len(set(_classes(rows).values()))


def test_pairs_among_many_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    pick = random.Random(3)
    words = lambda n: [str(pick.randrange(10**6)) for _ in range(n)]
    template, rows = words(434), []
    for i in range(0, 300, 2):  # texts have a similarity of 0.75, and each one of 0.85 to its partner
        own = words(70)
        changed = own[:29] + words(41)
        rows += [(i, " ".join(template + own)), (i + 1, " ".join(template + changed))]
    df = spark.createDataFrame([(i, t, "i", "b") for i, t in rows], SCHEMA)
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(df).collect()}
    assert found == _classes(rows)


def test_pairs_that_differ_in_repeated_lines(spark):
    pick = random.Random(4)
    words = lambda n: [str(pick.randrange(10**6)) for _ in range(n)]
    rows = []
    for i in range(0, 300, 2):
        text = words(109)
        rows += [(i, " ".join(text)), (i + 1, " ".join(text[:14] * 50 + text[14:100] + words(9)))]
    df = spark.createDataFrame([(i, t, "i", "b") for i, t in rows], SCHEMA)
    assert {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(df).collect()} == _classes(rows) == {i: i - i % 2 for i, _ in rows}


def test_registers_agree_with_probability_similarity():
    runs = near_dedup.mix(np.arange(1, 1501, dtype=np.uint64))
    a, b = runs[:1000], runs[250:1250]
    sign = lambda x: near_dedup.first_arrivals(x, np.ones(len(x)), 4000)
    assert abs(np.mean(sign(a) == sign(b)) - 750 / 1250) < 0.03
    heavy = np.ones(1000)
    heavy[:10] = 100.0  # ten runs with half of the weight arrive first half of the time
    assert abs(np.isin(near_dedup.first_arrivals(a, heavy, 4000), a[:10]).mean() - 1000 / 1990) < 0.03


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_rows_and_identifiers(spark):
    """Texts with a shared identifier are told apart; exactly repeated rows leave one."""
    text = lambda start: " ".join(str(n) for n in range(start, start + 60))
    rows = [(1, text(0)), (5, text(0)), (5, text(1000)), (6, text(2000)), (6, text(2000)), (6, text(2000)), (7, text(2000)), (None, text(0)), (None, text(0))]
    df = spark.createDataFrame([(i, t, "i", "b") for i, t in rows], SCHEMA)
    kept = near_dedup.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        [(0, text(0)), (0, text(0)), (1, text(0)), (5, text(1000)), (7, text(2000))]
    )
