import random

from pyspark.sql import functions as F

from roadrisk.llm import quality

SCHEMA = "doc_id long, text string, length string, label string"


def test_held_out_documents(spark):
    pick = random.Random(4)
    sentence = lambda: " ".join("".join(pick.choices("aeilnorst", k=pick.randint(2, 9))) for _ in range(pick.randint(5, 60))) + "."
    spoil = [str.upper, lambda s: s.replace(" ", " $$ "), lambda s: s[:9] * 20]
    rows = [(i, sentence() if i % 4 else pick.choice(spoil)(sentence()), int(i % 4 > 0)) for i in range(600)]
    df = spark.createDataFrame([(i, t, "l", "b") for i, t, _ in rows] + [(1000, None, None, None), (1001, "", None, None), (1002, "long " * 50_000, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i % 5] + [(1000, None)], "doc_id long, quality int")
    measured = quality.measured_documents(df)
    model = quality.train(measured, labels)
    found = {r["doc_id"]: r["score"] for r in measured.select("doc_id", model.score().alias("score")).collect()}
    assert len(found) == 603 and all(0 <= x <= 1 for x in found.values())
    held_out = [(found[i] >= 0.5) == bool(good) for i, _, good in rows if i % 5 == 0]
    assert sum(held_out) > 0.95 * len(held_out)
    assert 0 < len(model.rules) < 60
    assert quality.measured_documents(df.limit(0)).count() == 0
    constant = quality.train(measured, labels.filter("quality = 1")).score()
    assert measured.select(constant.alias("s")).agg(F.min("s")).first()[0] > 0.99


def test_rules_of_a_printed_tree():
    printed = """RandomForestClassificationModel
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    assert quality.tree_rules(printed, ["a", "b"]) == ["a <= 0.5D", "a <= 0.5D AND b <= 2.0D", "a <= 0.5D AND b > 2.0D", "a > 0.5D"]
