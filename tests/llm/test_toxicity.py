import random

import numpy as np

from roadrisk.llm import toxicity

SCHEMA = "doc_id long, text string, toxic string, score string"


def test_toxic_words_are_found_among_unlabelled_text(spark):
    pick = random.Random(6)
    common = ["".join(pick.choices("aeilnorst", k=pick.randint(2, 7))) for _ in range(800)]
    bad = ["grumblefool", "grumblehead", "nastyish"]  # made up for the test
    rows = []
    for i in range(1500):
        words = [pick.choice(common) for _ in range(pick.randint(10, 80))]
        if i % 8 == 0:
            words[3:3] = pick.sample(bad, 2)
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame([(i, t, "t", "s") for i, t in rows] + [(5000, None, None, None), (5001, "", None, None), (5002, "la " * 50_000, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 1500) if i % 3], "doc_id long, toxic int")
    model = toxicity.train(df, labels)
    found = {r["doc_id"]: r["s"] for r in df.select("doc_id", model.score(df["text"]).alias("s")).collect()}
    assert all(0 <= x <= 1 for x in found.values()) and found[5000] == found[5001] < toxicity.THRESHOLD
    assert sum((found[i] >= toxicity.THRESHOLD) == (i % 8 == 0) for i in range(1500)) > 1480
    kept = toxicity.drop_toxic(df, labels)
    assert kept.columns == df.columns and 1290 < kept.count() < 1335


def test_without_known_examples_nothing_is_toxic(spark):
    df = spark.createDataFrame([(1, "a", None, None)], SCHEMA)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(df, labels).count() == 1
    assert toxicity.drop_toxic(df.limit(0), labels.limit(0)).count() == 0


def test_prior_corrects_for_toxic_documents_among_the_unlabelled():
    # Feature 0 marks toxic documents, which are also a fifth of the unlabelled ones.
    weights, intercept = toxicity.fit_positive_unlabelled([[0]] * 50, [[0]] * 20 + [[1]] * 80, 2, prior=0.2)
    score = 1 / (1 + np.exp(-(weights + intercept)))
    assert score[0] > 0.9 and score[1] < 0.1
