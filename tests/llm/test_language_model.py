import math
import random
from collections import Counter

import pytest

from roadrisk.llm import blocks, language_model

SCHEMA = "doc_id long, text string, block string, part string"


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counts(spark, order, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", (2000, 2000))
    monkeypatch.setattr(blocks, "PART_BYTES", (5000, 5000))
    pick = random.Random(order)
    rows = [(i, " ".join(pick.choice("a b c d e f the of".split()) for _ in range(pick.randrange(60)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "once"), (503, "the " * 3000), (504, "the of the of")]
    df = spark.createDataFrame([(i, t, "b", "p") for i, t in rows], SCHEMA)
    words = {i: (t or "").split() for i, t in rows}
    counts = Counter(tuple(w[j : j + n]) for w in words.values() for n in range(1, order + 1) for j in range(len(w) - n + 1))
    total = sum(len(w) for w in words.values())

    def score(ngram):
        if len(ngram) == 1:
            return math.log(counts[ngram] / total)
        return math.log(counts[ngram] / counts[ngram[:-1]]) if counts[ngram] >= 2 else math.log(0.4) + score(ngram[1:])

    found = {r["doc_id"]: r for r in language_model.corpus_scores(df, order=order).collect()}
    assert found.keys() == words.keys()
    for i, w in words.items():
        expected = sum(score(tuple(w[max(0, j - order + 1) : j + 1])) for j in range(len(w)))
        assert found[i]["n_words"] == len(w) and found[i]["log_score"] == pytest.approx(expected)
        assert found[i]["mean_log_score"] == (pytest.approx(expected / len(w)) if w else None)


def test_two_words_of_context_count(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, "d b e"), (4, "d b e")]  # only the word before "b" tells what follows
    found = language_model.corpus_scores(spark.createDataFrame([(i, t, "b", "p") for i, t in rows], SCHEMA)).collect()
    assert [r["log_score"] for r in found] == pytest.approx([math.log(2 / 12)] * 4)


def test_empty_table(spark):
    assert language_model.corpus_scores(spark.createDataFrame([], SCHEMA)).count() == 0
