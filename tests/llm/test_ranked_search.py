import math
import random
import re
from collections import Counter

from roadrisk.llm import ranked_search

SCHEMA = "doc_id long, text string, item string, score string"  # extra columns whose names the operator uses itself


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_result(docs, items, top):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    total, n_docs = sum(sum(c.values()) for _, c in counted), sum(bool(c) for _, c in counted)
    spread = Counter(term for _, c in counted for term in c)
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            score = 0
            for term in plain_terms(text):
                if term in c:
                    m = 25 + 75 * sum(c.values()) * n_docs // total
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1):
            yield item_id, rank, doc_id, -score


def test_matches_scoring_all_pairs(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"{draw.choice('abcdé')}{n}" for n in range(300)]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.02)), 299)].upper() for _ in range(n)) + "_x-y."
    docs = [(i, text(draw.randrange(1, 200))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (None, docs[7][1]), (None, "..."), (2002, "zebra " * 30_000)]
    items = [(i, text(draw.randrange(1, 40))) for i in range(150)] + [(200, None), (201, "nowhere"), (202, docs[7][1]), (203, "Zebra x zebra"), (3, "x y")]
    frames = [spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA) for rows in (docs, items)]
    found = ranked_search.search_documents(*frames, item_id_col="doc_id", top=10)
    expected = sorted(plain_result(docs, items, 10), key=str)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 4000)  # several passes
    found = ranked_search.search_documents(*frames, item_id_col="doc_id", top=10)
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_empty_tables(spark):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b", "i", "s")], SCHEMA)
    for docs, items in ((empty, one), (one, empty), (empty, empty)):
        assert ranked_search.search_documents(docs, items, item_id_col="doc_id").count() == 0
