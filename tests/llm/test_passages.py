import random
import re
from collections import Counter

import pytest

from roadrisk.llm import blocks, passages

SCHEMA = "doc_id long, text string, block string, level string"  # extra columns whose names the operator uses itself


def plain_result(texts, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i : i + length])] > 1:
                gone |= set(range(i, i + length))
        yield len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("length", [35, 12, 2])
def test_matches_counting_all_windows(spark, length, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", (60_000, 60_000))
    monkeypatch.setattr(blocks, "PART_BYTES", (20_000, 20_000))
    draw = random.Random(length)
    fresh = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    shared = [fresh(n) for n in (length - 1, length, length + 1, 3 * length)]
    texts = [None, "", " \t\n", "one", "é ü " * 40, "the same " * 60, " ".join(fresh(4000))]
    for n in range(60):  # the same passages after texts of every length
        texts.append(" \n".join([*fresh(n), *draw.choice(shared), *fresh(draw.randrange(5)), *draw.choice(shared)]))
    texts += [texts[20], texts[20]]
    rows = [(i, t, "b", "l") for i, t in enumerate(texts)] + [(None, texts[8], "b", "l"), (None, None, "b", "l"), (3, "one", "b", "l")]
    found = passages.remove_repeats(spark.createDataFrame(rows, SCHEMA), words=length)
    expected = [(row[0], *result) for row, result in zip(rows, plain_result([r[1] for r in rows], length))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
