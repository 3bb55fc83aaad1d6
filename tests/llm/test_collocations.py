import random
import re
from collections import Counter

import numpy as np

from roadrisk.llm import blocks, collocations, quotient_filter

SCHEMA = "text string, lang string, block string, word string"  # extra columns whose names the operator uses itself


def plain_result(rows, longest, least, share, top):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang, found = lang or "und", counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + n] for p, b in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * b >= share * f[p[i : i + n]]}
        scored = []
        for p, a in phrases.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(result)


def test_matches_counting_all_phrases(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", (9000, 9000))
    monkeypatch.setattr(blocks, "PART_BYTES", (9000, 9000))
    draw = random.Random(4)
    words = ["new", "York", "CITY", "é", "ä b", "of", "the", "a", "hat's", "x-y"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", "?"]) for _ in range(n))
    rows = [(text(draw.randrange(80)), draw.choice(["en", "fr", None, "und"])) for _ in range(150)]
    rows += [("New York city hall", "en")] * 40 + [(None, "en"), ("", None), ("...", "de"), ("one two", "xx")]
    df = spark.createDataFrame([(t, lang, "b", "w") for t, lang in rows], SCHEMA)
    for longest, least, top in ((3, 10, 2000), (4, 3, 15), (2, 1, 7)):
        found = collocations.collocations(df, longest=longest, least=least, top=top)
        assert sorted(map(tuple, found.collect())) == plain_result(rows, longest, least, 50, top)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_lose_nothing():
    draw = np.random.default_rng(1)
    for size, shard_bits in ((0, 0), (1, 0), (1, 3), (5000, 0), (5000, 4)):
        keys = draw.integers(0, 2**64, size, dtype=np.uint64)
        keys = np.concatenate([keys, keys[: size // 2], keys[:300], [np.uint64(0)] * 300])
        scattered, counts, edges = quotient_filter.shards_of(keys, shard_bits)
        back = {}
        for shard, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
            packed = quotient_filter.packed_filter(scattered[start:end], counts[start:end], shard_bits)
            found, numbers = quotient_filter.unpacked_filter(*packed, shard, shard_bits)
            back |= dict(zip(quotient_filter.keys_of(found).tolist(), numbers.tolist()))
        assert back == Counter(keys.tolist())
