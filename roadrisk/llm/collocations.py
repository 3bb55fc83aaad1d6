"""Phrases whose words stand together more often than chance would have it.

Words that are frequent enough get a number, and so do frequent phrases, one
length after the other.  A phrase is packed into 64 bits: the number of the
phrase without its last word, and the number of that word.  Each block of
documents counts its phrases in counting quotient filters, one for each shard
of the key space.  A shard merges the filters of all blocks, keeps what is
frequent and tells the blocks the new numbers, from which they build the next
length.  A phrase can only be frequent if both shorter phrases inside it are,
so nothing is lost on the way.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm import quotient_filter as qf
from roadrisk.llm.blocks import in_blocks
from roadrisk.llm.shared import first_rows, fixed

LONGEST, LEAST_COUNT, COVERED_SHARE, TOP = 3, 10, 50, 2000
#: Lower-cases A-Z and turns the characters that end a piece into line ends.
PIECES = bytes(0x0A if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def pieces(text: str | None) -> list[list[bytes]]:
    """Words of each piece of a text."""
    return [piece.split() for piece in (text or "").encode().translate(PIECES).split(b"\n")]


def count_words(block: pa.Table) -> pa.Table:
    """How often each language of a block has each word."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in zip(block["lang"].to_pylist(), block["text"]):
        for piece in pieces(text.as_py()):
            counts[lang].update(piece)
    rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
    langs, words, ns = zip(*rows) if rows else ([], [], [])
    number = block["block"][0].as_py()
    return pa.table({
        "block": pa.array([number] * len(rows), pa.int64()), "lang": pa.array(langs, pa.string()),
        "word": pa.array(words, pa.binary()).cast(pa.string()), "n": pa.array(ns, pa.int64()),
    })


class Phrases:
    """Numbers of the frequent words and phrases that begin at each place of a block; 0 stands for none."""

    def __init__(self, block: pa.Table, received: pa.Table):
        known: dict[str, dict[bytes, int]] = defaultdict(dict)
        self.given: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for lang, word, number, level, shard, numbers in zip(*(received[x].to_pylist() for x in ("lang", "word", "id", "level", "shard", "numbers"))):
            if word is None:
                self.given[level].append((shard, numbers))
            else:
                known[lang][word.encode()] = number
        found: list[int] = []
        for lang, text in zip(block["lang"].to_pylist(), block["text"]):
            number = known[lang].get
            for piece in pieces(text.as_py()):
                found.extend(map(number, piece, repeat(0)))
                found.append(0)
        self.words = np.array(found, np.uint64)

    def keys(self, length: int) -> np.ndarray:
        """Packed phrases of ``length`` words whose parts are all frequent."""
        begun = self.words
        for n in range(2, length + 1):
            last = np.concatenate([self.words[n - 1 :], np.zeros(min(n - 1, len(self.words)), np.uint64)])
            at = np.flatnonzero((begun > 0) & (np.append(begun[1:], np.uint64(0))[: len(begun)] > 0) & (last > 0))
            keys = begun[at] << np.uint64(32) | last[at]
            if n < length:
                numbers = np.concatenate([np.zeros(0, np.uint64), *(qf.unsliced(data, len(data) // 4) for _, data in sorted(self.given[n]))])
                begun = np.zeros(len(self.words), np.uint64)
                begun[at] = numbers[np.unique(qf.mix(keys), return_inverse=True)[1]]
        return keys


FILTER = "block long, level int, shard int, " + qf.COLUMNS
FILTER_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
NUMBERS = "block long, lang string, word string, id long, level int, shard int, numbers binary"


def as_table(rows: list[tuple], schema: str, types: list[pa.DataType]) -> pa.Table:
    names = [column.split()[0] for column in schema.split(", ")]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names)


def block_filters(length: int, shard_bits: int):
    """A function that makes a block's filters of the phrases of ``length`` words."""

    def filters(block: pa.Table, received: pa.Table) -> pa.Table:
        scattered, counts, edges = qf.shards_of(Phrases(block, received).keys(length), shard_bits)
        number = block["block"][0].as_py() if len(block) else 0
        rows = [
            (number, length, shard, *qf.packed_filter(scattered[start:end], counts[start:end], shard_bits))
            for shard, (start, end) in enumerate(zip(edges[:-1], edges[1:])) if start < end
        ]
        return as_table(rows, FILTER, FILTER_TYPES)

    return filters


def merged_shards(filters: DataFrame, shard_bits: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of all blocks as ``level, id, head, last, a``, and their numbers for each block in the order of its filter."""

    def merge(group: pa.Table) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        level, shard = group["level"][0].as_py(), group["shard"][0].as_py()
        columns = [group[x].to_pylist() for x in ("size", "runs", "remainders", "counts")]
        keys, totals, places = qf.merged([qf.unpacked_filter(*row, shard, shard_bits) for row in zip(*columns)])
        frequent = totals >= least
        numbers = np.where(frequent, (np.cumsum(frequent) - 1 << shard_bits) + shard + 1, 0)
        return level, shard, keys, totals, numbers, places

    def table(group: pa.Table) -> pa.Table:
        level, _, keys, totals, numbers, _ = merge(group)
        kept = numbers > 0
        keys = qf.keys_of(keys[kept])
        columns = [numbers[kept], (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), totals[kept]]
        return pa.table([pa.array([level] * len(keys), pa.int32()), *map(pa.array, columns)], ["level", "id", "head", "last", "a"])

    def answers(group: pa.Table) -> pa.Table:
        level, shard, _, _, numbers, places = merge(group)
        rows = [(block, None, None, None, level, shard, qf.sliced(numbers[at], 4)) for block, at in zip(group["block"].to_pylist(), places)]
        return as_table(rows, NUMBERS, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.binary()])

    groups = filters.groupBy("level", "shard")
    return groups.applyInArrow(table, "level int, id long, head long, last long, a long"), groups.applyInArrow(answers, NUMBERS)


def frequent_words(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Words by language with their numbers, counts and blocks, and the number of all words of each language."""
    counted = texts.groupBy("block").applyInArrow(count_words, "block long, lang string, word string, n long")
    words = counted.groupBy("lang", "word").agg(F.sum("n").alias("a"), F.collect_list("block").alias("blocks"))
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    groups = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(groups))
    order = Window.partitionBy("group").orderBy("lang", "word")
    kept = words.where(F.col("a") >= least).withColumn("group", group)
    return fixed(kept.select("lang", "word", "a", "blocks", ((F.row_number().over(order) - 1).cast("long") * groups + F.col("group") + 1).alias("id"))), fixed(sizes)


def count_phrases(texts: DataFrame, words: DataFrame, parts: int, longest: int, least: int) -> DataFrame:
    """Frequent phrases of 2 to ``longest`` words: ``level, id, head, last, a``."""
    shard_bits = (parts - 1).bit_length()
    known = words.select(F.explode("blocks").alias("block"), "lang", "word", "id", *[F.lit(None).cast(x).alias(y) for x, y in (("int", "level"), ("int", "shard"), ("binary", "numbers"))])
    tables = []
    for length in range(2, longest + 1):
        sent = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(block_filters(length, shard_bits), FILTER)
        table, answers = merged_shards(sent, shard_bits, least)
        tables.append(table)
        known = known.unionByName(answers)
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    return fixed(found)


def spelled(words: DataFrame, found: DataFrame, longest: int) -> DataFrame:
    """Words and phrases as ``lang, phrase, ids, a``, where ``ids`` has the numbers of the words."""
    level = words.select("id", "lang", F.col("word").alias("phrase"), F.array("id").alias("ids"), "a")
    last, levels = words.select(F.col("id").alias("last"), "word"), level
    for length in range(2, longest + 1):
        heads = level.select(F.col("id").alias("head"), "lang", "phrase", "ids")
        level = found.where(F.col("level") == length).join(heads, "head").join(last, "last").select(
            "id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("ids", F.array("last")).alias("ids"), "a"
        )
        levels = levels.unionByName(level)
    return levels.drop("id")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                 least: int = LEAST_COUNT, covered_share: int = COVERED_SHARE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Letters A-Z are lower-cased.  Phrases have 2 to ``longest`` words (blanks
    and tabs separate them), stand within pieces (which ``. , ; : ! ?`` and
    line ends separate) and occur ``a >= least`` times.  A phrase is cut where
    ``score = 1,000,000 a^2 / (l r)``, rounded down, is lowest; ``l`` and ``r``
    count the parts before and after the cut.  One that stands inside a longer
    phrase with at least ``covered_share`` percent of its count is left out.

    ``n`` counts all words of the language.  A null language is ``und``; null
    and empty texts have no words; repeated rows count each time.  Ties go to
    the more frequent phrase, then the first by its bytes.
    """
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    texts, parts = in_blocks(rows, "lang", "text")
    texts = texts.withColumnRenamed("doc_id", "lang")
    words, sizes = frequent_words(texts, least)
    levels = fixed(spelled(words, count_phrases(texts, words, parts, longest, least), longest))
    phrases = levels.where(F.size("ids") > 1)

    counts = levels.select(F.col("ids").alias("part"), F.col("a").alias("part_count"))
    cut = F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut")
    cuts = (
        phrases.select("*", cut)
        .withColumns({"head": F.slice("ids", F.lit(1), F.col("cut")), "rest": F.slice("ids", F.col("cut") + 1, F.size("ids"))})
        .join(counts.select(F.col("part").alias("head"), F.col("part_count").alias("l")), "head")
        .join(counts.select(F.col("part").alias("rest"), F.col("part_count").alias("r")), "rest")
    )
    score = F.expr("(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * cast(1000000 as decimal(7,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = cuts.groupBy("ids").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "lang", "phrase", "a")).alias("best")).select("ids", "best.*")

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("ids") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.size("ids") - size + 1), lambda start: F.slice("ids", start, size)),
    ))).alias("ids")
    covering = phrases.where(F.size("ids") > 2).select(inner, F.col("a").alias("longer")).groupBy("ids").agg(F.max("longer").alias("longer"))
    covered = (F.col("longer") * 100 >= F.col("a") * covered_share) & F.col("longer").isNotNull()
    kept = scored.join(covering, "ids", "left").where(~covered)
    ranked = first_rows(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the whole ``documents`` table, by language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
