"""How likely texts are under an n-gram model of the whole corpus, with stupid backoff.

The corpus has one count table for each order, partitioned by the hash of the
n-gram.  Documents are exploded into n-grams, block by block, and joined with
the table of that order; then every position of a document gets the relative
frequency of the longest n-gram that the corpus repeats, and these are summed
for each document.

Orders follow one another: an n-gram can only repeat if both shorter ones
inside it do, so all others are left out of the next table.  They would count
as unseen anyway.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.blocks import SENT, corpus_totals, in_blocks, joined, sent, totals_of
from roadrisk.llm.hashes import stretch_hashes, word_hashes
from roadrisk.llm.shared import fixed

ORDER, BACKOFF = 3, 0.4
#: Rarer n-grams count as unseen; each is seen at least where it is scored.
LEAST_COUNT = 2
#: N-grams are told apart by the first 56 bits of their hashes; a trillion of them then hold a few millions that share one.
HASH_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
BLOCK_SCALE = 2


class BlockNgrams:
    """The n-grams of a block's documents, by the place of their first word."""

    def __init__(self, texts: pa.ChunkedArray):
        words = [word_hashes((text.as_py() or "").encode()) for text in texts]
        self.sizes = np.array([len(x) for x in words], np.int64)
        self.words = joined(words)
        self.document = np.repeat(np.arange(len(words)), self.sizes)
        #: Words of the document before each word.
        self.before = np.arange(len(self.words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.after = np.repeat(self.sizes, self.sizes) - self.before - 1

    def counted(self, received: pa.Table | None, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Counts of the n-grams shorter than ``order``, 0 for those left out, and places and hashes of those of ``order`` that may repeat."""
        counts: list[np.ndarray] = []
        for n in range(1, order + 1):
            may = self.after >= n - 1
            if counts:
                may &= (counts[-1] >= LEAST_COUNT) & (np.append(counts[-1][1:], 0)[: len(may)] >= LEAST_COUNT)
            places = np.flatnonzero(may)
            hashes = stretch_hashes(self.words, places, places + n) & HASH_BITS
            if n < order:
                counts.append(np.zeros(len(self.words), np.int64))
                counts[-1][places] = totals_of(hashes, received, n)
        return counts, places, hashes

    def scores(self, received: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
        """For each document the summed logarithms of the scores, not yet divided by the corpus size, and how often that is to be done."""
        counts = self.counted(received, order + 1)[0]
        score, divisions = np.log(counts[0]), np.ones(len(self.words), bool)
        for n in range(2, order + 1):
            last = np.flatnonzero(self.before >= n - 1)
            count, context = counts[n - 1][last - n + 1], counts[n - 2][last - n + 1]
            seen = count >= LEAST_COUNT
            longer = np.log(np.maximum(count, 1)) - np.log(np.maximum(context, 1))
            score[last] = np.where(seen, longer, score[last] + math.log(BACKOFF))
            divisions[last] &= ~seen
        sums = [np.bincount(self.document, weights=x, minlength=len(self.sizes)) for x in (score, divisions)]
        return sums[0].astype(np.float64), sums[1].astype(np.int64)


def order_table(blocks: DataFrame, counted: DataFrame | None, order: int, parts: int) -> DataFrame:
    """The corpus-wide counts of each block's n-grams of one order; ``counted`` has those of the lower orders."""

    def first(block: pa.Table) -> pa.Table:
        return sent(block, order, BlockNgrams(block["text"]).counted(None, order)[2], parts)

    def higher(block: pa.Table, received: pa.Table) -> pa.Table:
        return sent(block, order, BlockNgrams(block["text"]).counted(received, order)[2], parts)

    by_block = blocks.groupBy("block")
    if counted is None:
        return corpus_totals(by_block.applyInArrow(first, SENT))
    return corpus_totals(by_block.cogroup(counted.groupBy("block")).applyInArrow(higher, SENT))


def corpus_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Score every document: ``doc_id, n_words, log_score, mean_log_score``.

    ASCII white space separates words.  Counts cover all documents, the scored
    one included, and rows that repeat count each time.  Texts without words
    and null texts have a ``log_score`` of 0 and no mean.
    """
    blocks, parts = in_blocks(docs, id_col, text_col, BLOCK_SCALE)
    counted = order_table(blocks, None, 1, parts)
    for n in range(2, order + 1):
        counted = counted.unionByName(order_table(blocks, counted, n, parts))

    def scored(block: pa.Table, received: pa.Table) -> pa.Table:
        ngrams = BlockNgrams(block["text"])
        return pa.table([block["doc_id"], *map(pa.array, (ngrams.sizes, *ngrams.scores(received, order)))], ["doc_id", "n_words", "log_score", "divisions"])

    id_type = blocks.schema["doc_id"].dataType.simpleString()
    scores = fixed(
        blocks.groupBy("block").cogroup(counted.groupBy("block"))
        .applyInArrow(scored, f"doc_id {id_type}, n_words long, log_score double, divisions long")
    )
    n_words = scores.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("log_score") - F.col("divisions") * math.log(max(n_words, 1))
    return scores.select("doc_id", "n_words", log_score.alias("log_score")).withColumn(
        "mean_log_score", F.try_divide("log_score", "n_words")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return corpus_scores(spark.read.parquet(f"{folder}/documents.parquet"))
