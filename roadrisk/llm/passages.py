"""Removal of passages that repeat anywhere in a corpus.

A difference cover is a set of places modulo a period such that any two
stretches, however they are shifted, have a common place in it.  So only short
windows that begin at such places, the anchors, are counted over the corpus: a
passage that stands in two places has an anchor in common there.  Anchors that
repeat are then extended: the full windows around them are counted, and every
word of a window that repeats goes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.blocks import SENT, corpus_totals, in_blocks, joined, sent, totals_of
from roadrisk.llm.hashes import stretch_hashes, word_hashes

WORDS = 35
#: Difference covers by their period: every remainder is the difference of two places.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [1, 5, 11, 24, 25, 27]}


def marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the stretches."""
    steps = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(steps)[:size] > 0


class Windows:
    """Anchors and full windows of a block's documents."""

    def __init__(self, texts: pa.ChunkedArray, length: int):
        self.length, self.period = length, max(x for x in COVERS if 3 * x <= 2 * length or x == 1)
        self.texts = [(text.as_py() or "").encode() for text in texts]
        self.words = [word_hashes(text) for text in self.texts]
        cover = np.isin(np.arange(self.period), COVERS[self.period])
        # An anchor and the places before it up to the next common one fill a window.
        self.anchor = length - self.period + 1
        self.places = [np.flatnonzero(np.resize(cover, max(0, len(x) - self.anchor + 1))) if len(x) >= length else np.zeros(0, int) for x in self.words]

    def anchors(self) -> np.ndarray:
        return joined([stretch_hashes(x, at, at + self.anchor) for x, at in zip(self.words, self.places)])

    def near(self, repeated: np.ndarray) -> list[np.ndarray]:
        """Where windows begin that hold a repeated anchor, for each document."""
        found = []
        for words, places, again in zip(self.words, self.places, np.split(repeated, np.cumsum([*map(len, self.places)])[:-1])):
            size, last = max(0, len(words) - self.length + 1), places[again]
            first = np.maximum(last + self.anchor - self.length, 0)
            found.append(np.flatnonzero(marked(size, np.minimum(first, size), np.minimum(last + 1, size))))
        return found

    def windows(self, starts: list[np.ndarray]) -> np.ndarray:
        return joined([stretch_hashes(x, at, at + self.length) for x, at in zip(self.words, starts)])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """Texts without the passages of at least ``words`` words that stand in more than one place.

    All places count, those in the same document and overlapping ones
    included, and every one of them is removed.  Words are separated by ASCII
    white space and compared as they are.

    Returns one row per input row: ``doc_id, n_words, n_removed, text``, where
    ``text`` has the words that stay, joined by blanks.  Null and empty texts
    have no words and an empty result; rows that repeat a text lose all of it
    if it is long enough.  Passages are told apart by 64-bit hashes.
    """
    blocks, parts = in_blocks(docs, id_col, text_col)
    by_block = blocks.groupBy("block")

    def send_anchors(block: pa.Table) -> pa.Table:
        return sent(block, 0, Windows(block["text"], words).anchors(), parts)

    def windows_near_repeats(block: pa.Table, received: pa.Table) -> tuple[Windows, list[np.ndarray]]:
        found = Windows(block["text"], words)
        return found, found.near(totals_of(found.anchors(), received, 0) > 1)

    def send_windows(block: pa.Table, received: pa.Table) -> pa.Table:
        found, starts = windows_near_repeats(block, received)
        return sent(block, 1, found.windows(starts), parts)

    def kept(block: pa.Table, received: pa.Table) -> pa.Table:
        found, starts = windows_near_repeats(block, received)
        repeated = np.split(totals_of(found.windows(starts), received, 1) > 1, np.cumsum([*map(len, starts)])[:-1])
        sizes, removed, texts = [], [], []
        for text, hashes, at, again in zip(found.texts, found.words, starts, repeated):
            gone = marked(len(hashes), at[again], at[again] + words)
            sizes.append(len(hashes))
            removed.append(int(gone.sum()))
            texts.append(b" ".join(compress(text.split(), ~gone)))
        columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.table([block["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "text"])

    anchors = corpus_totals(by_block.applyInArrow(send_anchors, SENT))
    windows = corpus_totals(by_block.cogroup(anchors.groupBy("block")).applyInArrow(send_windows, SENT))
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(anchors.unionByName(windows).groupBy("block")).applyInArrow(
        kept, f"doc_id {id_type}, n_words long, n_removed long, text string"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words that repeated passages take from each text of the whole ``documents`` table."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
