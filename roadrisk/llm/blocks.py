"""Counting hashes over a whole corpus whose documents are dealt into blocks.

A block sends the distinct hashes of its documents, with their counts, to the
parts of the count table: one row for each part, holding a sorted array.  A
part adds up the counts of all blocks and sends each block the totals of its
own hashes, in the same order.  So a hash that stands in a third of all
documents costs a part one entry for each block, and there are never more rows
than hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block and for each part of the count table, at least and at most; both grow with the corpus.
BLOCK_BYTES, PART_BYTES = (4 << 20, 128 << 20), (16 << 20, 256 << 20)
#: Size of a corpus up to which blocks and parts have the least size.
SMALL_CORPUS = 4 << 30

SENT = "block long, level int, part int, hashes binary, counts binary"
TOTALS = "block long, level int, part int, totals binary"


def in_blocks(docs: DataFrame, id_col: str, text_col: str, scale: int = 1) -> tuple[DataFrame, int]:
    """``doc_id, text, block`` for every document, and the number of parts of the count table.

    Identifier and text together select the block, so rows that share an
    identifier, or have none, are dealt out as well.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    growth = math.sqrt(max(1, size / SMALL_CORPUS))
    block, part = (min(least * growth, most) for least, most in (BLOCK_BYTES, PART_BYTES))
    return texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil((size + 1) / (scale * block))))), math.ceil((size + 1) / part)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with equal places of all of them together, so that Spark's compression removes leading zeros."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def joined(arrays: list[np.ndarray]) -> np.ndarray:
    """All hashes of several arrays."""
    return np.concatenate([np.zeros(0, np.uint64), *arrays])


def sent(block: pa.Table, level: int, hashes: np.ndarray, parts: int) -> pa.Table:
    """What a block sends to the count table: its distinct ``hashes`` of one level and how often it has each."""
    distinct, counts = np.unique(hashes, return_counts=True)
    first = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
    edges = np.concatenate([[0], np.searchsorted(distinct, first), [len(distinct)]])
    number = block["block"][0].as_py() if len(block) else 0
    rows = [
        (number, level, part, packed(np.diff(distinct[start:end], prepend=np.uint64(0))), packed(counts[start:end].astype(np.int64)))
        for part, (start, end) in enumerate(zip(edges[:-1], edges[1:])) if start < end
    ]
    names = ["block", "level", "part", "hashes", "counts"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(zip(names, types))})


def corpus_totals(rows: DataFrame) -> DataFrame:
    """For each row that a block sent, the corpus-wide counts of its hashes."""

    def totals(group: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in group["hashes"]]
        counts = np.concatenate([unpacked(x.as_py(), np.int64) for x in group["counts"]])
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        found = np.split(np.bincount(place, weights=counts).astype(np.int64)[place], np.cumsum([len(x) for x in hashes])[:-1])
        return group.select(["block", "level", "part"]).append_column("totals", pa.array(map(packed, found), pa.binary()))

    return rows.groupBy("level", "part").applyInArrow(totals, TOTALS)


def totals_of(hashes: np.ndarray, received: pa.Table, level: int) -> np.ndarray:
    """The corpus-wide count of each of the ``hashes`` that the block sent at this level."""
    rows = zip(received["level"].to_pylist(), received["part"].to_pylist(), received["totals"].to_pylist())
    counts = [unpacked(data, np.int64) for of, _, data in sorted(rows) if of == level]
    return np.concatenate([np.zeros(0, np.int64), *counts])[np.unique(hashes, return_inverse=True)[1]]
