"""Exact ranked search of documents for many items at once, with two trees.

Every item and every document is a vector over the items' terms.  One tree
groups the items, another the documents of a task; each node holds the largest
value that any of its members has for each term.  The product of two nodes is
therefore a bound on all scores between their members.  If it is below the
weakest score that any of these items still has among its best, the whole
batch of pairs is passed over; otherwise both nodes are opened.

The weight of a term falls with the number of documents that hold it, and its
repeats count less and less, the more so in long documents.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.shared import first_rows

TOP = 10
#: Bytes of item texts that one pass over the documents searches for; they go to every task.
ITEM_BYTES = 256 << 10
#: Members of the nodes of each level, from the top.
ITEM_NODES, DOCUMENT_NODES = (64, 8, 1), (256, 16, 1)
#: Lower-cases A-Z and turns all other ASCII characters but digits and letters into blanks.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERMS).split()


class Items:
    """Item vectors, ordered so that items of the same language stand together, and the nodes above them."""

    def __init__(self, texts: list[str | None], known: dict[bytes, int], spread: np.ndarray):
        found = [Counter(map(known.__getitem__, terms(text))) for text in texts]
        commonest = [max(x, key=lambda term: spread[term], default=-1) for x in found]
        self.order = np.argsort(commonest, kind="stable")
        vectors = np.zeros((len(known), len(texts)))
        for place, number in enumerate(self.order.tolist()):
            for term, n in found[number].items():
                vectors[term, place] = n
        starts = [np.arange(0, len(texts), size) for size in ITEM_NODES]
        self.levels = [np.maximum.reduceat(vectors, at, axis=1) for at in starts]
        #: For each level, which of its nodes each node of the next one lies in.
        self.parents = [lower // size for size, lower in zip(ITEM_NODES, starts[1:])]
        self.starts = starts


class Documents:
    """Document vectors of a batch, ordered by their most repeated term."""

    def __init__(self, texts: list[str | None], known: dict[bytes, int]):
        found = [terms(text) for text in texts]
        self.sizes = np.array([len(x) for x in found], np.int64)
        numbers = np.fromiter((n for x in found for n in map(known.get, x, repeat(-1))), np.int64, int(self.sizes.sum()))
        rows = np.repeat(np.arange(len(texts)), self.sizes)[numbers >= 0]
        keys, self.repeats = np.unique(rows * len(known) + numbers[numbers >= 0], return_counts=True)
        self.rows, self.terms = np.divmod(keys, max(1, len(known)))

    def arrange(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Order of the documents, where each begins, and the terms and values in that order."""
        count = len(self.sizes)
        most = np.full(count, -1)
        by_repeats = np.argsort(self.repeats, kind="stable")
        most[self.rows[by_repeats]] = self.terms[by_repeats]
        order = np.argsort(most, kind="stable")
        place = np.empty(count, np.int64)
        place[order] = np.arange(count)
        moved = np.argsort(place[self.rows], kind="stable")
        edges = np.searchsorted(place[self.rows][moved], np.arange(count + 1))
        return order, edges, self.terms[moved], values[moved]


class Search:
    """The best documents of each item among those seen so far."""

    def __init__(self, items: Items, top: int, exact: type):
        self.items, self.top, self.exact = items, top, exact
        self.levels = [level.astype(exact) for level in items.levels]
        count = len(items.order)
        self.best: list[list[tuple]] = [[] for _ in range(count)]
        #: For each level, the weakest of the last scores among its items' best; documents below it cannot matter.
        self.weakest = [np.ones(len(at), exact) for at in items.starts]

    def add(self, ids: list, order: np.ndarray, edges: np.ndarray, found: np.ndarray, values: np.ndarray) -> None:
        """Search the documents of a batch."""
        self.ids, self.order, self.edges, self.found, self.values = ids, order, edges, found, values.astype(self.exact)
        for start in range(0, len(order), DOCUMENT_NODES[0]):
            self._open(0, start, np.arange(len(self.items.starts[0])))

    def _open(self, level: int, start: int, nodes: np.ndarray) -> None:
        """Compare the documents' node that begins at ``start`` with item nodes of the same level."""
        end = min(start + DOCUMENT_NODES[level], len(self.order))
        inside = slice(self.edges[start], self.edges[end])
        held, values = self.found[inside], self.values[inside]
        if level < len(DOCUMENT_NODES) - 1:
            largest = np.zeros(len(self.levels[0]), self.exact)
            np.maximum.at(largest, held, values)
            held = np.flatnonzero(largest)
            values = largest[held]
        bounds = values @ self.levels[level][np.ix_(held, nodes)]
        open_nodes = bounds >= self.weakest[level][nodes]
        nodes, bounds = nodes[open_nodes], bounds[open_nodes]
        if not len(nodes):
            return
        if level < len(DOCUMENT_NODES) - 1:
            lower = np.flatnonzero(np.isin(self.items.parents[level], nodes))
            for child in range(start, end, DOCUMENT_NODES[level + 1]):
                self._open(level + 1, child, lower)
            return
        doc_id = self.ids[self.order[start]]
        for item, score in zip(nodes.tolist(), bounds.tolist()):
            best = self.best[item]
            insort(best, (-int(score), doc_id is None, doc_id))
            if len(best) >= self.top:
                del best[self.top :]
                self._raise(item, -best[-1][0])

    def _raise(self, item: int, score: int) -> None:
        """Note an item's new weakest score in the nodes above it."""
        if score > self.weakest[-1][item]:
            self.weakest[-1][item] = score
            for level in range(len(ITEM_NODES) - 1):
                node = item // ITEM_NODES[level]
                self.weakest[level][node] = self.weakest[-1][node * ITEM_NODES[level] : (node + 1) * ITEM_NODES[level]].min()


def search_batch(texts: DataFrame, items: list, top: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of each item, given by its place in the list, in every task."""
    known = {term: n for n, term in enumerate(sorted({term for item in items for term in terms(item["text"])}))}
    item_texts = [item["text"] for item in items]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents hold each term; then how many hold any at all, and the number of all their terms."""
        spread = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            docs = Documents(batch["text"].to_pylist(), known)
            spread[:-2] += np.bincount(docs.terms, minlength=len(known))
            spread[-2:] += (docs.sizes > 0).sum(), docs.sizes.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(spread))), pa.array(spread)], ["term", "n"])

    spread = np.zeros(len(known) + 2, np.int64)
    for row in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        spread[row["term"]] = row["n"]
    n_docs, n_terms = map(int, spread[-2:])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in spread[:-2].tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Items(item_texts, known, spread)
        # Each value is below its weight times a million, and doubles are exact up to 2**53.
        most = float((tree.levels[-1] * weights[:, None]).sum(axis=0).max(initial=0)) * 1e6
        found = Search(tree, top, np.float64 if most < 2**53 else np.int64)
        for batch in batches:
            docs = Documents(batch["text"].to_pylist(), known)
            length = 25 + 75 * docs.sizes * n_docs // max(1, n_terms)
            values = weights[docs.terms] * (1_000_000_000 * docs.repeats // (1000 * docs.repeats + 8 * length[docs.rows]))
            found.add(batch["doc_id"].to_pylist(), *docs.arrange(values))
        rows = [(number, doc_id, -score) for number, best in zip(tree.order.tolist(), found.best) for score, _, doc_id in best]
        columns = zip(*rows) if rows else ([], [], [])
        types = (pa.int64(), id_type, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types)], ["item", "doc_id", "score"])

    id_type = pa.array([], texts.limit(0).select("doc_id").toArrow().schema.field("doc_id").type).type
    return texts.mapInArrow(search, f"item long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, score long")


def search_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_id_col: str = "item_id", item_text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  Only documents with a score above 0 count; equal scores go by
    ``doc_id``, a null one last.  Null and empty texts have no terms.  Items
    that repeat have results of their own, and so do repeated documents.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = math.ceil((size + 1) / ITEM_BYTES)
    found = None
    for number in range(passes):
        batch = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        names = wanted.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(batch)], f"item long, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        best = first_rows(search_batch(texts, batch, top), ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], top, "rank")
        ranked = best.join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, out of the whole ``documents`` table."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
