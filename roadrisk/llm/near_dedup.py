"""Near-duplicate documents by weighted MinHash.

Documents are compared by their runs of five words.  For each run, a Poisson
process whose rate is the run's weight produces arrivals, each for one of the
registers; a register keeps the run that arrives first.  Two documents agree
in a register with their probability Jaccard similarity, and a document stops
drawing arrivals once none can come first any more.

Registers are banded into buckets.  Documents of a bucket are compared in
full, by the exact Jaccard similarity of their runs: first each with one
leader, then, where that leaves several classes in a bucket, across classes.
A group of near copies that the leader settles thus costs one comparison for
each document; large buckets that stay divided are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.hashes import mix, word_hashes
from roadrisk.llm.shared import fixed
from roadrisk.operators.components import connected_components

RUN_WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_REGISTERS = 24, 5
#: What a run gains in weight at most by being repeated.  Documents are linked by their sets of runs, so repeats
#: may only move the registers a little: of pairs at the least similarity, fewer than 1 in 3,000 share no band.
REPEAT_BONUS = 0.05
#: Buckets of more documents are compared in blocks of about ``BLOCK``, by ``COLUMNS`` runs at a time.
SMALL, BLOCK, COLUMNS = 32, 512, 2048


def word_runs(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words, repeats included; a shorter text is one run."""
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    length = min(RUN_WORDS, len(words))
    runs = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for i in range(length):
        runs = mix(runs + words[i : len(words) - length + 1 + i])
    return runs


def first_arrivals(runs: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """For each register, the run that arrives first."""
    first = np.full(registers, np.inf)
    winner = np.zeros(registers, dtype=np.uint64)
    elapsed, number = np.zeros(len(runs)), 0
    while len(runs):
        # few runs draw many arrivals at once, many runs draw one each
        ahead = max(1, 4 * registers // len(runs))
        draws = mix(runs[:, None] + mix(np.arange(number + 1, number + ahead + 1, dtype=np.uint64))[None, :])
        number += ahead
        gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weights[:, None]
        times = elapsed[:, None] + np.cumsum(gaps, axis=1)
        register = (mix(draws) % np.uint64(registers)).astype(np.int64)
        run, arrival = np.nonzero(times < first[register])
        latest_first = np.argsort(-times[run, arrival], kind="stable")
        run, arrival = run[latest_first], arrival[latest_first]
        first[register[run, arrival]] = times[run, arrival]
        winner[register[run, arrival]] = runs[run]
        still = times[:, -1] < first.max()
        runs, weights, elapsed = runs[still], weights[still], times[still, -1]
    return winner


def band_hashes(winner: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    bands = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for column in winner.reshape(BANDS, BAND_REGISTERS).T:
        bands = mix(bands + column)
    return bands.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, bands = [], []
        for text in batch["text"]:
            runs = word_runs(text.as_py())
            if len(runs):
                unique, counts = np.unique(runs, return_counts=True)
                contents.append(xxhash.xxh3_128_digest(runs.tobytes()))
                bands.append(band_hashes(first_arrivals(unique, 1 + REPEAT_BONUS * (1 - 1 / counts), BANDS * BAND_REGISTERS)))
            else:
                contents.append(None)
                bands.append(np.zeros(0, dtype=np.int64))
        offsets = np.cumsum([0, *map(len, bands)], dtype=np.int32)
        values = pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *bands]))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(contents, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), values)], ["id", "content", "bands"]
        )


def _run_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(word_runs(text.as_py()).astype(np.uint32)).tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "runs"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["a_runs"], batch["b_runs"]):
            x, y = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
            both = np.concatenate([x, y])
            both.sort()
            shared = np.count_nonzero(both[1:] == both[:-1])
            keep.append(shared >= SIMILARITY * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets of runs have a Jaccard similarity of ``SIMILARITY`` or more."""
    of = lambda side: sets.select(F.col("id").alias(side), F.col("runs").alias(f"{side}_runs"))
    # sets whose sizes differ too much cannot be similar
    sizes = F.octet_length("a_runs") / F.octet_length("b_runs")
    both = pairs.join(of("a"), "a").join(of("b"), "b").filter(sizes.between(SIMILARITY - 1e-9, 1 / SIMILARITY + 1e-9))
    return both.select("a", "b", "a_runs", "b_runs").mapInArrow(_similar, "a long, b long")


def mixed_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes: ``bucket, id, class, main, n_main, n``, where ``main`` is the largest class."""
    known = members.join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("class")
    )
    sizes = known.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("bucket").agg(
        F.max_by("class", F.struct("n", "class")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("classes")
    )
    return fixed(known.join(fixed(main.filter("classes > 1").drop("classes")), "bucket"))


def pairs_across_classes(mixed: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of different classes in the buckets of up to ``SMALL`` documents."""
    few = mixed.filter(F.col("n") <= SMALL)
    outside = few.filter("class != main").select("bucket", F.col("id").alias("a"), F.col("class").alias("a_class"))
    both = outside.join(few.select("bucket", "id", "class"), "bucket").filter("class != a_class")
    return both.select(F.greatest("a", "id").alias("a"), F.least("a", "id").alias("b")).distinct()


def shared_runs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many runs each set of ``left`` shares with each of ``right``; both hold places in ``sets``."""
    sizes = [len(x) for x in sets]
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, repeated = np.repeat(np.arange(len(sets)), sizes), often[column] > 1
    row, column = row[repeated], (np.cumsum(often > 1) - 1)[column[repeated]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        has = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        has[row[here], column[here] - first] = 1
        shared += has[left] @ has[right].T
    return shared


def block_links(block: pa.Table) -> pa.Table:
    """Compare two blocks in full: ``a, b``, one link for each class that similar documents join to a smaller one."""
    part, classes = block["part"].to_numpy(), block["class"].to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint32) for x in block["runs"]]
    left, right = np.flatnonzero(part == block["first"][0].as_py()), np.flatnonzero(part == block["second"][0].as_py())
    sizes, shared = np.array([len(x) for x in sets]), shared_runs(sets, left, right)
    similar = shared >= SIMILARITY * (sizes[left][:, None] + sizes[right][None, :] - shared)
    x, y = np.nonzero(similar & (classes[left][:, None] != classes[right][None, :]))
    names, place = np.unique(classes, return_inverse=True)
    x, y = place[left[x]], place[right[y]]
    root, before = np.arange(len(names)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, x, before[y])
        np.minimum.at(root, y, before[x])
    joined = root != np.arange(len(names))
    return pa.table({"a": names[joined], "b": names[root[joined]]})


def links_across_blocks(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between the classes of each bucket of more than ``SMALL`` documents.

    The main class and the other documents are dealt into blocks.  Every block
    of other documents meets all blocks, itself included, so that all pairs of
    different classes are compared, by many tasks, and only links leave a task.
    """
    own = F.col("class") == F.col("main")
    blocks = lambda n: F.ceil(n / BLOCK)
    place = lambda n: F.pmod(F.xxhash64("id"), n)
    members = (
        mixed.filter(F.col("n") > SMALL)
        .withColumn("others", blocks(F.col("n") - F.col("n_main")))
        .withColumn("part", F.when(own, F.col("others") + place(blocks(F.col("n_main")))).otherwise(place(F.col("others"))))
        .withColumn("last", F.when(own, F.col("others")).otherwise(F.col("others") + blocks(F.col("n_main"))) - 1)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))))
        .select("id", "class", "bucket", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
    )
    return members.join(sets, "id").groupBy("bucket", "first", "second").applyInArrow(block_links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: ``doc_id, class_id, kept``.

    Documents are linked if their sets of five-word runs have a Jaccard
    similarity of 0.8 or more; a class is what links connect, named for its
    smallest identifier, whose document is kept.  A text of fewer than five
    words is one run.  Null texts and texts without words are alone in their
    class, as are rows without identifier.  Rows that share an identifier are
    taken for parts of one document and get its class.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = fixed(texts.mapInArrow(_signatures, "id long, content binary, bands array<long>"))
    # documents with the same words are one from here on
    firsts = fixed(signed.filter("content is not null and id is not null").groupBy("content").agg(F.min("id").alias("first")))
    distinct = signed.join(firsts, "content").filter("id = first").select("id", F.explode("bands").alias("bucket"))
    leaders = distinct.groupBy("bucket").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    members = fixed(distinct.join(fixed(leaders), "bucket"))

    involved = members.select("id").distinct()
    sets = fixed(texts.join(involved, "id", "left_semi").mapInArrow(_run_sets, "id long, runs binary"))
    with_leader = members.filter("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    links = fixed(similar_pairs(with_leader, sets))
    classes = fixed(connected_components(links))
    mixed = mixed_buckets(members.select("bucket", "id"), classes)
    untested = pairs_across_classes(mixed).join(with_leader, ["a", "b"], "left_anti")
    more = fixed(similar_pairs(untested, sets).unionByName(links_across_blocks(mixed, sets)))
    if not more.isEmpty():
        classes = fixed(connected_components(links.unionByName(more)))

    known = signed.select("id", "content").join(firsts, "content", "left")
    named = known.join(classes.withColumnRenamed("node", "first"), "first", "left").withColumn("class_id", F.coalesce("component", "first", "id"))
    return named.select(F.col("id").alias("doc_id"), "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class; columns are unchanged.

    Rows that share an identifier are documents of their own if their texts
    differ; of those with equal texts too, one stays.  Rows without identifier
    all stay.
    """
    columns = docs.columns
    repeated = fixed(docs.groupBy(F.col(id_col).alias("_repeated")).count().filter("count > 1 and _repeated is not null").select("_repeated"))
    keyed = docs.withColumn("_key", F.col(id_col).cast("long"))
    if not repeated.isEmpty():
        # numbers above all usual identifiers, so that these rows don't lead a class with others
        own = F.xxhash64(id_col, text_col).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
        same_id = F.col(id_col) == F.col("_repeated")
        separate = keyed.join(repeated, same_id, "left_semi").withColumn("_key", own).dropDuplicates(["_key"])
        keyed = fixed(keyed.join(repeated, same_id, "left_anti").unionByName(separate))
    dropped = near_duplicates(keyed, "_key", text_col).filter(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return keyed.join(dropped, F.col("_key") == F.col("_dropped"), "left_anti").select(*columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
