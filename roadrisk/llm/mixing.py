"""Mixing sources to target weights with a low-discrepancy schedule.

The schedule has a fixed number of slots.  Slot numbers, with their bits
reversed (van der Corput points), are spread evenly over the cumulative
weights, so every stretch of the schedule holds each source in its share.
The r-th slot of a source takes the r-th of equal blocks of words from that
source's shuffled documents, which start again when they run out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.shared import fixed, stream_positions, word_count

SLOT_BITS = 16
#: Cells into which the documents of a source are divided for running sums.
CELLS = 1024
#: A source is repeated this many times at most.
EPOCHS = 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: ``source, source_no, source_size, target, low, high``.

    ``sizes`` has a row per document with ``source`` and ``size``.  Sources in
    code-point order, null last, weigh 1, 2, 3 and so on in turn, and share as
    many words as there are.  No target exceeds ``EPOCHS`` times its source;
    the excess is shared again by weight.  ``low`` and ``high`` bound the
    source's share of the cumulative weights.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
        .withColumn("most", F.col("source_size") * EPOCHS)
    )
    # Sources meet their limit in the order of limit / weight.  Each row sees
    # what a unit of weight gets once all sources before it are at their limit;
    # this rises as long as sources do meet it, then falls.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    unit = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    sources = sources.withColumn("unit", unit).withColumn("level", F.max("unit").over(everything))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    upto = by_name.rowsBetween(Window.unboundedPreceding, 0)
    return (
        sources.withColumn("target", target)
        .withColumn("total", F.sum("target").over(everything))
        .withColumn("high", F.coalesce(F.try_divide(F.sum("target").over(upto), F.col("total")), F.lit(0.0)))
        .withColumn("low", F.col("high") - F.coalesce(F.try_divide("target", "total"), F.lit(0.0)))
        .select("source", "source_no", "source_size", "target", "low", "high")
    )


def schedule(targets: DataFrame) -> DataFrame:
    """The slots of each source: ``slot, source_no, block, from_word, to_word``.

    ``block`` ranks the slots of a source; its words are ``from_word`` up to
    ``to_word`` of the source's endless stream.  A source narrower than one
    point shares a slot with its neighbour.
    """
    slots = 1 << SLOT_BITS
    first = F.least(F.ceil(F.col("low") * slots), F.lit(slots - 1))
    last = F.greatest(F.ceil(F.col("high") * slots) - 1, first)
    bits = F.lpad(F.bin("point"), SLOT_BITS, "0")
    by_slot = Window.partitionBy("source_no").orderBy("slot")
    points = (
        targets.filter("target >= 1")
        .select("source_no", "target", F.explode(F.sequence(first, last)).alias("point"))
        .withColumn("slot", F.conv(F.reverse(bits), 2, 10).cast("long"))
        .withColumn("block", F.row_number().over(by_slot) - 1)
        .withColumn("words", F.col("target") / F.count(F.lit(1)).over(Window.partitionBy("source_no")))
    )
    edge = lambda block: F.floor(block * F.col("words") + 1e-6)
    return points.select("slot", "source_no", "block", edge(F.col("block")).alias("from_word"), edge(F.col("block") + 1).alias("to_word"))


def mix_documents(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """What each slot takes: ``slot, doc_id, from_word, n_words``.

    ``sizes`` holds ``doc_id, source, size``.  Documents without words are
    never taken.  The same input and seed give the same mix, however the rows
    are partitioned.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    stream = (
        sizes.filter("size > 0")
        .join(targets.select("source", "source_no", "source_size", "target", "low", "high"), sizes["source"].eqNullSafe(targets["source"]))
        .select("doc_id", "size", "source_no", "source_size", "target", "low", "high", F.pmod(order, F.lit(CELLS)).alias("cell"), order.alias("shuffled"))
    )
    stream = stream_positions(stream, ["source_no"], "cell", ["shuffled", "doc_id"], "size")
    slots = schedule(targets)
    words = slots.groupBy("source_no").agg((F.max("to_word") / F.count(F.lit(1))).alias("words"), F.count(F.lit(1)).alias("blocks"))
    begin = F.col("start") + F.col("epoch") * F.col("source_size")
    pieces = (
        stream.join(words, "source_no")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(EPOCHS - 1))))
        .withColumn("begin", begin)
        .filter(F.col("begin") < F.col("target"))
        # one block more on either side allows for rounded edges
        .withColumn("block", F.explode(F.sequence(
            F.greatest(F.floor(F.col("begin") / F.col("words")) - 1, F.lit(0)),
            F.floor((F.col("begin") + F.col("size")) / F.col("words")) + 1)))
        .filter(F.col("block") < F.col("blocks"))
    )
    taken_from = F.greatest("begin", "from_word")
    return (
        pieces.join(slots, ["source_no", "block"])
        .withColumn("n_words", F.least(F.col("begin") + F.col("size"), F.col("to_word")) - taken_from)
        .filter("n_words > 0")
        .select("slot", "doc_id", (taken_from - F.col("begin")).alias("from_word"), "n_words")
    )


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size``, with the number of words as size."""
    return fixed(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))


def words_taken(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How much of each document the mix takes: ``doc_id, source, size, source_size, target, taken``.

    A document of a source that is repeated counts each time.  Null texts have
    size 0; a null source is a source like any other.  Rows that share an
    identifier each show what is taken of all of them together.
    """
    sizes = document_sizes(docs, id_col, text_col, source_col)
    targets = fixed(source_targets(sizes))
    taken = mix_documents(sizes, targets).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` in the proportions of the mix, as whole documents.

    A document stays once for each time that the mix takes at least half of
    it; documents without identifier stay once.  Rows that share an identifier
    are repeated alike, by the part that is taken of all of them.  Columns are
    unchanged.
    """
    taken = words_taken(docs, id_col, text_col, source_col).groupBy(F.col("doc_id").alias("_id"))
    part = F.try_divide(F.max("taken"), F.sum("size"))
    copies = taken.agg(F.round(part).cast("int").alias("_copies")).filter("_copies > 0")
    repeated = docs.join(copies, docs[id_col] == copies["_id"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*[docs[c] for c in docs.columns]).unionByName(docs.filter(docs[id_col].isNull()))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return words_taken(spark.read.parquet(f"{folder}/documents.parquet"))
