"""Shards of nearly equal size, cut along a key.

A sample in which a record's chance grows with its size gives quantile
boundaries, and these divide the key space into many small ranges.  A range
that is still too full, because one key is very common, is subdivided.  Exact
sizes per range then place every record on one line from 0 to the total size,
and shards are equal lengths of that line.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.shared import fixed, stream_positions

#: Key ranges, and sampled keys per range; both fix how much reaches the driver.
RANGES, SAMPLES_PER_RANGE = 4096, 16
#: Share of a shard above which a range is subdivided.
OVERFULL = 0.05


def sampled_splitters(rows: DataFrame, total: int) -> list[float]:
    """Quantiles of a size-weighted sample of ``key``, at most ``RANGES - 1`` of them."""
    # a record is drawn size / step times, rounded up or down by a hash of its identifier
    chance = F.pmod(F.xxhash64("id", F.lit("splitters")), F.lit(1 << 30)) / (1 << 30)
    drawn = F.floor(F.col("size") * F.lit(RANGES * SAMPLES_PER_RANGE / max(total, 1)) + chance)
    sample = rows.select("key", drawn.alias("n")).filter("n > 0")
    shares = ", ".join(f"{i / RANGES}D" for i in range(1, RANGES))
    found = sample.agg(F.expr(f"percentile(key, array({shares}), n)")).first()[0]
    return sorted(set(found or []))


def shard_records(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``id, key, size``.

    ``key`` is a number; records with equal keys stay in one shard, unless
    they outgrow a range and are subdivided.  Repeated identifiers are
    separate records.  An empty table gives an empty result.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    splits = [-math.inf, *sampled_splitters(rows, total), math.inf]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    ranged = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(rows)
    room = max(total * OVERFULL / shards, 1)
    overfull = (
        ranged.groupBy("range").agg(F.sum("size").alias("_size")).filter(F.col("_size") > room)
        .select("range", F.ceil(F.col("_size") / room).alias("parts"))
    )
    # at most one row per range, so its size is bounded by RANGES
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0))
    celled = ranged.join(F.broadcast(overfull), "range", "left").withColumn("cell", F.struct("range", part.alias("part"))).drop("range", "parts")
    placed = stream_positions(celled, [], "cell", ["key", "id"], "size")
    same_key = Window.partitionBy("cell", "key")
    placed = placed.withColumn("shard", F.floor(F.min("start").over(same_key) * shards / F.lit(max(total, 1))).cast("int"))
    placed = fixed(placed.drop("cell", "start"))
    firsts = placed.groupBy("shard").agg(F.min("row_no").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("row_no") - F.col("_first")).drop("row_no", "_first")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place documents in shards of nearly equal UTF-8 size, equal texts next to each other.

    Each document counts its bytes plus 8 for its identifier; a null text has
    no bytes.  Returns ``doc_id, size, text_crc32, shard, slot``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = fixed(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).cast("double").alias("key"),
        )
    )
    return shard_records(rows, shards).select(F.col("id").alias("doc_id"), "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as one folder ``shard=N`` for each shard.

    Every row is written once.  Rows with equal identifier and text go to the
    same shard.
    """
    placed = shard_documents(docs, shards, id_col, text_col).groupBy(F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc32")).agg(F.min("shard").alias("shard"))
    same_row = docs[id_col].eqNullSafe(placed["_id"]) & (F.crc32(F.coalesce(docs[text_col], F.lit(""))) == placed["_crc32"])
    docs.join(placed, same_row).drop("_id", "_crc32").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shards of the whole ``documents`` table, balanced by bytes."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
