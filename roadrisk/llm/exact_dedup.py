"""Exact deduplication by sorting document contents.

Documents are range-partitioned on the head of their normalised text, with
splitters that Spark samples, and sorted by the whole text.  Equal texts are
then neighbours: each row is compared in full with the one before it, and the
first row of a run of equal texts is the one that stays.

A text with very many copies would fill one range.  The range key therefore
ends in a salt taken from the identifier, which divides such a text into
several runs.  Runs are merged afterwards from one small row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.shared import WHITE_SPACE, fixed

HEAD_CHARS = 24


def text_hash(text: Column) -> Column:
    """SHA-256 of the normalised text."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every document which row of its group of equal texts stays.

    Texts are equal when they match after all ASCII white space is deleted; a
    null text counts as empty, and empty texts form a group like any other.
    The row with the most characters stays, then the one with the smallest
    identifier (null last).  Rows that repeat an identifier share its verdict.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text).
    """
    salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.char_length(text).alias("n_chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("body"),
    ).select(
        "*",
        F.substring("body", 1, HEAD_CHARS).alias("head"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    )
    neighbours = Window.partitionBy("head", "salt").orderBy("body", F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    starts_run = ~F.col("body").eqNullSafe(F.lag("body").over(neighbours))
    runs = (
        rows.repartitionByRange("head", "salt")
        .withColumn("best", F.when(starts_run, F.struct("doc_id", "n_chars")))
        .withColumn("best", F.last("best", ignorenulls=True).over(neighbours))
        .select("doc_id", "salt", F.sha2("body", 256).alias("text_sha256"), "best")
    )
    runs = fixed(runs)

    same_text = Window.partitionBy("text_sha256")
    best_first = same_text.orderBy(F.desc("n_chars"), F.asc_nulls_last("keep_id")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    groups = (
        runs.groupBy("text_sha256", "salt")
        .agg(
            F.first("best.doc_id").alias("keep_id"),
            F.first("best.n_chars").alias("n_chars"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            "text_sha256",
            "salt",
            F.first("keep_id").over(best_first).alias("keep_id"),
            F.sum("rows").over(same_text).alias("group_size"),
        )
    )
    return runs.join(groups, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; columns are unchanged.

    Rows are matched by identifier and text, as identifiers may be missing or repeat.
    """
    dropped = mark_copies(docs, id_col, text_col).filter(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped"), F.col("text_sha256").alias("_sha256")
    )
    same_row = docs[id_col].eqNullSafe(dropped["_dropped"]) & (text_hash(docs[text_col]) == dropped["_sha256"])
    return docs.join(dropped, same_row, "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return mark_copies(spark.read.parquet(f"{folder}/documents.parquet"))
