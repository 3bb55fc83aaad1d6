"""Steps that several corpus operators share: fixing a table, positions in a stream, word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.session import checkpoint_dir

#: A run of ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def fixed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as 0."""
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    return F.when(trimmed != "", F.size(F.split(trimmed, WHITE_SPACE))).otherwise(0).cast("long")


def stream_positions(rows: DataFrame, groups: list[str], cell: str, order: list[str], size: str) -> DataFrame:
    """Add ``start``, the summed ``size`` of all earlier rows of the group, and ``row_no``, their count.

    Rows of a group follow ``cell``, then ``order``.  Running sums are taken
    inside each cell, and a small table with one row per cell carries the
    offsets, so no task sees a whole group.  ``groups`` and ``cell`` hold no
    nulls.
    """
    keys = [*groups, cell]
    before = Window.partitionBy(*groups).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows")).select(
        *keys,
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"),
    )
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (
        rows.join(offsets, keys)
        .withColumn("start", F.col("_start") + F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size))
        .withColumn("row_no", F.col("_first") + F.row_number().over(inside) - 1)
        .drop("_start", "_first")
    )


def first_rows(rows: DataFrame, groups: list[str], order: list[Column], limit: int, rank: str) -> DataFrame:
    """The first ``limit`` rows of each group, numbered from 1 in ``rank``.

    Each group is first cut down in several shares, so no task sorts all of it.
    """
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    shared = rows.withColumn("_share", F.pmod(F.xxhash64(*rows.columns), F.lit(shares)))
    few = shared.withColumn(rank, place(*groups, "_share")).where(F.col(rank) <= limit).drop("_share")
    return few.withColumn(rank, place(*groups)).where(F.col(rank) <= limit)
