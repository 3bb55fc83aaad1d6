"""Dense, ordered row numbers without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition sends every row to one
task.  Instead rows are range-partitioned on the order keys, sorted inside
each partition, materialised with a reliable checkpoint (so the layout is
fixed and survives executor loss), and numbered as
``offset[partition] + position inside the partition``.  Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order_cols: list[str],
    out: str,
    num_partitions: int | None = None,
    then: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``out`` = 1..N following ``order_cols`` (ties in any order).

    ``then`` may apply an order-preserving narrow step (such as exploding each
    row into sub-rows in order) before numbering.  It runs after the shuffle and
    the checkpoint, so neither holds sub-rows, and must give the same rows each time.
    """
    return number_rows_with_total(df, order_cols, out, num_partitions, then)[0]


def number_rows_with_total(
    df: DataFrame,
    order_cols: list[str],
    out: str,
    num_partitions: int | None = None,
    then: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, int]:
    """As :func:`number_rows`, also returning the row count N."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    num = fixed.rdd.getNumPartitions()
    if then is not None:
        fixed = then(fixed)
    counts = dict(
        (r["pid"], r["n"])
        for r in fixed.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for pid in range(num):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.spark_partition_id() + 1) if offsets else F.lit(0)
    return fixed.withColumn(out, offset + F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)) + 1), total
