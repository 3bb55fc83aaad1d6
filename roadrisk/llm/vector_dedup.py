"""Near-duplicate embeddings by p-stable hashing.

Normalised vectors are projected on random Gaussian directions and the
projections cut into steps; vectors that share all steps of a table share a
bucket.  Within a bucket every pair gets an exact cosine in double precision.
The number of projections grows with the logarithm of the rows, so that a
bucket holds about one unrelated vector at any size; more tables make up for it.
Equal vectors are counted first and compared as one.

A bucket is dealt out as pairs of small blocks, so a cluster of any size is
compared by many tasks, and only counts and one link for each vector leave a
block.  A pair that meets in several tables counts in the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from roadrisk.llm.shared import fixed
from roadrisk.operators.components import connected_components

COSINE = 0.93
STEP = 2.0
#: Share of the pairs at the least cosine that meet in some bucket.
RECALL = 0.995
BLOCK = 256


def usable(vector, label) -> F.Column:
    """Whether a row can have links at all."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return label.isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def unit_rows(vectors: pd.Series | np.ndarray) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def same_step(cosine: float) -> float:
    """Chance that one projection puts two unit vectors with this cosine in the same step."""
    steps = STEP / math.sqrt(2 - 2 * cosine)
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps * steps / 2))


def table_sizes(rows: int) -> tuple[int, int]:
    """Tables, and projections in each, for labels of up to so many vectors."""
    projections = max(10, math.ceil(math.log(max(rows, 1)) / -math.log(same_step(0.0))))
    return math.ceil(math.log(1 - RECALL) / math.log(1 - same_step(COSINE) ** projections)), projections


def bucket_hashes(tables: int, projections: int):
    """Function from vectors to one bucket for each table; vectors may differ in length from row to row."""

    @F.pandas_udf(ArrayType(LongType()))
    def hashes(vectors: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for length, same in vectors.groupby(vectors.map(len)):
            draw = np.random.default_rng(int(length))
            directions = draw.standard_normal((length, tables * projections))
            steps = np.floor((unit_rows(same) @ directions) / STEP + draw.random(tables * projections)).astype(np.int64)
            odd = draw.integers(1, 2**62, projections) * 2 + 1
            buckets = (steps.reshape(-1, tables, projections) * odd).sum(axis=2) + np.arange(tables) * 0x9E3779B97F4A7C1 + length
            found[same.index] = pd.Series(list(buckets), index=same.index)
        return found

    return hashes


def block_links(block: dict[str, np.ndarray]) -> list[np.ndarray] | None:
    """Links within one pair of blocks: for each vector their number, and the smallest vector that it is joined to here."""
    rows = unit_rows(block["vector"])
    linked = rows @ rows.T >= COSINE
    np.fill_diagonal(linked, False)
    part = block["part"]
    if block["first"][0] != block["second"][0]:  # pairs within one block are counted where it meets itself
        linked &= part[:, None] != part[None, :]
    has_link = linked.any(axis=1)
    if not has_link.any():
        return None
    ids, tables, new = block["vec_id"], np.stack(block["tables"]), linked.copy()
    for earlier in range(block["table"][0]):
        new &= tables[:, earlier][:, None] != tables[:, earlier][None, :]
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
    return [ids[has_link], (new @ block["copies"])[has_link], root[has_link]]


def _groups(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """``block_links`` for the groups between neighbouring starts, on slices, as most groups hold few rows."""
    columns = {name: rows[name].to_numpy() for name in rows.columns}
    found = (block_links({name: values[a:b] for name, values in columns.items()}) for a, b in zip(starts, starts[1:]))
    links = [np.concatenate(values) for values in zip(*filter(None, found))] or [np.array([], dtype=np.int64)] * 3
    return pd.DataFrame(dict(zip(("vec_id", "n_links", "root"), links)))


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``block_links`` for sorted rows; the last group of a batch waits for the next batch."""
    keys, rest = ["bucket", "first", "second"], None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = batch[keys].to_numpy()
        starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)])
        rest = batch.iloc[starts[-1]:]
        yield _groups(batch, starts)
    if rest is not None:
        yield _groups(rest, np.array([0, len(rest)]))


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links and classes of all vectors: ``vec_id, n_links, component_id, kept``.

    Vectors with the same label are linked if their cosine is 0.93 or more.
    Vectors that are null, zero or hold a null or non-finite number, and rows
    without label, have no links and are alone in their component.
    Identifiers are unique and not null.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    content = ["label", "vector"]
    different = fixed(
        rows.filter(usable(F.col("vector"), F.col("label"))).groupBy(*content).agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    )
    largest = different.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    hashed = fixed(different.withColumn("tables", bucket_hashes(*table_sizes(largest))("vector")))
    places = hashed.select("vec_id", "label", F.posexplode("tables").alias("table", "hash")).select(
        "vec_id", "table", F.xxhash64("label", "table", "hash").alias("bucket")
    )
    shared = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    members = (
        places.join(fixed(shared), "bucket")
        .withColumn("blocks", blocks)
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("vec_id", "table", "bucket", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
    )
    keys = ["bucket", "first", "second"]
    found = fixed(
        members.join(hashed.drop("label"), "vec_id").repartition(*keys).sortWithinPartitions(*keys)
        .mapInPandas(_links, "vec_id long, n_links long, root long")
    )
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    classes = connected_components(found, "vec_id", "root").select(F.col("node").alias("vec_id"), F.col("component").alias("class"))
    results = counts.join(classes, "vec_id", "left").withColumnRenamed("vec_id", "first")
    repeated = different.filter("copies > 1").select(*content, F.col("vec_id").alias("first"), "copies")
    return (
        rows.join(repeated, content, "left").select("vec_id", F.coalesce("first", "vec_id").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"))
        .join(results, "first", "left")
        .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("class", "first").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates in the whole ``embeddings`` table."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
