"""Keep the raw road line table current from streams of OSM node and way rows.

Node and way rows arrive as file streams (new Parquet files in a landing
folder), possibly late, repeated or out of version order.  Both streams are
mapped to one schema and unioned into a single streaming query whose
``foreachBatch`` merges each micro-batch into three state tables:

* current nodes: highest version per node_id (version wins, not arrival);
* current ways: highest version per way_id;
* roads: the assembled lines of every way touched by the batch (a changed
  way, or a way referencing a moved or newly arrived node), upserted by
  osm_id; ways left with fewer than two vertices are removed.

Each table is divided by identifier into parts, and a batch writes anew only
the parts that hold rows it changes.  A small manifest for each epoch, written
last, lists the folders of all parts, so a crash never leaves the tables out of
step.  Spark's checkpoint records source offsets; an epoch replayed after a
restart finds its manifest already in place and is skipped, so rows are neither
lost nor applied twice.  Of the parts and manifests that a run writes, it keeps
those of the last two epochs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import osm
from roadrisk.sources.stages import read_json, write_json

#: Key and columns of the state tables.
TABLES = {
    "nodes": ("node_id", "node_id bigint, version int, lon double, lat double"),
    "ways": ("way_id", "way_id bigint, version int, node_ids array<bigint>, tags map<string,string>"),
    "roads": ("osm_id", "osm_id bigint, highway string, tags map<string,string>, way array<array<struct<x:double,y:double>>>"),
}
#: Identifiers in one part.  New objects have the highest identifiers, so most of a batch falls into few parts.
SPAN = 1 << 20


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: the folder itself, or a glob matching one file."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


class RoadStreamState:
    """The committed state tables of a road stream under one shared folder.

    A table is a dict from part number to the folder, relative to the root,
    that holds the part.  ``span`` must stay the same for one folder.
    """

    def __init__(self, spark: SparkSession, root: str, span: int = SPAN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.span = span
        self.fs = spark._jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.written: set[str] = set()
        self.used: list[set[str]] = []

    def _names(self, pattern: str) -> list[str]:
        found = self.fs.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")) or []
        return sorted(status.getPath().getName() for status in found)

    def committed(self) -> tuple[int, dict[str, dict[str, str]]]:
        """The last complete epoch and its tables; epoch -1 before the first."""
        for name in reversed(self._names("epoch-*.json")):
            if (tables := read_json(self.spark, f"{self.root}/{name}")) is not None:
                return int(name[6:-5]), tables
        return -1, {name: {} for name in TABLES}

    def part(self, key: str):
        return F.floor(F.col(key) / self.span)

    def parts_of(self, rows: DataFrame, key: str) -> set[str]:
        """Numbers of the parts that the rows belong to; their count is bounded by the parts of a table."""
        return {str(r[0]) for r in rows.select(self.part(key)).distinct().collect()}

    def read(self, name: str, parts: dict[str, str]) -> DataFrame:
        schema = TABLES[name][1]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in parts.values()])

    def roads(self) -> DataFrame:
        return self.read("roads", self.committed()[1]["roads"])

    def write(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Write rows to new parts; parts without rows are left out."""
        folder = f"data-{uuid.uuid4().hex}/{name}"
        rows.withColumn("part", self.part(TABLES[name][0])).repartition("part").write.partitionBy("part").parquet(f"{self.root}/{folder}")
        parts = {found.removeprefix("part="): f"{folder}/{found}" for found in self._names(f"{folder}/part=*")}
        self.written.update(parts.values())
        return parts

    def commit(self, epoch: int, tables: dict[str, dict[str, str]]) -> None:
        manifest = f"epoch-{epoch:012d}.json"
        write_json(self.spark, f"{self.root}/{manifest}", tables)
        self.written.add(manifest)
        self.used = [*self.used[-1:], {manifest, *(folder for parts in tables.values() for folder in parts.values())}]
        for old in self.written.difference(*self.used):
            self.fs.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{old}"), True)
        self.written.intersection_update(set.union(*self.used))


def _latest(df: DataFrame, key: str) -> DataFrame:
    """Highest version per key (rows equal in key and version are copies)."""
    return df.groupBy(key).agg(F.max_by(F.struct(*[c for c in df.columns if c != key]), "version").alias("r")).select(key, "r.*")


def apply_batch(state: RoadStreamState, batch: DataFrame, epoch: int) -> None:
    """Merge one micro-batch of unioned node and way rows into the state tables."""
    if state.committed()[0] >= epoch:
        return
    batch = batch.persist()
    try:
        _merge(state, batch, epoch)
    finally:
        batch.unpersist()


def _merge(state: RoadStreamState, batch: DataFrame, epoch: int) -> None:
    batch = batch.where(F.col("id").isNotNull()).withColumn("version", F.col("version").cast("int"))
    incoming = {
        "nodes": batch.where(F.col("kind") == "n").select(F.col("id").alias("node_id"), "version", "lon", "lat"),
        "ways": batch.where(F.col("kind") == "w").select(F.col("id").alias("way_id"), "version", "node_ids", "tags"),
    }
    tables, changed = state.committed()[1], {}

    def replace(name: str, touched: set[str], merged) -> tuple[DataFrame, DataFrame]:
        """Write the touched parts anew as ``merged`` makes them; returns their rows before and after."""
        before = state.read(name, {part: folder for part, folder in tables[name].items() if part in touched})
        written = state.write(name, merged(before)) if touched else {}
        tables[name] = {part: folder for part, folder in tables[name].items() if part not in touched} | written
        return before, state.read(name, written)

    for name, rows in incoming.items():
        key = TABLES[name][0]
        before, after = replace(name, state.parts_of(rows, key), lambda old: _latest(old.unionByName(rows), key))
        changed[name] = after.join(before, [key, "version"], "left_anti").select(key)

    ways = state.read("ways", tables["ways"])
    touched_by_nodes = osm.way_references(ways).join(changed["nodes"], "node_id", "left_semi").select("way_id")
    affected = changed["ways"].unionByName(touched_by_nodes).distinct().checkpoint()
    affected_ways = ways.join(affected, "way_id", "left_semi")
    lines = osm.assemble_lines(affected_ways, osm.projected_nodes(state.read("nodes", tables["nodes"])))
    fresh = affected_ways.join(lines, "way_id").select(
        F.col("way_id").alias("osm_id"),
        F.try_element_at("tags", F.lit("highway")).alias("highway"),
        "tags",
        F.array("pts").alias("way"),
    )
    replace("roads", state.parts_of(affected, "way_id"),
            lambda old: old.join(affected.withColumnRenamed("way_id", "osm_id"), "osm_id", "left_anti").unionByName(fresh))
    state.commit(epoch, tables)


def unified_stream(spark: SparkSession, nodes_path: str, ways_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Node and way file streams mapped to one schema and unioned; the limit on new files holds for each of them."""
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    node_schema = spark.read.parquet(nodes_path).schema
    way_schema = spark.read.parquet(ways_path).schema
    n = spark.readStream.options(**limit).schema(node_schema).parquet(stream_source_path(spark, nodes_path)).select(
        F.lit("n").alias("kind"), F.col("node_id").alias("id"), "version", "lon", "lat",
        F.lit(None).cast("array<bigint>").alias("node_ids"), F.lit(None).cast("map<string,string>").alias("tags"),
    )
    w = spark.readStream.options(**limit).schema(way_schema).parquet(stream_source_path(spark, ways_path)).select(
        F.lit("w").alias("kind"), F.col("way_id").alias("id"), "version",
        F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"), "node_ids", "tags",
    )
    return n.unionByName(w)


def run_road_stream(spark: SparkSession, nodes_path: str, ways_path: str, state_root: str,
                    max_files_per_trigger: int | None = None, once: bool = True, span: int = SPAN):
    """Start (and with ``once``, drain) the streaming road ingest.

    State tables and the streaming checkpoint live under ``state_root``.
    Returns the StreamingQuery.
    """
    state = RoadStreamState(spark, f"{state_root.rstrip('/')}/state", span)
    stream = unified_stream(spark, nodes_path, ways_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: apply_batch(state, df, epoch)).option(
        "checkpointLocation", f"{state_root.rstrip('/')}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def streamed_roads(spark: SparkSession, state_root: str) -> DataFrame:
    """The road table as last committed by the stream."""
    return RoadStreamState(spark, f"{state_root.rstrip('/')}/state").roads()

