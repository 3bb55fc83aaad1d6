"""Stage tables: finished versions, found by what they were made from.

A stage ``<root>/<layer>/<name>`` has one manifest for each version, named for
the fingerprint of its inputs, parameters and code.  The files of a version
are written to a folder of their own first; its manifest, which lists them all
with their sizes, is written last.  A version counts only if every listed file
is there in full, so neither a stop at any moment nor an unfinished copy of
the stages leaves anything that could be taken for one.  Nothing is renamed,
and files are reached through the Hadoop FileSystem API, so the root may be a
shared file system or an object store.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_signature(spark: SparkSession, path: str) -> list:
    """Names, sizes and modification times of the files under a path."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return [path, None]
    it = fs.listFiles(p, True)
    sig = []
    while it.hasNext():
        st = it.next()
        sig.append([st.getPath().toString(), st.getLen(), st.getModificationTime()])
    sig.sort()
    return [path, sig]


def _code_version() -> str:
    """Hash of the library sources, so changed code never reuses old stages."""
    h = hashlib.sha1()
    base = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for dirpath, _, files in sorted(os.walk(base)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(f.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


CODE_VERSION = _code_version()


def fingerprint(*parts) -> str:
    """Stable hash of upstream fingerprints, parameters and the code version."""
    blob = json.dumps([CODE_VERSION, *parts], sort_keys=True, default=str)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


_OPENED: dict[tuple[str, str], DataFrame] = {}


def open_version(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage version folder once per session.

    Version folders are never modified, so the DataFrame (with its file listing and schema) can be reused.
    """
    key = (spark.sparkContext.applicationId, path)
    if key not in _OPENED:
        _OPENED[key] = spark.read.parquet(path)
    return _OPENED[key]


def _files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Sizes of the files under a folder, by their path within it."""
    fs, top = _fs(spark, folder)
    found, sizes = fs.listFiles(top, True) if fs.exists(top) else None, {}
    start = len(fs.makeQualified(top).toString()) + 1
    while found is not None and found.hasNext():
        status = found.next()
        sizes[status.getPath().toString()[start:]] = status.getLen()
    return sizes


def read_json(spark: SparkSession, path: str):
    """Content of a JSON file; None if there is none or a stop cut it short."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except ValueError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content) -> None:
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()


class StageStore:
    """Versioned stage tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest(self, layer: str, name: str, fp: str) -> str:
        return f"{self.root}/{layer}/{name}/v-{fp}.json"

    def finished(self, layer: str, name: str, fp: str) -> str | None:
        """Folder of the version with fingerprint ``fp`` if it is complete."""
        listed = read_json(self.spark, self.manifest(layer, name, fp))
        if listed is None:
            return None
        folder = f"{self.root}/{layer}/{name}/{listed['folder']}"
        there = _files(self.spark, folder)
        return folder if all(there.get(file) == size for file, size in listed["files"].items()) else None

    def write(self, df: DataFrame, layer: str, name: str, fp: str, partition_by: list[str] | None = None,
              validate=None, format: str = "parquet") -> str:
        """Write ``df`` as the version with fingerprint ``fp``; returns the folder of the version.

        ``validate`` (optional) is called with the written table before it
        becomes a version; if it raises, there is none.  If another run has
        finished the same version meanwhile, that one counts.
        """
        folder = f"data-{uuid.uuid4().hex}"
        written = f"{self.root}/{layer}/{name}/{folder}"
        # Coordinates and measures take a sixth less room than with the default codec.
        packing = {"compression": "zstd"} if format == "parquet" else {}
        df.write.save(written, format=format, partitionBy=partition_by or [], **packing)
        if validate is not None:
            validate(self.spark.read.load(written, format=format))
        if found := self.finished(layer, name, fp):
            return found
        write_json(self.spark, self.manifest(layer, name, fp), {"folder": folder, "files": _files(self.spark, written)})
        return written

    def build(self, layer: str, name: str, fp: str, make, partition_by: list[str] | None = None,
              validate=None) -> DataFrame:
        """Reuse the finished version with fingerprint ``fp`` or build and write it.

        ``make`` is called only when there is no such version; an error in it
        or in the write propagates.
        """
        path = self.finished(layer, name, fp) or self.write(make(), layer, name, fp, partition_by, validate)
        return open_version(self.spark, path)
