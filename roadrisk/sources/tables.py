"""Readers for the raw input layers.

Inputs are Parquet datasets named after their layer inside one folder (a
local path or any Hadoop file-system URI).  Readers return lazy DataFrames so
Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LAYERS = ("states", "osm_nodes", "osm_ways", "flowlines", "waterbodies", "dem_scenes", "dem_cells")

# Key columns of each raw layer: the columns that fix one row.
LAYER_KEYS = {
    "states": ["adm1_code"],
    "osm_nodes": ["node_id", "version"],
    "osm_ways": ["way_id", "version"],
    "flowlines": ["objectid"],
    "waterbodies": ["objectid"],
    "dem_scenes": ["scene_id"],
    "dem_cells": ["scene_id", "col", "row"],
}


def layer_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_layer(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw layer ``<folder>/<name>.parquet``."""
    return spark.read.parquet(layer_path(folder, name))


def layer_exists(spark: SparkSession, folder: str, name: str) -> bool:
    from roadrisk.sources.stages import path_exists

    return path_exists(spark, layer_path(folder, name))
