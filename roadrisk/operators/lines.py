"""Line operators: parts, densified pieces, segment ends and midpoints.

A road edge of length L becomes n = max(1, ceil(L / max_len)) equal pieces;
piece k spans fractions k/n..(k+1)/n of the edge, so original vertices are
kept, short edges are never merged and a zero-length edge is one piece.
Parts, edges and pieces are generated in order by nested ``posexplode`` so
the pieces of one road come out in (part, edge, piece) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.geometry import line_edges
from roadrisk.operators.ids import number_rows

MAX_SEGMENT_LENGTH = 40.0


def edge_pieces(edges: DataFrame, max_len: float = MAX_SEGMENT_LENGTH) -> DataFrame:
    """Cut each edge (x1, y1, x2, y2) into equal pieces of at most ``max_len``.

    Adds piece, and replaces the edge ends with the piece ends; mid_x, mid_y is
    the piece's midpoint.
    """
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    n = F.greatest(F.lit(1), F.ceil(F.sqrt(dx * dx + dy * dy) / max_len).cast("int"))
    e = edges.withColumns({"_ax": F.col("x1"), "_ay": F.col("y1"), "_dx": dx, "_dy": dy, "_n": n})
    e = e.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    k = F.col("piece").cast("double")
    nn = F.col("_n").cast("double")
    fa, fb, fm = k / nn, (k + 1) / nn, (k + 0.5) / nn
    return e.withColumns(
        {
            "x1": F.col("_ax") + F.col("_dx") * fa,
            "y1": F.col("_ay") + F.col("_dy") * fa,
            "x2": F.col("_ax") + F.col("_dx") * fb,
            "y2": F.col("_ay") + F.col("_dy") * fb,
            "mid_x": F.col("_ax") + F.col("_dx") * fm,
            "mid_y": F.col("_ay") + F.col("_dy") * fm,
        }
    ).drop("_ax", "_ay", "_dx", "_dy", "_n")


def segment_lines(df: DataFrame, max_len: float = MAX_SEGMENT_LENGTH) -> DataFrame:
    """Unnumbered pieces of roads (osm_id, highway, geom), in road order within a partition."""
    return edge_pieces(line_edges(df, "geom", ["osm_id", "highway"]), max_len)


def segment_roads(roads: DataFrame, max_len: float = MAX_SEGMENT_LENGTH, num_partitions: int | None = None) -> DataFrame:
    """Road segments stage: one row per piece with dense ids.

    segment_id numbers all pieces 1..N in (osm_id, part, edge, piece) order.
    Roads (not pieces) are range-partitioned by osm_id; pieces are generated
    after the shuffle so the larger exploded table is never shuffled for ids.
    """
    numbered = number_rows(
        roads.select("osm_id", "highway", "geom"),
        ["osm_id"],
        "segment_id",
        num_partitions=num_partitions,
        then=lambda d: segment_lines(d, max_len),
    )
    return numbered.select(
        "segment_id",
        "osm_id",
        F.col("part").cast("int").alias("part"),
        F.col("edge").cast("int").alias("edge"),
        F.col("piece").cast("int").alias("piece"),
        "highway",
        "x1",
        "y1",
        "x2",
        "y2",
        "mid_x",
        "mid_y",
    )


def segment_midpoints(df: DataFrame, fraction: float = 0.5, out_x: str = "mid_x", out_y: str = "mid_y") -> DataFrame:
    """The point at ``fraction`` along each two-point segment (x1, y1) -> (x2, y2)."""
    return df.withColumns(
        {
            out_x: F.col("x1") + fraction * (F.col("x2") - F.col("x1")),
            out_y: F.col("y1") + fraction * (F.col("y2") - F.col("y1")),
        }
    )


def segment_length(x1="x1", y1="y1", x2="x2", y2="y2"):
    dx = F.col(x2) - F.col(x1)
    dy = F.col(y2) - F.col(y1)
    return F.sqrt(dx * dx + dy * dy)
