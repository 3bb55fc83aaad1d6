"""Planar geometry as Spark column expressions and flat edge tables.

Geometries are stored nested (``Lines = array<array<struct<x,y>>>``,
``Polys = array<array<array<struct<x,y>>>>``) but every spatial predicate runs
on a flat *edge table* with one row per two-point edge.  Edge tables can be
keyed by grid cells so spatial joins become equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PT_TYPE = "struct<x:double,y:double>"
LINES_TYPE = f"array<array<{PT_TYPE}>>"
POLYS_TYPE = f"array<array<array<{PT_TYPE}>>>"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- scalars


def point_segment_dist2(px, py, ax, ay, bx, by) -> Column:
    """Squared distance from a point to the closed segment a-b.

    A zero-length segment is its point (t = 0).
    """
    px, py, ax, ay, bx, by = map(col_, (px, py, ax, ay, bx, by))
    vx = bx - ax
    vy = by - ay
    len2 = vx * vx + vy * vy
    t = F.when(len2 > 0, (((px - ax) * vx + (py - ay) * vy) / len2)).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    dx = px - (ax + t * vx)
    dy = py - (ay + t * vy)
    return dx * dx + dy * dy


def point_segment_dist(px, py, ax, ay, bx, by) -> Column:
    return F.sqrt(point_segment_dist2(px, py, ax, ay, bx, by))


def orient(ax, ay, bx, by, cx, cy) -> Column:
    """Sign-carrying cross product (b - a) x (c - a)."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _within_box(px, py, ax, ay, bx, by) -> Column:
    return (
        (px >= F.least(ax, bx))
        & (px <= F.greatest(ax, bx))
        & (py >= F.least(ay, by))
        & (py <= F.greatest(ay, by))
    )


def point_on_segment(px, py, ax, ay, bx, by) -> Column:
    """True when the point lies on the closed segment (collinear and inside its box)."""
    px, py, ax, ay, bx, by = map(col_, (px, py, ax, ay, bx, by))
    return (orient(ax, ay, bx, by, px, py) == 0) & _within_box(px, py, ax, ay, bx, by)


def segments_meet(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """True when closed segments a-b and c-d share a point.

    Touching, collinear overlap and zero-length segments all count.
    """
    ax, ay, bx, by, cx, cy, dx, dy = map(col_, (ax, ay, bx, by, cx, cy, dx, dy))
    o1 = F.signum(orient(ax, ay, bx, by, cx, cy))
    o2 = F.signum(orient(ax, ay, bx, by, dx, dy))
    o3 = F.signum(orient(cx, cy, dx, dy, ax, ay))
    o4 = F.signum(orient(cx, cy, dx, dy, bx, by))
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    return (
        proper
        | ((o1 == 0) & _within_box(cx, cy, ax, ay, bx, by))
        | ((o2 == 0) & _within_box(dx, dy, ax, ay, bx, by))
        | ((o3 == 0) & _within_box(ax, ay, cx, cy, dx, dy))
        | ((o4 == 0) & _within_box(bx, by, cx, cy, dx, dy))
    )


def ray_crosses(px, py, ax, ay, bx, by) -> Column:
    """Even-odd test: does edge a-b cross the ray from p towards +x?

    The half-open y rule counts a vertex on the ray exactly once.
    """
    px, py, ax, ay, bx, by = map(col_, (px, py, ax, ay, bx, by))
    straddles = (ay > py) != (by > py)
    x_at = ax + (py - ay) * (bx - ax) / F.when(by != ay, by - ay)
    return straddles & (px < x_at)


def box_mindist(px, py, xmin, ymin, xmax, ymax) -> Column:
    """Distance from a point to the nearest point of a box (0 inside)."""
    px, py, xmin, ymin, xmax, ymax = map(col_, (px, py, xmin, ymin, xmax, ymax))
    dx = F.greatest(xmin - px, F.lit(0.0), px - xmax)
    dy = F.greatest(ymin - py, F.lit(0.0), py - ymax)
    return F.sqrt(dx * dx + dy * dy)


def box_maxdist(px, py, xmin, ymin, xmax, ymax) -> Column:
    """Distance from a point to the farthest corner of a box."""
    px, py, xmin, ymin, xmax, ymax = map(col_, (px, py, xmin, ymin, xmax, ymax))
    dx = F.greatest(F.abs(px - xmin), F.abs(px - xmax))
    dy = F.greatest(F.abs(py - ymin), F.abs(py - ymax))
    return F.sqrt(dx * dx + dy * dy)


def cell_range(lo, hi, size: float) -> Column:
    """All grid indexes floor(lo/size)..floor(hi/size) (never reversed)."""
    a = F.floor(col_(lo) / size)
    b = F.floor(col_(hi) / size)
    return F.sequence(a, F.greatest(a, b))


# ---------------------------------------------------------------- edge tables


def line_edges(df: DataFrame, geom: str, keep: list[str]) -> DataFrame:
    """One row per edge of every part of a Lines column.

    Columns: ``keep`` + part, edge, x1, y1, x2, y2.  A one-vertex part yields a
    single zero-length edge so that it still counts as its point.
    """
    parts = df.select(*keep, F.posexplode(geom).alias("part", "pts")).where(F.size("pts") > 0)
    return _edges_of(parts, "pts", keep + ["part"])


def polygon_edges(df: DataFrame, geom: str, keep: list[str]) -> DataFrame:
    """One row per ring edge of a Polys column: ``keep`` + part, ring, edge, x1..y2."""
    parts = df.select(*keep, F.posexplode(geom).alias("part", "rings"))
    rings = parts.select(*keep, "part", F.posexplode("rings").alias("ring", "pts")).where(F.size("pts") > 0)
    return _edges_of(rings, "pts", keep + ["part", "ring"])


def _edges_of(df: DataFrame, pts: str, keep: list[str]) -> DataFrame:
    n = F.size(pts)
    pairs = F.when(
        n == 1, F.array(F.struct(F.col(pts)[0].alias("a"), F.col(pts)[0].alias("b")))
    ).otherwise(
        F.arrays_zip(
            F.slice(pts, 1, n - 1).alias("a"),
            F.slice(pts, 2, n - 1).alias("b"),
        )
    )
    e = df.select(*keep, F.posexplode(pairs).alias("edge", "ab"))
    return e.select(
        *keep,
        "edge",
        F.col("ab.a.x").alias("x1"),
        F.col("ab.a.y").alias("y1"),
        F.col("ab.b.x").alias("x2"),
        F.col("ab.b.y").alias("y2"),
    )


def edges_to_cells(edges: DataFrame, size: float, gx: str = "gx", gy: str = "gy") -> DataFrame:
    """Repeat each edge for every grid cell its bounding box overlaps."""
    return edges.withColumn(
        gx, F.explode(cell_range(F.least("x1", "x2"), F.greatest("x1", "x2"), size))
    ).withColumn(gy, F.explode(cell_range(F.least("y1", "y2"), F.greatest("y1", "y2"), size)))


def first_vertices_of_lines(df: DataFrame, geom: str, keep: list[str]) -> DataFrame:
    """One row per line part with its first vertex (px, py)."""
    return (
        df.select(*keep, F.posexplode(geom).alias("part", "pts"))
        .where(F.size("pts") > 0)
        .select(*keep, "part", F.col("pts")[0]["x"].alias("px"), F.col("pts")[0]["y"].alias("py"))
    )


def first_vertices_of_polygons(df: DataFrame, geom: str, keep: list[str]) -> DataFrame:
    """One row per polygon ring with its first vertex (px, py)."""
    parts = df.select(*keep, F.posexplode(geom).alias("part", "rings"))
    return (
        parts.select(*keep, "part", F.posexplode("rings").alias("ring", "pts"))
        .where(F.size("pts") > 0)
        .select(*keep, "part", "ring", F.col("pts")[0]["x"].alias("px"), F.col("pts")[0]["y"].alias("py"))
    )


def vertex_count(geom: Column, depth: int) -> Column:
    """Total vertices of a nested geometry of the given depth (2 = Lines, 3 = Polys)."""
    flat = geom
    for _ in range(depth - 1):
        flat = F.flatten(flat)
    return F.coalesce(F.size(flat), F.lit(0)).cast("bigint") if depth else F.lit(0)


def all_vertices(geom: Column, depth: int) -> Column:
    flat = geom
    for _ in range(depth - 1):
        flat = F.flatten(flat)
    return flat
