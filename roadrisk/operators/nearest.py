"""Exact nearest-edge distance with no search radius.

Brute force compares every point with every edge.  Here the search is pruned
top-down over a quadtree of grid cells, built from equi-joins and aggregates:

* Points are bucketed into *point cells* of the finest size; edges into
  *edge groups* by their midpoint, each group summarised by its bounding box.
  Coarser levels group both by ``fanout`` x ``fanout`` blocks.
* Level by level, a point cell keeps only the edge groups that can hold the
  nearest edge of some point in it.  With c the cell centre, r its
  half-diagonal and U = min over groups of the distance from c to the far
  corner of the group's box (an upper bound on c's nearest distance), a group
  is kept when the distance from c to its box is at most U + 2r.  By the
  triangle inequality that keeps every edge that is nearest (or tied nearest)
  to any point of the cell.  Children inherit their parent's kept groups.
* At the finest level groups are replaced by their edges, pruned the same
  way with exact edge distances, and each point joins its cell's candidates.

The top level is a single cell and a single group, so the first pairing is
an equi-join on that one key; every later step only refines kept pairs, and
the work follows the data instead of the area.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.functions.geometry import box_maxdist, box_mindist, point_segment_dist

DEFAULT_FINEST = 250.0
#: Distances that a task holds at a time.
PAIRS_AT_ONCE = 1 << 15


def _per_cell():
    """The pruning bound is a per-cell minimum over that cell's candidates:
    one exchange and a sort instead of an aggregate joined back."""
    return Window.partitionBy("pkx", "pky", "layer")
DEFAULT_FANOUT = 4


def _level_keys(df: DataFrame, gx: str, gy: str, div: int, ox: str, oy: str) -> DataFrame:
    return df.withColumns({ox: F.floor(F.col(gx) / div), oy: F.floor(F.col(gy) / div)})


def nearest_edge_candidates(
    point_cells: DataFrame,
    edges: DataFrame,
    id_cols: list[str],
    finest: float = DEFAULT_FINEST,
    fanout: int = DEFAULT_FANOUT,
    cells_are_distinct: bool = False,
) -> DataFrame | None:
    """Candidate edges for each occupied finest point cell and edge layer.

    ``point_cells`` has integer cell keys cx, cy (floor(x / finest)); with
    ``cells_are_distinct`` it is taken as an already materialised distinct
    table.  ``edges`` has ``id_cols`` + x1, y1, x2, y2 and optionally an
    integer ``layer``: every layer is searched independently in the same
    pass.  Returns cx, cy, layer, ``id_cols``, x1..y2, or None when there are
    no edges.
    """
    if "layer" not in edges.columns:
        edges = edges.withColumn("layer", F.lit(0))
    e = edges.select("layer", *id_cols, "x1", "y1", "x2", "y2").withColumns(
        {
            "ex": F.floor((F.col("x1") + F.col("x2")) / (2 * finest)),
            "ey": F.floor((F.col("y1") + F.col("y2")) / (2 * finest)),
        }
    )
    pc = point_cells.select("cx", "cy")
    if not cells_are_distinct:
        pc = pc.distinct().checkpoint(eager=True)
    # One pass for both extents; the edge count tells whether there is anything to search.
    both = e.select(F.col("ex").alias("a"), F.col("ey").alias("b"), F.lit(1).alias("is_edge")).unionByName(
        pc.select(F.col("cx").alias("a"), F.col("cy").alias("b"), F.lit(0).alias("is_edge"))
    )
    ext = both.agg(
        F.min("a").alias("a"), F.min("b").alias("b"), F.max("a").alias("c"), F.max("b").alias("d"),
        F.sum("is_edge").alias("edges"), F.count(F.lit(1)).alias("rows"),
    ).collect()[0]
    if not ext["edges"] or ext["rows"] == ext["edges"]:
        return None
    gx0, gy0 = ext["a"], ext["b"]
    span = ext["c"] - gx0 + 1, ext["d"] - gy0 + 1
    levels = max(0, math.ceil(math.log(max(span), fanout))) if max(span) > 1 else 0

    # Relative integer keys so the top level collapses to the single cell (0, 0).
    pc = pc.withColumns({"kx": F.col("cx") - gx0, "ky": F.col("cy") - gy0})
    e = e.withColumns({"kx": F.col("ex") - gx0, "ky": F.col("ey") - gy0})

    groups0 = e.groupBy("layer", "kx", "ky").agg(
        F.min(F.least("x1", "x2")).alias("bxmin"),
        F.min(F.least("y1", "y2")).alias("bymin"),
        F.max(F.greatest("x1", "x2")).alias("bxmax"),
        F.max(F.greatest("y1", "y2")).alias("bymax"),
    ).checkpoint(eager=True)

    # Per-level tables of occupied point cells and edge groups.
    pcells = [pc.select("kx", "ky").distinct()]
    groups = [groups0]
    for _ in range(levels):
        pcells.append(_level_keys(pcells[-1], "kx", "ky", fanout, "px_", "py_").select(
            F.col("px_").alias("kx"), F.col("py_").alias("ky")).distinct())
        g = _level_keys(groups[-1], "kx", "ky", fanout, "px_", "py_")
        groups.append(
            g.groupBy("layer", F.col("px_").alias("kx"), F.col("py_").alias("ky")).agg(
                F.min("bxmin").alias("bxmin"), F.min("bymin").alias("bymin"),
                F.max("bxmax").alias("bxmax"), F.max("bymax").alias("bymax"),
            )
        )

    top = levels
    pairs = pcells[top].select(F.col("kx").alias("pkx"), F.col("ky").alias("pky")).join(
        groups[top].select("layer", F.col("kx").alias("gkx"), F.col("ky").alias("gky")),
        (F.col("pkx") == F.col("gkx")) & (F.col("pky") == F.col("gky")),
    ).select("pkx", "pky", "layer", "gkx", "gky", F.lit(math.inf).alias("u"))

    x0 = gx0 * finest
    y0 = gy0 * finest
    for lvl in range(top - 1, -1, -1):
        size = finest * fanout**lvl
        half_diag = size * math.sqrt(0.5)
        slack = 2 * half_diag + 1e-7 * size + 1e-6
        kids = _level_keys(pcells[lvl], "kx", "ky", fanout, "ppx", "ppy").select(
            F.col("kx").alias("ckx"), F.col("ky").alias("cky"), "ppx", "ppy")
        kid_groups = _level_keys(groups[lvl], "kx", "ky", fanout, "gpx", "gpy").withColumnRenamed("layer", "glayer")
        step = (
            pairs.join(kids, (F.col("pkx") == F.col("ppx")) & (F.col("pky") == F.col("ppy")))
            .join(kid_groups, (F.col("layer") == F.col("glayer")) & (F.col("gkx") == F.col("gpx")) & (F.col("gky") == F.col("gpy")))
            .select(
                F.col("ckx").alias("pkx"), F.col("cky").alias("pky"), "layer",
                F.col("kx").alias("gkx"), F.col("ky").alias("gky"),
                "bxmin", "bymin", "bxmax", "bymax", "u",
            )
        )
        cx = x0 + (F.col("pkx") + 0.5) * size
        cy = y0 + (F.col("pky") + 0.5) * size
        step = step.withColumns(
            {
                "mind": box_mindist(cx, cy, "bxmin", "bymin", "bxmax", "bymax"),
                "maxd": box_maxdist(cx, cy, "bxmin", "bymin", "bxmax", "bymax"),
            }
        )
        # The parent's bound, plus the way from its centre to this one's, holds here
        # too.  It drops most far groups before the rest are shuffled to their cells.
        step = step.where(F.col("mind") <= F.col("u") + (fanout - 1) * half_diag + slack).drop("u", "bxmin", "bymin", "bxmax", "bymax")
        pairs = (
            step.withColumn("u", F.min("maxd").over(_per_cell()))
            .where(F.col("mind") <= F.col("u") + slack)
            .select("pkx", "pky", "layer", "gkx", "gky", "u")
        )
        if lvl % 3 == 2:
            pairs = pairs.checkpoint(eager=True)

    # Finest level: replace groups by their edges and prune with exact distances.
    # The bound from the groups drops most edges before the rest are shuffled to their cells.
    size = finest
    slack = 2 * size * math.sqrt(0.5) + 1e-7 * size + 1e-6
    cand = pairs.join(
        e.select("layer", F.col("kx").alias("gkx"), F.col("ky").alias("gky"), *id_cols, "x1", "y1", "x2", "y2"),
        ["layer", "gkx", "gky"],
    )
    cx = x0 + (F.col("pkx") + 0.5) * size
    cy = y0 + (F.col("pky") + 0.5) * size
    cand = cand.withColumn("d", point_segment_dist(cx, cy, "x1", "y1", "x2", "y2")).where(F.col("d") <= F.col("u") + slack)
    return (
        cand.withColumn("u", F.min("d").over(_per_cell()))
        .where(F.col("d") <= F.col("u") + slack)
        .select(
            (F.col("pkx") + gx0).alias("cx"), (F.col("pky") + gy0).alias("cy"), "layer",
            *id_cols, "x1", "y1", "x2", "y2",
        )
    )


def _distances(px, py, x1, y1, x2, y2):
    """Distance from each point (rows) to each edge (columns), as ``point_segment_dist`` gives it."""
    px, py = px[:, None], py[:, None]
    vx, vy = x2 - x1, y2 - y1
    length = vx * vx + vy * vy
    # An edge without length is its first point.
    along = ((px - x1) * vx + (py - y1) * vy) / np.where(length > 0, length, np.inf)
    along = np.minimum(np.maximum(along, 0.0), 1.0)
    dx, dy = px - (x1 + along * vx), py - (y1 + along * vy)
    return np.sqrt(dx * dx + dy * dy)


def nearest_in_cells(points: DataFrame, pid: str, candidates: DataFrame, id_col: str, layers: dict[str, int],
                     holders: DataFrame, x: str = "px", y: str = "py") -> DataFrame:
    """For each point the distance and id of its nearest edge in each layer, and the lowest id that holds it.

    ``points`` has ``pid``, ``x``, ``y`` and the keys cx, cy of its cell, and
    ``candidates`` the edges of each cell.  ``holders`` pairs points with
    features around them: cx, cy, ``pid``, ``id_col``.  Points and edges of a
    cell meet in one group, so no row is made or shuffled for a pair of them.
    Returns all columns of ``points`` but the cell, so that nothing has to be
    joined back; ``<name>_d`` and ``<name>_id`` for every name in ``layers``,
    ties going to the lowest id and NULL without edges; and ``held_by``.
    """
    ends = ["x1", "y1", "x2", "y2"]
    around = candidates.select("cx", "cy", "layer", F.col(id_col).cast("bigint").alias("id"), *ends).unionByName(
        holders.select("cx", "cy", F.col(id_col).cast("bigint").alias("id"), F.col(pid).alias("held")), allowMissingColumns=True
    )
    own = [name for name in points.columns if name not in ("cx", "cy")]
    schema = T.StructType([points.schema[name] for name in own])
    for name in layers:
        schema = schema.add(f"{name}_d", "double").add(f"{name}_id", "long")
    schema = schema.add("held_by", "long")

    def nearest(here: pa.Table, near: pa.Table) -> pa.Table:
        near = near.sort_by("id") if here.num_rows else near.slice(0, 0)
        px, py = here[x].to_numpy(), here[y].to_numpy()
        out = [here[name] for name in own]
        for layer in layers.values():
            edges = near.filter(pc.equal(near["layer"], layer))
            if not edges.num_rows:
                out += [pa.nulls(len(px), pa.float64()), pa.nulls(len(px), pa.int64())]
                continue
            at = [edges[c].to_numpy() for c in ends]
            rows = max(1, PAIRS_AT_ONCE // edges.num_rows)
            best, dist = np.zeros(len(px), dtype="int64"), np.zeros(len(px))
            for k in range(0, len(px), rows):
                d = _distances(px[k:k + rows], py[k:k + rows], *at)
                best[k:k + rows], dist[k:k + rows] = d.argmin(axis=1), d.min(axis=1)
            out += [pa.array(dist), pa.array(edges["id"].to_numpy()[best])]
        held = near.filter(pc.is_valid(near["held"]))
        # The lowest id comes last and stays.
        lowest = dict(zip(reversed(held["held"].to_pylist()), reversed(held["id"].to_pylist())))
        out.append(pa.array([lowest.get(p) for p in here[pid].to_pylist()] if lowest else [None] * len(px), pa.int64()))
        return pa.table(out, names=schema.names)

    return points.groupBy("cx", "cy").cogroup(around.groupBy("cx", "cy")).applyInArrow(nearest, schema)


def nearest_by_layer(
    points: DataFrame,
    pid: str,
    edges: DataFrame,
    id_col: str | None = None,
    finest: float = DEFAULT_FINEST,
    fanout: int = DEFAULT_FANOUT,
    point_cells: DataFrame | None = None,
) -> DataFrame | None:
    """Exact nearest distance per point and edge ``layer`` in one search.

    Returns ``pid``, layer, dist and (with ``id_col``) the nearest feature id,
    ties going to the lowest id; None when there are no edges.  Points join
    the candidates of all layers at once, so the point table is shuffled
    once however many layers are searched.
    """
    pts = points.select(pid, "px", "py").withColumns(
        {"cx": F.floor(F.col("px") / finest), "cy": F.floor(F.col("py") / finest)}
    )
    id_cols = [id_col] if id_col else []
    cand = nearest_edge_candidates(point_cells if point_cells is not None else pts, edges, id_cols, finest, fanout,
                                   cells_are_distinct=point_cells is not None)
    if cand is None:
        return None
    d = pts.join(cand.checkpoint(eager=True), ["cx", "cy"]).withColumn("_d", point_segment_dist("px", "py", "x1", "y1", "x2", "y2"))
    if id_col:
        per_feature = d.groupBy(pid, "layer", id_col).agg(F.min("_d").alias("_d"))
        return per_feature.groupBy(pid, "layer").agg(F.min(F.struct("_d", id_col)).alias("_b")).select(
            pid, "layer", F.col("_b._d").alias("dist"), F.col(f"_b.{id_col}").alias(id_col)
        )
    return d.groupBy(pid, "layer").agg(F.min("_d").alias("dist"))


def nearest_distance(
    points: DataFrame,
    pid: str,
    edges: DataFrame,
    id_col: str | None = None,
    out: str = "dist",
    out_id: str | None = None,
    finest: float = DEFAULT_FINEST,
    fanout: int = DEFAULT_FANOUT,
    point_cells: DataFrame | None = None,
) -> DataFrame:
    """Exact distance from each point (``pid``, px, py) to the nearest edge.

    Returns one row per input point with coordinates: ``pid``, ``out`` (NULL
    when there are no edges) and, when ``out_id`` is given, the ``id_col`` of
    the nearest edge's feature with ties going to the lowest id.
    """
    best = nearest_by_layer(points, pid, edges.drop("layer") if "layer" in edges.columns else edges,
                            id_col if out_id else None, finest, fanout, point_cells)
    if best is None:
        cols = [F.col(pid), F.lit(None).cast("double").alias(out)]
        if out_id:
            cols.append(F.lit(None).cast("bigint").alias(out_id))
        return points.select(*cols)
    cols = [pid, F.col("dist").alias(out)]
    if out_id:
        cols.append(F.col(id_col).alias(out_id))
    return best.select(*cols)


def distance_within(
    points: DataFrame,
    pid: str,
    edges: DataFrame,
    radius: float,
    out: str = "dist",
) -> DataFrame:
    """Distance to the nearest edge, searched only within ``radius``.

    Each edge is keyed by the grid cells (of size ``radius``) that its box,
    grown by ``radius``, overlaps; a point joins the edges of its own cell.
    Every edge within ``radius`` of a point is therefore a candidate, so the
    result is exact whenever the true distance is at most ``radius``; beyond
    it the value is larger than ``radius`` or NULL.  One row per point.
    """
    grown = edges.select("x1", "y1", "x2", "y2").withColumns(
        {
            "_gx": F.explode(
                F.sequence(
                    F.floor((F.least("x1", "x2") - radius) / radius),
                    F.floor((F.greatest("x1", "x2") + radius) / radius),
                )
            )
        }
    ).withColumn(
        "_gy",
        F.explode(
            F.sequence(
                F.floor((F.least("y1", "y2") - radius) / radius),
                F.floor((F.greatest("y1", "y2") + radius) / radius),
            )
        ),
    )
    pts = points.select(pid, "px", "py").withColumns(
        {"_gx": F.floor(F.col("px") / radius), "_gy": F.floor(F.col("py") / radius)}
    )
    d = pts.join(grown, ["_gx", "_gy"]).groupBy(pid).agg(
        F.min(point_segment_dist("px", "py", "x1", "y1", "x2", "y2")).alias(out)
    )
    return points.select(pid).join(d, pid, "left")
