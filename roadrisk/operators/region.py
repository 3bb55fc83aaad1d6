"""Study-region membership without a spatial library.

The region is the union of the selected state polygons.  Because it is only
ever used for membership tests, it is kept as a *cover*: its ring edges keyed
by the grid cells they pass through.

* A point in a cell that no region edge passes through lies in the same parts
  as the whole cell, which the cover lists once for all tests.
* Points in boundary cells get an exact even-odd test: the point joins the
  polygon part's edges in its horizontal band (an equi-join on the band key)
  and counts crossings of the ray towards +x (Hormann and Agathos, 2001).
* A line or polygon meets the region when one of its edges touches or crosses
  a region edge in the same cell, or, failing that, when one vertex of each of
  its rings lies inside the region or a region ring's vertex lies inside it:
  without a boundary contact, every vertex of a ring is on the same side.

All steps are equi-joins on cell or band keys followed by exact predicates, so
Spark plans them as hash or broadcast joins, never as nested loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.geometry import (
    cell_range,
    edges_to_cells,
    first_vertices_of_lines,
    first_vertices_of_polygons,
    line_edges,
    point_on_segment,
    polygon_edges,
    ray_crosses,
    segments_meet,
)

DEFAULT_CELL = 2000.0
DEFAULT_BOX_CELL = 20000.0


def select_regions(states: DataFrame, codes) -> DataFrame:
    """Boundaries whose iso_3166_2 is one of ``codes`` (exact match; NULL never matches)."""
    return states.where(F.col("iso_3166_2").isin(list(codes)))


def part_boxes(edges: DataFrame, part_cols: list[str]) -> DataFrame:
    """Bounding box of each polygon part from its ring edges."""
    return edges.groupBy(*part_cols).agg(
        F.min(F.least("x1", "x2")).alias("bxmin"),
        F.min(F.least("y1", "y2")).alias("bymin"),
        F.max(F.greatest("x1", "x2")).alias("bxmax"),
        F.max(F.greatest("y1", "y2")).alias("bymax"),
    )


def points_in_polygons(
    points: DataFrame,
    pid_cols: list[str],
    edges: DataFrame,
    part_cols: list[str],
    band: float = DEFAULT_CELL,
    box_cell: float = DEFAULT_BOX_CELL,
    boxes: DataFrame | None = None,
) -> DataFrame:
    """Pairs (point, polygon part) where the point is inside by the even-odd rule.

    ``points`` has ``pid_cols`` + px, py; ``edges`` has ``part_cols`` + x1, y1,
    x2, y2 over all rings of each part.  Candidate pairs come from an
    equi-join on coarse cells of the parts' bounding boxes; crossings are
    counted against the part's edges in the point's band only.  Points on a
    boundary may go either way; callers that need them add an on-edge test.
    """
    boxes = boxes if boxes is not None else part_boxes(edges, part_cols)
    box_cells = boxes.withColumn("_cx", F.explode(cell_range("bxmin", "bxmax", box_cell))).withColumn(
        "_cy", F.explode(cell_range("bymin", "bymax", box_cell))
    )
    pts = points.select(*pid_cols, "px", "py").withColumns(
        {"_cx": F.floor(F.col("px") / box_cell), "_cy": F.floor(F.col("py") / box_cell)}
    )
    cand = (
        pts.join(box_cells, ["_cx", "_cy"])
        .where(
            (F.col("px") >= F.col("bxmin"))
            & (F.col("px") <= F.col("bxmax"))
            & (F.col("py") >= F.col("bymin"))
            & (F.col("py") <= F.col("bymax"))
        )
        .select(*pid_cols, *part_cols, "px", "py", F.floor(F.col("py") / band).alias("_band"))
    )
    banded = edges.select(*part_cols, "x1", "y1", "x2", "y2").withColumn(
        "_band", F.explode(cell_range(F.least("y1", "y2"), F.greatest("y1", "y2"), band))
    )
    hits = cand.join(banded, [*part_cols, "_band"]).where(ray_crosses("px", "py", "x1", "y1", "x2", "y2"))
    return (
        hits.groupBy(*pid_cols, *part_cols)
        .agg(F.count(F.lit(1)).alias("_crossings"))
        .where(F.col("_crossings") % 2 == 1)
        .select(*pid_cols, *part_cols)
    )


class Region:
    """Cover of the union of polygon parts (the selected states).

    ``states`` holds adm1_code, iso_3166_2 and geom (Polys in EPSG:5070).
    ``cell`` is the grid size of the edge cover; ``band`` the height of the
    bands used for exact point tests.  ``cover`` is the written result of
    ``cover_cells``, which is made here when absent.
    """

    PART_COLS = ["r_adm1", "r_iso", "r_part"]

    def __init__(self, states: DataFrame, cell: float = DEFAULT_CELL, band: float | None = None,
                 box_cell: float = DEFAULT_BOX_CELL, cover: DataFrame | None = None):
        self.cell = float(cell)
        self.band = float(band or cell)
        self.box_cell = float(box_cell)
        geo = states.select(
            F.col("adm1_code").alias("r_adm1"), F.col("iso_3166_2").alias("r_iso"), F.col("geom").alias("r_geom")
        ).where(F.col("r_geom").isNotNull())
        self.states = geo
        self.edges = polygon_edges(geo, "r_geom", ["r_adm1", "r_iso"]).select(
            "r_adm1", "r_iso", F.col("part").alias("r_part"), "ring", "edge", "x1", "y1", "x2", "y2"
        )
        self.boxes = part_boxes(self.edges, self.PART_COLS)
        self.edge_cells = edges_to_cells(self.edges, self.cell)
        self.boundary_cells = self.edge_cells.select("gx", "gy").distinct()
        cover = self.cover_cells() if cover is None else cover
        self.cell_status = cover.select(F.col("gx").alias("_gx"), F.col("gy").alias("_gy"), "border")
        self.inner_parts = cover.where(~F.col("border")).select("gx", "gy", F.explode("parts").alias("p")).select("gx", "gy", "p.*")

    # -------------------------------------------------------------- points

    def _cells(self, points: DataFrame) -> DataFrame:
        return points.withColumns(
            {"gx": F.floor(F.col("px") / self.cell), "gy": F.floor(F.col("py") / self.cell)}
        )

    def containing_parts(self, points: DataFrame, pid_cols: list[str], boundary: bool = False) -> DataFrame:
        """Rows (pid_cols, r_adm1, r_iso, r_part) for each region part holding a point.

        ``points`` has ``pid_cols`` + px, py.  With ``boundary`` a point on a
        part's ring counts as inside it.
        """
        pts = self._cells(points.select(*pid_cols, "px", "py"))
        near = pts.join(self.boundary_cells, ["gx", "gy"], "left_semi")
        far = pts.join(self.boundary_cells, ["gx", "gy"], "left_anti")
        exact = points_in_polygons(near, pid_cols, self.edges, self.PART_COLS, self.band, self.box_cell, self.boxes)
        if boundary:
            on_edge = (
                near.join(self.edge_cells.drop("ring", "edge"), ["gx", "gy"])
                .where(point_on_segment("px", "py", "x1", "y1", "x2", "y2"))
                .select(*pid_cols, *self.PART_COLS)
            )
            exact = exact.unionByName(on_edge).distinct()
        resolved = far.join(self.inner_parts, ["gx", "gy"]).select(*pid_cols, *self.PART_COLS)
        return exact.unionByName(resolved)

    def inside_keys(self, points: DataFrame, key_cols: list[str], pid_cols: list[str]) -> DataFrame:
        """Distinct ``key_cols`` of points inside some region part."""
        return self.containing_parts(points, pid_cols).select(*key_cols).distinct()

    def row_spans(self, rows: DataFrame, res: float) -> DataFrame:
        """The lattice cells inside the region as runs: trow, first and last tcol.

        ``rows`` lists the lattice rows wanted (``trow``).  Centres on a border
        count as inside; runs of different parts may overlap.
        """
        height = lambda y: -F.col(y) / res - 0.5
        low, high = F.least(height("y1"), height("y2")), F.greatest(height("y1"), height("y2"))
        crossed = (
            self.edges.select(*self.PART_COLS, "x1", "y1", "x2", "y2", F.ceil(low).alias("a"), F.floor(high).alias("b")).where("a <= b")
            .withColumn("trow", F.explode(F.sequence("a", "b"))).join(rows, "trow", "left_semi")
            .withColumn("y", -F.col("trow") * res - res / 2)
        )
        x_at = F.col("x1") + (F.col("y") - F.col("y1")) * (F.col("x2") - F.col("x1")) / F.nullif(F.col("y2") - F.col("y1"), F.lit(0.0))
        # Sorted crossings pair up to the stretches inside a part.  The half-open
        # rule counts a vertex on the row once.
        pairs = F.expr("transform(sequence(0, size(xs) - 2, 2), k -> struct(xs[k] as a, xs[k + 1] as b))")
        filled = (
            crossed.where((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y")))
            .groupBy(*self.PART_COLS, "trow").agg(F.array_sort(F.collect_list(x_at)).alias("xs"))
            .select("trow", F.explode(pairs).alias("s")).select("trow", "s.*")
        )
        # Vertices and level edges on the row belong to the border whatever the rule says.
        touch = crossed.where("y1 = y or y2 = y").select(
            "trow",
            F.when(F.col("y1") != F.col("y"), F.col("x2")).when(F.col("y2") != F.col("y"), F.col("x1")).otherwise(F.least("x1", "x2")).alias("a"),
            F.when(F.col("y1") != F.col("y"), F.col("x2")).when(F.col("y2") != F.col("y"), F.col("x1")).otherwise(F.greatest("x1", "x2")).alias("b"),
        )
        return filled.unionByName(touch).select(
            "trow", F.ceil(F.col("a") / res - 0.5).alias("first"), F.floor(F.col("b") / res - 0.5).alias("last")
        ).where("first <= last")

    # -------------------------------------------------------------- features

    def _edges_meeting(self, edges: DataFrame, key_cols: list[str]) -> DataFrame:
        cand = edges_to_cells(edges.select(*key_cols, "x1", "y1", "x2", "y2"), self.cell)
        region = self.edge_cells.select(
            "gx", "gy", F.col("x1").alias("rx1"), F.col("y1").alias("ry1"),
            F.col("x2").alias("rx2"), F.col("y2").alias("ry2"),
        )
        return (
            cand.join(region, ["gx", "gy"])
            .where(segments_meet("x1", "y1", "x2", "y2", "rx1", "ry1", "rx2", "ry2"))
            .select(*key_cols)
            .distinct()
        )

    def lines_meeting(self, lines: DataFrame, key: str, geom: str) -> DataFrame:
        """Keys of line features that touch, cross or lie inside the region."""
        touching = self._edges_meeting(line_edges(lines, geom, [key]), [key])
        firsts = first_vertices_of_lines(lines, geom, [key])
        inside = self.inside_keys(firsts, [key], [key, "part"])
        return touching.unionByName(inside).distinct()

    def settle_lines(self, lines: DataFrame, geom: str) -> DataFrame:
        """``lines`` with ``meets``: whether they meet the region, NULL where only a test of their edges can tell.

        A line that starts in an inner cell of the cover meets the region, and
        one that stays in a cell outside of it does not.  The cover grows with
        the region's area, not with the lines, so it goes to every task.
        """
        cell_of = lambda v: F.floor(v / self.cell)
        first = F.get(F.get(geom, F.lit(0)), F.lit(0))
        leaves = F.exists(F.flatten(geom), lambda p: (cell_of(p["x"]) != F.col("_gx")) | (cell_of(p["y"]) != F.col("_gy")))
        placed = lines.withColumns({"_gx": cell_of(first["x"]), "_gy": cell_of(first["y"])})
        meets = F.when(~F.col("border"), True).when(F.col("border").isNull() & ~leaves, False)
        return placed.join(F.broadcast(self.cell_status), ["_gx", "_gy"], "left").select(*lines.columns, meets.alias("meets"))

    def select_lines(self, lines: DataFrame, key: str, geom: str) -> DataFrame:
        """The line features that touch, cross or lie inside the region; only unsettled ones are shuffled."""
        settled = self.settle_lines(lines.where(F.col(key).isNotNull()), geom)
        unsettled = settled.where(F.col("meets").isNull())
        tested = unsettled.join(self.lines_meeting(unsettled, key, geom), key, "left_semi")
        return settled.where("meets").unionByName(tested).select(*lines.columns)

    def polygons_meeting(self, polys: DataFrame, key: str, geom: str) -> DataFrame:
        """Keys of polygon features that meet the region (touch, overlap or contain)."""
        poly_edges = polygon_edges(polys, geom, [key])
        touching = self._edges_meeting(poly_edges, [key])
        firsts = first_vertices_of_polygons(polys, geom, [key])
        inside = self.inside_keys(firsts, [key], [key, "part", "ring"])
        region_firsts = first_vertices_of_polygons(self.states, "r_geom", ["r_adm1"]).select(
            F.col("r_adm1").alias("_r_adm1"), F.col("part").alias("_r_part"), F.col("ring").alias("_r_ring"), "px", "py"
        )
        holds = points_in_polygons(
            region_firsts,
            ["_r_adm1", "_r_part", "_r_ring"],
            poly_edges.select(key, "part", "x1", "y1", "x2", "y2"),
            [key, "part"],
            self.band,
            self.box_cell,
        ).select(key)
        return touching.unionByName(inside).unionByName(holds).distinct()

    def cover_cells(self) -> DataFrame:
        """The cells that cover the region: gx, gy, border, states, parts, edges and the cell's box.

        A border cell has region edges and lists the state parts whose edges
        they are; any other cell lies wholly in the parts that it lists.  Rows of cells are
        generated between the leftmost and rightmost border cell, so the
        bounding box of a far island adds nothing.
        """
        parts = F.array_sort(F.collect_set(F.struct(*self.PART_COLS))).alias("parts")
        border = self.edge_cells.groupBy("gx", "gy").agg(F.count(F.lit(1)).alias("edges"), parts)
        spans = border.groupBy("gy").agg(F.min("gx").alias("a"), F.max("gx").alias("b"))
        between = spans.select(F.explode(F.sequence("a", "b")).alias("gx"), "gy").join(border, ["gx", "gy"], "left_anti")
        centres = between.withColumns({"px": (F.col("gx") + 0.5) * self.cell, "py": (F.col("gy") + 0.5) * self.cell})
        within = points_in_polygons(centres, ["gx", "gy"], self.edges, self.PART_COLS, self.band, self.box_cell, self.boxes)
        inner = within.groupBy("gx", "gy").agg(F.lit(0).cast("long").alias("edges"), parts)
        cells = border.withColumn("border", F.lit(True)).unionByName(inner.withColumn("border", F.lit(False)))
        return cells.select(
            "gx", "gy", "border", F.array_sort(F.array_distinct("parts.r_iso")).alias("states"), "parts", "edges",
            (F.col("gx") * self.cell).alias("xmin"), (F.col("gy") * self.cell).alias("ymin"),
            ((F.col("gx") + 1) * self.cell).alias("xmax"), ((F.col("gy") + 1) * self.cell).alias("ymax"),
        )
