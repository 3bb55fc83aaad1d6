"""Elevation raster operators on tiles.

A raster is stored as **tiles**: up to 512 x 512 cells of one scene on the
global 30 m Albers lattice, counted from the scene's north-west cell.  Cell
(tcol, trow) covers x in [30 tcol, 30 tcol + 30) and y in (-30 trow - 30,
-30 trow].  A tile ``(scene_id, tile_col, tile_row)`` holds the rectangle
``tcol_min..tcol_max`` x ``trow_min..trow_max`` as one list, ``values``, from
west to east and north to south, without positions.  NULL is a cell without a
value; NaN marks places where the scene has no cell.

Overlapping scenes keep their own rows.  Steps that look at one tile at a time
work on its array and shuffle nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.geometry import cell_range
from roadrisk.functions.projection import CENTRAL_MERIDIAN, albers_lonlat, albers_xy

RES = 30.0
TILE = 512
BLOCK = 256
# Marks of cells without a value and of places without a cell, in arrays.
MISSING = np.float32(np.inf)
ABSENT = np.float32(np.nan)


def scene_bounds(scenes: DataFrame) -> DataFrame:
    """Lon/lat rectangle spanned by each scene's first and last cell centres."""
    c0 = F.col("x0") + 0.5 * F.col("dx")
    c1 = F.col("x0") + (F.col("width") - 0.5) * F.col("dx")
    r0 = F.col("y0") + 0.5 * F.col("dy")
    r1 = F.col("y0") + (F.col("height") - 0.5) * F.col("dy")
    return scenes.select(
        "scene_id", "x0", "y0", "dx", "dy", "width", "height", "nodata",
        F.least(c0, c1).alias("lon_min"), F.greatest(c0, c1).alias("lon_max"),
        F.least(r0, r1).alias("lat_min"), F.greatest(r0, r1).alias("lat_max"),
    )


def _block_layout(scenes: DataFrame, res: float) -> DataFrame:
    """Scenes with the side of their blocks in source cells and the numbers of the last ones.

    The side is chosen so that a block and its target area both stay small,
    whether the source is finer or coarser than the lattice.
    """
    degree = 111_000.0
    coarse = F.greatest(F.abs("dx"), F.abs("dy")) * degree / res
    side = F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.floor(BLOCK / coarse))).cast("int")
    last = lambda count: F.floor((F.col(count) - 1) / F.col("side")).cast("int")
    return (
        scene_bounds(scenes.where("width > 0 and height > 0")).withColumn("side", side)
        .withColumns({"last_bc": last("width"), "last_br": last("height")})
    )


def _targets(block, res: float) -> tuple[np.ndarray, ...]:
    """The target cells of one block: tcol, trow and their fractional source column and row.

    A target cell belongs to the scene when its centre, moved back to lon/lat,
    lies within the rectangle of the first and last cell centres, and to the
    block that holds the source centre to its north-west.
    """
    side = block.side
    cols = np.array([block.bc * side, min((block.bc + 1) * side, block.width - 1)])
    rows = np.array([block.br * side, min((block.br + 1) * side, block.height - 1)])
    lons, lats = block.x0 + (cols + 0.5) * block.dx, block.y0 + (rows + 0.5) * block.dy
    # Meridians project to straight lines and parallels to arcs whose highest
    # and lowest points lie on the central meridian or at their ends.
    middle = min(max(CENTRAL_MERIDIAN, lons.min()), lons.max())
    x, y = albers_xy(*(side.ravel() for side in np.meshgrid([*lons, middle], lats)), m=np)
    tcol, trow = np.meshgrid(
        np.arange(np.floor(x.min() / res) - 1, np.floor(x.max() / res) + 2),
        np.arange(np.floor(-y.max() / res) - 1, np.floor(-y.min() / res) + 2),
    )
    lon, lat = albers_lonlat(tcol * res + res / 2, -trow * res - res / 2, m=np)
    col = np.clip((lon - block.x0) / block.dx - 0.5, 0, block.width - 1)
    row = np.clip((lat - block.y0) / block.dy - 0.5, 0, block.height - 1)
    own = (lon >= block.lon_min) & (lon <= block.lon_max) & (lat >= block.lat_min) & (lat <= block.lat_max)
    own &= (col // side == block.bc) & (row // side == block.br)
    return tcol[own].astype(np.int64), trow[own].astype(np.int64), col[own], row[own]


def _interpolate(block, cells: pa.Table, col: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Bilinear means at fractional source positions; ``MISSING`` where no source value counts."""
    c, r, v = (cells.column(name).to_numpy() for name in ("col", "row", "value"))
    c, r = c - block.bc * block.side, r - block.br * block.side
    valid = np.isfinite(v) & (v != block.nodata)
    width = block.side + 1
    at = (r * width + c)[valid]
    # A source cell that is given more than once counts with its mean.
    number = np.bincount(at, minlength=width * width)
    source = np.bincount(at, weights=v[valid], minlength=width * width) / np.maximum(number, 1)
    c0, r0 = np.floor(col), np.floor(row)
    wx, wy = col - c0, row - r0
    first = ((r0 - block.br * block.side) * width + c0 - block.bc * block.side).astype(np.int64)
    total, weight = np.zeros(len(col)), np.zeros(len(col))
    for right, down, w in ((0, 0, (1 - wx) * (1 - wy)), (1, 0, wx * (1 - wy)), (0, 1, (1 - wx) * wy), (1, 1, wx * wy)):
        place = first + down * width + right
        w = w * (number[place] > 0)
        total += w * source[place]
        weight += w
    return np.divide(total, weight, out=np.full(len(col), MISSING), where=weight > 0)


def warp_tiles(cells: DataFrame, scenes: DataFrame, size: int = TILE, res: float = RES) -> DataFrame:
    """Bilinear warp of lon/lat scenes onto the Albers lattice, as tiles of ``size`` x ``size`` cells.

    A target cell's value is the bilinear mean of the four source centres
    around it, over the ones present and not equal to the scene's nodata, with
    their weights renormalised; NULL when none is valid.  Tiles are counted
    from each scene's smallest tcol and trow.  A repeated scene counts once; a
    repeated source cell counts with the mean of its values.

    Each source cell is shuffled once, to its block, or also to the next ones
    west and north if it is on their margin.  A block is interpolated as one
    array, and the parts of a tile, at most a few blocks, are put together.
    """
    scenes = _block_layout(scenes, res)
    blocks = scenes.withColumn("bc", F.explode(F.sequence(F.lit(0), "last_bc"))).withColumn("br", F.explode(F.sequence(F.lit(0), "last_br")))

    def corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(block.scene_id, *_targets(block, res)[:2]) for block in batch.itertuples()]
            yield pd.DataFrame([(scene, c.min(), r.min()) for scene, c, r in found if len(c)], columns=["scene_id", "west", "north"])

    # The westernmost and northernmost cells of a scene lie in its outer blocks.
    outer = blocks.where("bc in (0, last_bc) or br in (0, last_br)").repartition("scene_id", "bc", "br")
    origins = outer.mapInPandas(corners, "scene_id long, west long, north long").groupBy("scene_id").agg(F.min("west").alias("west"), F.min("north").alias("north"))
    blocks = blocks.join(origins, "scene_id")

    near = lambda place: F.explode(F.sequence(F.floor(F.greatest(F.col(place) - 1, F.lit(0)) / F.col("side")).cast("int"), F.floor(F.col(place) / F.col("side")).cast("int")))
    sources = (
        cells.where("col >= 0 and row >= 0").select("scene_id", "col", "row", F.col("value").cast("double").alias("value"))
        .join(scenes.select("scene_id", "side", "width", "height"), "scene_id").where("col < width and row < height")
        .withColumn("bc", near("col")).withColumn("br", near("row")).drop("side", "width", "height")
    )

    def warp(head: pa.Table, cells: pa.Table) -> pa.Table:
        parts = []
        for block in head.slice(0, 1).to_pandas().itertuples():
            tcol, trow, col, row = _targets(block, res)
            values = _interpolate(block, cells, col, row)
            tile_col, tile_row = (tcol - block.west) // size, (trow - block.north) // size
            for tc, tr in set(zip(tile_col.tolist(), tile_row.tolist())):
                here = (tile_col == tc) & (tile_row == tr)
                c, r = tcol[here], trow[here]
                grid = np.full((r.max() - r.min() + 1, c.max() - c.min() + 1), ABSENT, np.float32)
                grid[r - r.min(), c - c.min()] = values[here]
                parts.append(((block.scene_id, tc, tr), c.min(), r.min(), grid))
        return tile_table(parts)

    keys = ["scene_id", "bc", "br"]
    return merge_tiles(blocks.groupBy(*keys).cogroup(sources.groupBy(*keys)).applyInArrow(warp, TILE_SCHEMA))


TILE_KEYS = ["scene_id", "tile_col", "tile_row"]
TILE_SCHEMA = (
    "scene_id long, tile_col int, tile_row int, tcol_min long, tcol_max long, trow_min long, trow_max long, "
    "n_cells long, values array<float>"
)


def grids(tiles: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """The values of each tile as rows of cells, with ``ABSENT`` and ``MISSING`` marked."""
    widths = (pc.subtract(tiles.column("tcol_max"), tiles.column("tcol_min"))).to_pylist()
    for width, values in zip(widths, tiles.column("values")):
        yield pc.fill_null(values.values, MISSING).to_numpy(zero_copy_only=False).reshape(-1, width + 1)


def value_lists(parts: list[np.ndarray]) -> pa.Array:
    """Grids as the ``values`` column of tiles."""
    flat = np.concatenate([np.empty(0, np.float32), *(grid.ravel() for grid in parts)]).astype(np.float32)
    ends = np.cumsum([0, *(grid.size for grid in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, mask=flat == MISSING))


def tile_table(parts: list[tuple]) -> pa.Table:
    """Tiles as a table, from (keys, first tcol, first trow, grid) each."""
    rows = [(*keys, c, c + grid.shape[1] - 1, r, r + grid.shape[0] - 1, np.count_nonzero(~np.isnan(grid))) for keys, c, r, grid in parts]
    names = ["scene_id", "tile_col", "tile_row", "tcol_min", "tcol_max", "trow_min", "trow_max", "n_cells"]
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    types = [pa.int32() if name in ("tile_col", "tile_row") else pa.int64() for name in names]
    return pa.table([*(pa.array(column).cast(kind) for column, kind in zip(columns, types)), value_lists([part[3] for part in parts])], [*names, "values"])


def merge_tiles(parts: DataFrame) -> DataFrame:
    """One row for each tile from rows that each hold a part of its cells."""

    def merge(parts: pa.Table) -> pa.Table:
        west, north = pc.min(parts.column("tcol_min")).as_py(), pc.min(parts.column("trow_min")).as_py()
        east, south = pc.max(parts.column("tcol_max")).as_py(), pc.max(parts.column("trow_max")).as_py()
        whole = np.full((south - north + 1, east - west + 1), ABSENT, np.float32)
        for left, top, grid in zip(parts.column("tcol_min").to_pylist(), parts.column("trow_min").to_pylist(), grids(parts)):
            target = whole[top - north:top - north + grid.shape[0], left - west:left - west + grid.shape[1]]
            np.copyto(target, grid, where=~np.isnan(grid))
        return tile_table([([parts.column(key)[0].as_py() for key in TILE_KEYS], west, north, whole)])

    return parts.groupBy(*TILE_KEYS).applyInArrow(merge, TILE_SCHEMA)


def raster_cells(tiles: DataFrame, value: str = "value") -> DataFrame:
    """Unpack tiles back to cells: scene_id, tile_col, tile_row, tcol, trow and ``value``."""
    width = F.col("tcol_max") - F.col("tcol_min") + 1
    return (
        tiles.select(*TILE_KEYS, "tcol_min", "trow_min", width.alias("width"), F.posexplode("values").alias("at", value))
        .where(~F.coalesce(F.isnan(value), F.lit(False)))
        .select(*TILE_KEYS, (F.col("tcol_min") + F.col("at") % F.col("width")).alias("tcol"),
                (F.col("trow_min") + F.floor(F.col("at") / F.col("width"))).alias("trow"), value)
    )


def tile_footprints(tiles: DataFrame, res: float = RES) -> DataFrame:
    """The Albers rectangle each tile covers, NULL cells included."""
    return tiles.select(
        "scene_id",
        "tile_col",
        "tile_row",
        (F.col("tcol_min") * res).alias("xmin"),
        (-(F.col("trow_max") * res) - res).alias("ymin"),
        (F.col("tcol_max") * res + res).alias("xmax"),
        (-(F.col("trow_min") * res)).alias("ymax"),
        F.col("n_cells").alias("cells"),
    )


def footprint_polygons(footprints: DataFrame) -> DataFrame:
    """Footprints as one-part, one-ring polygons keyed by a tile key struct."""
    ring = F.array(
        F.struct(F.col("xmin").alias("x"), F.col("ymin").alias("y")),
        F.struct(F.col("xmax").alias("x"), F.col("ymin").alias("y")),
        F.struct(F.col("xmax").alias("x"), F.col("ymax").alias("y")),
        F.struct(F.col("xmin").alias("x"), F.col("ymax").alias("y")),
        F.struct(F.col("xmin").alias("x"), F.col("ymin").alias("y")),
    )
    return footprints.select(
        F.struct("scene_id", "tile_col", "tile_row").alias("tile"), F.array(F.array(ring)).alias("geom")
    )


def clip_tiles(tiles: DataFrame, kept: DataFrame, region, res: float = RES) -> DataFrame:
    """Mask and crop the ``kept`` tiles, those that meet the region.

    A tile that no region border comes near lies wholly inside and stays as it
    is.  In the others, cells whose centre lies in the region's bounding box
    (closed) stay, and their value becomes NULL when the centre is outside the
    region; a centre on the boundary keeps its value.

    No cell is tested by itself: each lattice row of the tile is filled between
    the places where region borders cross it.
    """
    kept = tiles.join(kept.select(*TILE_KEYS), TILE_KEYS, "left_semi")
    near = (
        tile_footprints(kept, res)
        .withColumn("gx", F.explode(cell_range("xmin", "xmax", region.cell)))
        .withColumn("gy", F.explode(cell_range("ymin", "ymax", region.cell)))
        .join(region.boundary_cells, ["gx", "gy"], "left_semi")
        .select(*TILE_KEYS).distinct().checkpoint()
    )
    box = region.edges.agg(
        F.min(F.least("x1", "x2")), F.min(F.least("y1", "y2")), F.max(F.greatest("x1", "x2")), F.max(F.greatest("y1", "y2"))
    ).first()
    if box[0] is None:
        return kept.limit(0)
    border = kept.join(near, TILE_KEYS, "left_semi")
    rows = border.select(*TILE_KEYS, "tcol_min", "tcol_max", F.explode(F.sequence("trow_min", "trow_max")).alias("trow"))
    spans = region.row_spans(rows.select("trow").distinct(), res)
    inside = (
        rows.join(spans, "trow").where((F.col("first") <= F.col("tcol_max")) & (F.col("last") >= F.col("tcol_min")))
        .groupBy(*TILE_KEYS).agg(F.collect_list(F.struct("trow", "first", "last")).alias("spans"))
    )
    # Lattice columns and rows whose centres lie in the bounding box.
    west, east = math.ceil(box[0] / res - 0.5), math.floor(box[2] / res - 0.5)
    north, south = math.ceil(-box[3] / res - 0.5), math.floor(-box[1] / res - 0.5)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for tile, grid in zip(batch.drop_columns(["values"]).to_pylist(), grids(batch)):
                left, top = tile["tcol_min"], tile["trow_min"]
                filled = np.zeros(grid.shape, bool)
                for span in tile["spans"] or []:
                    filled[span["trow"] - top, max(span["first"] - left, 0):span["last"] - left + 1] = True
                grid = np.where(filled | np.isnan(grid), grid, MISSING)
                c, r = max(west, left), max(north, top)
                grid = grid[r - top:max(south - top + 1, 0), c - left:max(east - left + 1, 0)]
                if not np.isnan(grid).all():
                    parts.append(([tile[key] for key in TILE_KEYS], c, r, grid))
            yield from tile_table(parts).to_batches()

    masked = border.join(inside, TILE_KEYS, "left").mapInArrow(mask, TILE_SCHEMA)
    return kept.join(near, TILE_KEYS, "left_anti").unionByName(masked)


def _horn(grid: np.ndarray, res: float) -> np.ndarray:
    """Slopes in degrees of the cells of one tile."""
    empty = ~np.isfinite(grid)
    height, width = grid.shape
    around = np.pad(np.where(empty, np.nan, grid).astype(np.float64), 1, constant_values=np.nan)
    centre = around[1:-1, 1:-1]

    def at(down: int, right: int) -> np.ndarray:
        found = around[1 + down:1 + down + height, 1 + right:1 + right + width]
        return np.where(np.isnan(found), centre, found)

    west, east = at(-1, -1) + 2 * at(0, -1) + at(1, -1), at(-1, 1) + 2 * at(0, 1) + at(1, 1)
    north, south = at(-1, -1) + 2 * at(-1, 0) + at(-1, 1), at(1, -1) + 2 * at(1, 0) + at(1, 1)
    return np.where(empty, grid, np.degrees(np.arctan(np.hypot(east - west, south - north) / (8 * res))))


def slope_tiles(tiles: DataFrame, res: float = RES) -> DataFrame:
    """Tiles whose values are slopes in degrees (Horn, 1981) instead of elevations.

    A neighbour that is NULL, absent or in another tile takes the centre's
    value, so slopes are flattened along tile seams.  NULL centre gives NULL.
    """

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = value_lists([_horn(grid, res) for grid in grids(batch)])
            yield batch.set_column(batch.schema.get_field_index("values"), "values", found)

    return tiles.mapInArrow(slopes, tiles.schema)


def sample_tiles(points: DataFrame, res: float = RES, **tiles: DataFrame) -> DataFrame:
    """The values of rasters in the lattice cell under each point, without interpolation.

    ``points`` has mid_x, mid_y.  Each named raster adds its column as double;
    all share their tiles and cells.  Where scenes overlap, the lowest scene_id
    with a value counts, for each raster on its own.  Points whose cell is in
    no tile are dropped.  Only cells under points are read out of the tiles.
    """
    points = points.withColumns({"tcol": F.floor(F.col("mid_x") / res), "trow": F.floor(-F.col("mid_y") / res)})
    block = lambda column: F.floor(F.col(column) / TILE)
    blocks = lambda low, high: F.explode(F.sequence(block(low), block(high)))
    names, first = list(tiles), next(iter(tiles.values()))
    extents = (
        first.select(*TILE_KEYS, "tcol_min", "tcol_max", "trow_min", "trow_max")
        .withColumn("bc", blocks("tcol_min", "tcol_max")).withColumn("br", blocks("trow_min", "trow_max"))
    )
    place = (F.col("trow") - F.col("trow_min")) * (F.col("tcol_max") - F.col("tcol_min") + 1) + F.col("tcol") - F.col("tcol_min")
    # A tile has a bounded number of cells, so its list of wanted ones is bounded too.
    wanted = (
        points.select("tcol", "trow").distinct().withColumns({"bc": block("tcol"), "br": block("trow")}).join(extents, ["bc", "br"])
        .where(F.col("tcol").between(F.col("tcol_min"), F.col("tcol_max")) & F.col("trow").between(F.col("trow_min"), F.col("trow_max")))
        .groupBy(*TILE_KEYS).agg(F.collect_list(F.struct("tcol", "trow", place.cast("int").alias("place"))).alias("wanted"))
    )
    for name, raster in tiles.items():
        wanted = wanted.join(raster.select(*TILE_KEYS, F.col("values").alias(name)), TILE_KEYS)
    found = F.transform("wanted", lambda w: F.struct(w["tcol"].alias("tcol"), w["trow"].alias("trow"), *[F.get(F.col(n), w["place"]).alias(n) for n in names]))
    cells = wanted.select("scene_id", F.explode(found).alias("c")).select("scene_id", "c.*").where(~F.coalesce(F.isnan(names[0]), F.lit(False)))
    return points.join(lattice_values(cells, *names), ["tcol", "trow"]).drop("tcol", "trow")


def lattice_values(cells: DataFrame, *names: str) -> DataFrame:
    """One value per lattice cell and column: from the lowest scene_id whose value is not NULL.

    The preference is folded into one numeric ordering key so the reduction
    stays a hash aggregate with map-side combining.
    """
    order = lambda name: F.col("scene_id") + F.when(F.col(name).isNull(), F.lit(1 << 62)).otherwise(F.lit(0))
    return cells.groupBy("tcol", "trow").agg(*[F.min_by(F.col(name), order(name)).cast("double").alias(name) for name in names])
