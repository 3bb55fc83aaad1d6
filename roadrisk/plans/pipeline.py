"""The flood-risk run as a chain of written, restartable stages.

Stages live under ``<stage_root>/<layer>/<name>`` (see
:class:`roadrisk.sources.stages.StageStore`).  Every stage has a fingerprint
made of its parameters, the fingerprints of the stages it reads and the file
listing of the raw inputs, so a rerun with the same inputs reuses finished
stages and recomputes only what changed or never finished.  Writing a stage
also cuts the lineage, which keeps plans small and makes each step survive
executor loss.

Layers: ``raw`` (loaded and reprojected inputs), ``prep`` (clipped to the
study region), ``analysis`` (segments, terrain, distances, scores, hexagons)
and ``reports`` (validation and profiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.geometry import line_edges, polygon_edges
from roadrisk.functions.projection import project_lines, project_polygons
from roadrisk.operators import hexgrid, osm, quality, raster, region, scoring
from roadrisk.operators.lines import MAX_SEGMENT_LENGTH, segment_roads
from roadrisk.operators.nearest import nearest_edge_candidates, nearest_in_cells
from roadrisk.session import checkpoint_dir
from roadrisk.sources import geojson
from roadrisk.sources.stages import StageStore, file_signature, fingerprint
from roadrisk.sources.tables import layer_path

# ISO 3166-2 codes of the six New England states, the default study area.
STUDY_AREA_CODES = ("US-ME", "US-NH", "US-VT", "US-MA", "US-CT", "US-RI")


def default_stage_root(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/roadrisk-stages"


class FloodRiskRun:
    """One configured run over a folder of raw input layers.

    Each public method returns the DataFrame of one stage, building it (and
    what it depends on) only when no finished version with the same
    fingerprint exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: str,
        stage_root: str | None = None,
        codes: tuple[str, ...] = STUDY_AREA_CODES,
        max_len: float = MAX_SEGMENT_LENGTH,
        region_cell: float = region.DEFAULT_CELL,
        hex_size: float = hexgrid.DEFAULT_SIZE,
        hex_distance: float = hexgrid.DEFAULT_DISTANCE,
        percentile: float = 0.99,
        nearest_cell: float = 250.0,
        layer_paths: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.inputs = inputs.rstrip("/")
        self.store = StageStore(spark, stage_root or default_stage_root(spark))
        self.codes = tuple(codes)
        self.max_len = float(max_len)
        self.region_cell = float(region_cell)
        self.hex_size = float(hex_size)
        self.hex_distance = float(hex_distance)
        self.percentile = float(percentile)
        self.nearest_cell = float(nearest_cell)
        #: Inputs that lie elsewhere than in the input folder, by layer.
        self.layer_paths = dict(layer_paths or {})
        #: Segments that a refresh started from, if any; refreshed stages are versions of their own.
        self.refreshed_from: str | None = None
        self._fp: dict[str, str] = {}

    # ------------------------------------------------------------ plumbing

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def path_of(self, name: str) -> str:
        return self.layer_paths.get(name) or layer_path(self.inputs, name)

    def _input_fp(self, *names: str) -> str:
        key = "in:" + ",".join(names)
        if key not in self._fp:
            self._fp[key] = fingerprint([file_signature(self.spark, self.path_of(n)) for n in names])
        return self._fp[key]

    def _stage(self, layer: str, name: str, deps: list[str], params: dict, make, partition_by=None,
               validate=None) -> DataFrame:
        fp = fingerprint(layer, name, deps, params)
        self._fp[f"{layer}/{name}"] = fp
        return self.store.build(layer, name, fp, make, partition_by, validate)

    def fp(self, layer: str, name: str) -> str:
        return self._fp[f"{layer}/{name}"]

    # ------------------------------------------------------------ raw layer

    def raw_states(self) -> DataFrame:
        """States stage: the selected boundaries in Albers metres."""

        def make():
            s = self.raw("states").where(F.col("iso_3166_2").isin(list(self.codes)))
            return s.select("adm1_code", "iso_3166_2", "name", project_polygons(F.col("geom")).alias("geom"))

        return self._stage("raw", "states", [self._input_fp("states")], {"codes": self.codes}, make)

    def raw_roads(self) -> DataFrame:
        """Raw road line table assembled from the current OSM nodes and ways."""
        return self._stage(
            "raw", "roads", [self._input_fp("osm_nodes", "osm_ways")], {},
            lambda: osm.assemble_roads(self.raw("osm_nodes"), self.raw("osm_ways")),
        )

    def raw_flowlines(self) -> DataFrame:
        def make():
            f = self.raw("flowlines").select("objectid", "ftype", "fcode", "geom").dropDuplicates(["objectid"])
            return f.select("objectid", "ftype", "fcode", project_lines(F.col("geom")).alias("geom"))

        return self._stage("raw", "flowlines", [self._input_fp("flowlines")], {}, make)

    def raw_waterbodies(self) -> DataFrame:
        def make():
            w = self.raw("waterbodies").select("objectid", "ftype", "fcode", "geom").dropDuplicates(["objectid"])
            return w.select("objectid", "ftype", "fcode", project_polygons(F.col("geom")).alias("geom"))

        return self._stage("raw", "waterbodies", [self._input_fp("waterbodies")], {}, make)

    def raw_dem_tiles(self) -> DataFrame:
        """Warped elevation stored as 512 x 512 tiles, scenes kept apart."""
        return self._stage("raw", "dem_tiles", [self._input_fp("dem_cells", "dem_scenes")], {},
                           lambda: raster.warp_tiles(self.raw("dem_cells"), self.raw("dem_scenes")))

    def warped_cells(self) -> DataFrame:
        return raster.raster_cells(self.raw_dem_tiles())

    # ------------------------------------------------------------ prep layer

    def region(self) -> region.Region:
        """The study region, with its written cover, for all membership tests."""
        return region.Region(self.raw_states(), cell=self.region_cell, cover=self.region_cover())

    def prep_states(self) -> DataFrame:
        """Prepared states: the states stage as the region for later steps."""
        states = self.raw_states()
        return self._stage("prep", "states", [self.fp("raw", "states")], {}, lambda: states)

    def prep_roads(self) -> DataFrame:
        roads = self.raw_roads()
        self.raw_states()

        def make():
            cand = roads.where(F.col("highway").isNotNull()).select("osm_id", "highway", F.col("way").alias("geom"))
            return self.region().select_lines(cand, "osm_id", "geom")

        return self._stage("prep", "roads", [self.fp("raw", "roads"), self.fp("raw", "states")], {"cell": self.region_cell}, make)

    def prep_flowlines(self) -> DataFrame:
        fl = self.raw_flowlines()
        self.raw_states()

        def make():
            return self.region().select_lines(fl.where(F.col("geom").isNotNull()), "objectid", "geom")

        return self._stage("prep", "flowlines", [self.fp("raw", "flowlines"), self.fp("raw", "states")], {"cell": self.region_cell}, make)

    def prep_waterbodies(self) -> DataFrame:
        wb = self.raw_waterbodies()
        self.raw_states()

        def make():
            cand = wb.where(F.col("geom").isNotNull())
            keys = self.region().polygons_meeting(cand, "objectid", "geom")
            return cand.join(keys, "objectid", "left_semi")

        return self._stage("prep", "waterbodies", [self.fp("raw", "waterbodies"), self.fp("raw", "states")], {"cell": self.region_cell}, make)

    def tile_footprints(self) -> DataFrame:
        return raster.tile_footprints(self.raw_dem_tiles())

    def tiles_in_region(self) -> DataFrame:
        tiles = self.raw_dem_tiles()
        self.raw_states()

        def make():
            polys = raster.footprint_polygons(raster.tile_footprints(tiles))
            keys = self.region().polygons_meeting(polys, "tile", "geom")
            return keys.select("tile.scene_id", "tile.tile_col", "tile.tile_row")

        return self._stage("prep", "dem_tiles_kept", [self.fp("raw", "dem_tiles"), self.fp("raw", "states")], {"cell": self.region_cell}, make)

    def prep_dem_tiles(self) -> DataFrame:
        """Clipped elevation tiles (the prepared elevation stage)."""
        kept = self.tiles_in_region()
        tiles = self.raw_dem_tiles()

        def make():
            return raster.clip_tiles(tiles, kept, self.region())

        return self._stage("prep", "dem_tiles", [self.fp("prep", "dem_tiles_kept"), self.fp("raw", "dem_tiles")], {}, make)

    def clipped_cells(self) -> DataFrame:
        return raster.raster_cells(self.prep_dem_tiles())

    def prep_slope_tiles(self) -> DataFrame:
        clipped = self.prep_dem_tiles()
        return self._stage("prep", "dem_slope_tiles", [self.fp("prep", "dem_tiles")], {}, lambda: raster.slope_tiles(clipped))

    def slope_cells(self) -> DataFrame:
        return raster.raster_cells(self.prep_slope_tiles(), "slope")

    def region_cover(self) -> DataFrame:
        """Border and interior cells of the study region, written once."""
        self.raw_states()
        return self._stage("prep", "region_cover", [self.fp("raw", "states")], {"cell": self.region_cell}, lambda: region.Region(self.raw_states(), cell=self.region_cell).cover_cells())

    def prepare_study_area(self) -> DataFrame:
        """All six prepared stages; returns the prepared roads."""
        self.prep_states()
        self.prep_flowlines()
        self.prep_waterbodies()
        self.prep_slope_tiles()
        return self.prep_roads()

    # ------------------------------------------------------------ analysis

    def has_segments(self) -> bool:
        """Whether the segments of these inputs have been written already."""
        self.prep_roads()
        fp = fingerprint("analysis", "road_segments", [self.fp("prep", "roads")], {"max_len": self.max_len})
        return self.store.finished("analysis", "road_segments", fp) is not None

    # Steps with a ``make`` argument take another way to make their table, for a
    # refresh from an earlier run.

    def road_segments(self, make=None) -> DataFrame:
        roads = self.prep_roads()
        return self._stage(
            "analysis", "road_segments", [self.fp("prep", "roads"), *filter(None, [self.refreshed_from])], {"max_len": self.max_len},
            make or (lambda: segment_roads(roads, self.max_len)),
        )

    def measure_terrain(self, segments: DataFrame) -> DataFrame:
        """The given segments that fall on the raster, with elevation and slope."""
        pts = segments.select("segment_id", "osm_id", "highway", "mid_x", "mid_y")
        return raster.sample_tiles(pts, elevation=self.prep_dem_tiles(), slope=self.prep_slope_tiles()).select(
            "segment_id", "osm_id", "highway", "mid_x", "mid_y", "elevation", "slope"
        )

    def measure_water(self, terrain: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
        """The given segments with their distances to the nearest water and that water's ids."""
        return water_distances(terrain, self.prep_flowlines(), self.prep_waterbodies(), self.nearest_cell, candidates)

    def water_candidates(self) -> DataFrame:
        """The water edges that can be nearest to some segment's midpoint, by grid cell."""
        terrain, flowlines, waterbodies = self.road_terrain(), self.prep_flowlines(), self.prep_waterbodies()
        return self._stage(
            "analysis", "water_candidates",
            [self.fp("analysis", "road_terrain"), self.fp("prep", "flowlines"), self.fp("prep", "waterbodies")],
            {"cell": self.nearest_cell}, lambda: water_candidates(terrain, flowlines, waterbodies, self.nearest_cell),
        )

    def road_terrain(self, make=None) -> DataFrame:
        """Segments that fall on the raster with elevation and slope."""
        segs = self.road_segments()
        self.prep_slope_tiles()

        return self._stage(
            "analysis", "road_terrain",
            [self.fp("analysis", "road_segments"), self.fp("prep", "dem_tiles"), self.fp("prep", "dem_slope_tiles")],
            {}, make or (lambda: self.measure_terrain(segs)),
            validate=lambda df: require_unique(df, "segment_id", "road terrain features"),
        )

    def road_features(self, measure=None) -> DataFrame:
        """Scored road features with the ids of the nearest water: one row per segment kept by the terrain step.

        Segments carry their terrain through the search for water, so they are
        scored and written without a join.  ``measure`` may find the distances
        in another way.
        """
        terrain = self.road_terrain()
        self.prep_flowlines()
        self.prep_waterbodies()

        def make():
            measured = measure() if measure else self.measure_water(terrain, self.water_candidates())
            return scoring.score_segments(measured, scoring.terrain_ranges(terrain)).select(*SCORED_COLUMNS, *WATER_IDS)

        return self._stage(
            "analysis", "road_features",
            [self.fp("analysis", "road_terrain"), self.fp("prep", "flowlines"), self.fp("prep", "waterbodies")],
            {"cell": self.nearest_cell}, make,
        )

    def water_distances(self) -> DataFrame:
        """Exact distances from each terrain segment's midpoint to the nearest water, with that water's ids."""
        return self.road_features().select("segment_id", "dist_flowline", "flowline_id", "dist_waterbody", "waterbody_id")

    def scored_segments(self) -> DataFrame:
        """Scored road features: one row per segment kept by the terrain step."""
        return self.road_features().select(*SCORED_COLUMNS)

    # ------------------------------------------------------------ hexagons

    def hex_grid(self, s: float | None = None) -> DataFrame:
        """Every hexagon over the scored midpoints' extent with kept = meets the region."""
        s = float(s or self.hex_size)
        scored = self.scored_segments()
        self.raw_states()

        def make():
            grid = hexgrid.hex_grid(hexgrid.layer_extent(scored), s)
            return hexgrid.hexes_in_region(grid, self.region(), s)

        return self._stage(
            "analysis", f"hex_grid_{int(s)}",
            [self.fp("analysis", "road_features"), self.fp("raw", "states")],
            {"s": s, "cell": self.region_cell}, make,
        )

    def hex_sums(self, s: float | None = None, make=None) -> DataFrame:
        """Counts and sums per hexagon, from which a refresh goes on."""
        s = float(s or self.hex_size)
        scored = self.scored_segments()
        return self._stage("analysis", f"hex_sums_{int(s)}", [self.fp("analysis", "road_features")], {"s": s},
                           make or (lambda: hexgrid.hex_sums(hexgrid.assign_hex(scored, s))))

    def hex_averages(self, s: float | None = None, make=None) -> DataFrame:
        """Five rounded means per hexagon that holds segments."""
        s = float(s or self.hex_size)
        scored = self.scored_segments()
        return self._stage("analysis", f"hex_averages_{int(s)}", [self.fp("analysis", "road_features")], {"s": s},
                           make or (lambda: hexgrid.hex_averages(hexgrid.assign_hex(scored, s))))

    def kept_hexagons(self, s: float | None = None) -> DataFrame:
        """Hexagons that meet the region with their averages, NULL where they hold no segments."""
        averages = self.hex_averages(s).drop("segments")
        return self.hex_grid(s).where("kept").select("hex_id", "i", "j").join(averages, ["i", "j"], "left")

    def filled_hexagons(self, s: float | None = None, distance: float | None = None) -> DataFrame:
        """Kept hexagons with empty ones filled once from their neighbours."""
        s, distance = float(s or self.hex_size), float(distance or self.hex_distance)
        hexes = self.kept_hexagons(s)
        return self._stage(
            "analysis", f"hex_filled_{int(s)}_{int(distance)}",
            [self.fp("analysis", f"hex_averages_{int(s)}"), self.fp("analysis", f"hex_grid_{int(s)}")], {"s": s, "distance": distance},
            lambda: hexgrid.fill_from_neighbors(hexes, hexgrid.hex_neighbors(hexes, s, distance)),
        )

    def hex_surface(self, s: float | None = None, distance: float | None = None) -> DataFrame:
        """The published hexagon risk table for edge ``s`` and fill ``distance``."""
        s, distance = float(s or self.hex_size), float(distance or self.hex_distance)
        filled = self.filled_hexagons(s, distance)

        def make():
            p99 = hexgrid.exact_percentile(filled, "avg_hydro_risk", self.percentile)
            return hexgrid.cap_at_percentile(filled, p99, fill_null=True).select(*HEX_COLUMNS)

        return self._stage("analysis", f"hex_surface_{int(s)}_{int(distance)}",
                           [self.fp("analysis", f"hex_filled_{int(s)}_{int(distance)}")], {"p": self.percentile}, make)

    # ------------------------------------------------------------ checks and publishing

    def validation_report(self) -> DataFrame:
        """OK/FAIL per required input layer, written as the validation report."""
        names = list(quality.LAYER_KEYS)
        return self._stage("reports", "validation", [self._input_fp(*names)], {},
                           lambda: quality.validate_layers(self.spark, self.inputs))

    def _publish(self, name: str, deps: list[str], params: dict, make) -> DataFrame:
        """A stage of GeoJSON features and, as ``<name>_geojson``, the same features as line-delimited text files."""
        features = self._stage("publish", name, deps, params, make)
        fp = fingerprint("geojson", self.fp("publish", name))
        self._fp[f"publish/{name}_geojson"] = fp
        if self.store.finished("publish", f"{name}_geojson", fp) is None:
            self.store.write(features.select("feature"), "publish", f"{name}_geojson", fp, format="text")
        return features

    def published_files(self, name: str) -> str:
        """Folder with the GeoJSON files of a feature stage published in this run."""
        return self.store.finished("publish", f"{name}_geojson", self.fp("publish", f"{name}_geojson"))

    def publish_hexagons(self, s: float | None = None) -> DataFrame:
        """Hexagon surface as lon/lat GeoJSON features (Parquet stage plus text files)."""
        s = float(s or self.hex_size)
        surface = self.hex_surface(s)
        name = f"hex_features_{int(s)}"

        def make():
            classified = hexgrid.classify_risk(surface)
            return geojson.hexagon_features(classified, s, HEX_PROPERTIES)

        return self._publish(name, [self.fp("analysis", f"hex_surface_{int(s)}_{int(self.hex_distance)}")], {"s": s}, make)

    def publish_states(self) -> DataFrame:
        """State boundaries as lon/lat GeoJSON features (Parquet stage plus text files)."""
        states = self.raw_states()
        return self._publish("state_features", [self.fp("raw", "states")], {}, lambda: geojson.state_features(states))

    def publish_segments(self) -> DataFrame:
        """Scored road pieces as lon/lat GeoJSON lines (Parquet stage plus text files)."""
        scored, pieces = self.scored_segments(), self.road_segments()

        def make():
            ends = pieces.select("segment_id", "x1", "y1", "x2", "y2")
            return geojson.segment_features(scored.join(ends, "segment_id"), SEGMENT_PROPERTIES)

        return self._publish("segment_features", [self.fp("analysis", "road_features"), self.fp("analysis", "road_segments")], {}, make)

    def full_run(self) -> DataFrame:
        """Validate, load, prepare, score, summarise and publish; returns the hexagon table.

        Finished stages are reused on a rerun; a failing stage raises and
        leaves the earlier stages in place.  A FAIL in validation is
        reported in its table and does not stop the run.
        """
        self.validation_report()
        self.prepare_study_area()
        self.scored_segments()
        surface = self.hex_surface()
        self.publish_hexagons()
        self.publish_states()
        return surface


HEX_PROPERTIES = ["avg_hydro_risk", "avg_dist_flowline", "avg_dist_waterbody", "avg_elevation", "avg_slope", "risk_class"]

SEGMENT_PROPERTIES = [
    "segment_id", "osm_id", "highway", "hydro_risk_score", "dist_flowline", "dist_waterbody", "elevation", "slope",
]

SCORED_COLUMNS = [
    "segment_id", "osm_id", "highway", "mid_x", "mid_y", "elevation", "slope",
    "dist_flowline", "dist_waterbody", "score_flowline", "score_waterbody",
    "score_elevation", "score_slope", "hydro_risk_score",
]

WATER_IDS = ["flowline_id", "waterbody_id"]

HEX_COLUMNS = [
    "hex_id", "i", "j", "avg_hydro_risk", "avg_dist_flowline", "avg_dist_waterbody",
    "avg_elevation", "avg_slope", "risk_source",
]


def require_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise when ``key`` repeats in ``df``."""
    if df.groupBy(key).count().where("count > 1").limit(1).count():
        raise ValueError(f"{what}: {key} is not unique")


#: Points are paired with the waterbodies whose box overlaps their cell of this size.
CONTAINMENT_CELL = 500.0


def water_edges(flowlines: DataFrame, waterbodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flat edge tables of prepared flowlines and waterbody rings."""
    fl = line_edges(flowlines.where(F.col("geom").isNotNull()), "geom", ["objectid"])
    wb = polygon_edges(waterbodies.where(F.col("geom").isNotNull()), "geom", ["objectid"])
    return fl, wb


STREAM, WATERBODY = 0, 1


def water_candidates(points: DataFrame, flowlines: DataFrame, waterbodies: DataFrame, cell: float = 250.0) -> DataFrame:
    """Water edges that can be nearest to a point of a cell: cx, cy, layer, objectid, x1, y1, x2, y2; no rows without water."""
    fl, wb = water_edges(flowlines, waterbodies)
    edges = fl.select(F.lit(STREAM).alias("layer"), "objectid", "x1", "y1", "x2", "y2").unionByName(
        wb.select(F.lit(WATERBODY).alias("layer"), "objectid", "x1", "y1", "x2", "y2")
    )
    cells = points.where(F.col("mid_x").isNotNull() & F.col("mid_y").isNotNull()).select(
        F.floor(F.col("mid_x") / cell).alias("cx"), F.floor(F.col("mid_y") / cell).alias("cy")
    )
    found = nearest_edge_candidates(cells, edges, ["objectid"], finest=cell)
    if found is None:
        return edges.where("false").select(F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"), *edges.columns)
    return found


def water_distances(points: DataFrame, flowlines: DataFrame, waterbodies: DataFrame, cell: float = 250.0,
                    candidates: DataFrame | None = None) -> DataFrame:
    """``points`` with dist_flowline, flowline_id, dist_waterbody, waterbody_id.

    ``points`` has segment_id, mid_x, mid_y and any other columns; ``candidates`` are those of
    :func:`water_candidates`, if already known.  Flowline edges and waterbody
    ring edges are searched together as two layers of one nearest search.
    Each point meets the candidates of its cell and takes, per layer, the
    minimum of (distance, objectid), which is the exact distance together with
    the nearest feature, ties going to the lowest objectid.  A point inside a
    waterbody part is at distance 0 from it; its nearest waterbody is then the
    lowest objectid at distance 0, whether by containment or by lying on an
    edge.  Storing the ids here lets every report that traces a segment to
    its water read them instead of searching again.
    """
    pts = points.withColumns({"cx": F.floor(F.col("mid_x") / cell), "cy": F.floor(F.col("mid_y") / cell)})
    _, wb = water_edges(flowlines, waterbodies)
    if candidates is None:
        candidates = water_candidates(points, flowlines, waterbodies, cell).checkpoint()
    if candidates.isEmpty():
        # No edges in either layer, so no point can lie inside a waterbody.
        return points.select(
            "*",
            F.lit(None).cast("double").alias("dist_flowline"), F.lit(None).cast("bigint").alias("flowline_id"),
            F.lit(None).cast("double").alias("dist_waterbody"), F.lit(None).cast("bigint").alias("waterbody_id"),
        )

    spots = pts.select("segment_id", "cx", "cy", F.col("mid_x").alias("px"), F.col("mid_y").alias("py"))
    inside = region.points_in_polygons(spots, ["segment_id", "cx", "cy"], wb, ["objectid", "part"], band=CONTAINMENT_CELL, box_cell=CONTAINMENT_CELL)
    # Every point with coordinates lies in a cell with candidates of each layer that has edges.
    best = nearest_in_cells(pts, "segment_id", candidates, "objectid", {"stream": STREAM, "shore": WATERBODY}, inside, "mid_x", "mid_y")
    is_in = F.col("held_by").isNotNull()
    return best.select(
        *points.columns,
        F.col("stream_d").alias("dist_flowline"),
        F.col("stream_id").alias("flowline_id"),
        F.when(is_in, F.lit(0.0)).otherwise(F.col("shore_d")).alias("dist_waterbody"),
        F.when(is_in & (F.col("shore_d") == 0), F.least("held_by", "shore_id")).when(is_in, F.col("held_by"))
        .otherwise(F.col("shore_id")).alias("waterbody_id"),
    )
