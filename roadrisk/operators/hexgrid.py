"""Hexagon grid operators: grid, assignment, region filter, neighbours, summaries.

Hexagon keys (i, j) are computed in closed form, so placing a point is a
projection and every hexagon join is an equi-join on (i, j).  Global scalars
(percentiles, minima and maxima) are uncorrelated scalar subqueries, which
Spark evaluates once and inlines; no cartesian product is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import hexagon as hx
from roadrisk.operators import scoring
from roadrisk.session import written

DEFAULT_SIZE = 2000.0
DEFAULT_DISTANCE = 2500.0
AVG_COLUMNS = {
    "avg_hydro_risk": "hydro_risk_score",
    "avg_dist_flowline": "dist_flowline",
    "avg_dist_waterbody": "dist_waterbody",
    "avg_elevation": "elevation",
    "avg_slope": "slope",
}
RATED_COLUMNS = ("elevation", "slope", "score_flowline", "score_waterbody")


def layer_extent(df: DataFrame, x: str = "mid_x", y: str = "mid_y") -> DataFrame:
    """Bounding box of a point layer: one row (all NULL when it is empty)."""
    return df.agg(
        F.min(x).alias("xmin"), F.min(y).alias("ymin"), F.max(x).alias("xmax"), F.max(y).alias("ymax")
    )


def hex_grid(extent: DataFrame, s: float = DEFAULT_SIZE, num_partitions: int | None = None) -> DataFrame:
    """All hexagons covering an extent: i, j, cx, cy and hex_id.

    The grid spans columns ceil((xmin - s) / 1.5s)..floor((xmax + s) / 1.5s)
    and, per column, rows j(ymin)..j(ymax).  hex_id numbers the cells 1.. in
    (i, j) order; because the row count depends only on column parity it is
    a closed form, so no window or sort is needed.
    """
    spark = extent.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    i0, i1 = hx.grid_columns(F.col("xmin"), F.col("xmax"), s)
    e = extent.where(F.col("xmin").isNotNull()).select("xmin", "ymin", "xmax", "ymax", i0.alias("i0"), i1.alias("i1"))
    even0 = hx.row_of(F.col("ymin"), F.lit(0), s)
    even1 = hx.row_of(F.col("ymax"), F.lit(0), s)
    odd0 = hx.row_of(F.col("ymin"), F.lit(1), s)
    odd1 = hx.row_of(F.col("ymax"), F.lit(1), s)
    e = e.withColumns({"n_even": even1 - even0 + 1, "n_odd": odd1 - odd0 + 1})
    cols = e.withColumn("i", F.explode(F.sequence("i0", F.greatest("i0", "i1")))).where(F.col("i") <= F.col("i1"))
    cols = cols.repartition(n, "i")
    k = F.col("i") - F.col("i0")
    evens = F.when(F.pmod(F.col("i0"), F.lit(2)) == 0, F.ceil(k / 2)).otherwise(F.floor(k / 2))
    base = evens * F.col("n_even") + (k - evens) * F.col("n_odd")
    j0 = hx.row_of(F.col("ymin"), F.col("i"), s)
    j1 = hx.row_of(F.col("ymax"), F.col("i"), s)
    cols = cols.withColumns({"base": base, "j0": j0, "j1": j1})
    grid = cols.withColumn("j", F.explode(F.sequence("j0", "j1")))
    cx, cy = hx.center(F.col("i"), F.col("j"), s)
    return grid.select(
        F.col("i").cast("bigint").alias("i"),
        F.col("j").cast("bigint").alias("j"),
        cx.alias("cx"),
        cy.alias("cy"),
        (F.col("base") + F.col("j") - F.col("j0") + 1).cast("bigint").alias("hex_id"),
    )


def assign_hex(points: DataFrame, s: float = DEFAULT_SIZE, x: str = "mid_x", y: str = "mid_y") -> DataFrame:
    """Add i, j: the hexagon with the nearest centre (ties to lower i, then higher j)."""
    i, j = hx.assign(F.col(x), F.col(y), s)
    return points.withColumns({"i": i.cast("bigint"), "j": j.cast("bigint")})


def hex_polygons(hexes: DataFrame, s: float = DEFAULT_SIZE) -> DataFrame:
    """Add geom: the hexagon as a one-part, one-ring polygon in EPSG:5070."""
    return hexes.withColumn("geom", hx.polygon(F.col("i"), F.col("j"), s))


def hexes_in_region(grid: DataFrame, region, s: float = DEFAULT_SIZE) -> DataFrame:
    """Grid rows with kept = the hexagon meets some region part."""
    polys = hex_polygons(grid.select("hex_id", "i", "j"), s).select("hex_id", "geom")
    meeting = region.polygons_meeting(polys, "hex_id", "geom").withColumn("kept", F.lit(True))
    return grid.join(meeting, "hex_id", "left").withColumn("kept", F.coalesce("kept", F.lit(False)))


def _offset_array(offsets: list[tuple[int, int]]):
    return F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in offsets])


def hex_neighbors(hexes: DataFrame, s: float = DEFAULT_SIZE, distance: float = DEFAULT_DISTANCE) -> DataFrame:
    """Ordered pairs (i, j, ni, nj) of different hexagons at most ``distance`` apart.

    The offsets are derived once from (s, distance); each hexagon emits its
    candidate neighbours and an equi-join on (ni, nj) keeps existing ones.
    """
    offs = hx.neighbor_offsets(s, distance)
    cand = hexes.select("i", "j").withColumn(
        "o", F.explode(F.when(F.pmod("i", F.lit(2)) == 0, _offset_array(offs[0])).otherwise(_offset_array(offs[1])))
    ).select("i", "j", (F.col("i") + F.col("o.di")).alias("ni"), (F.col("j") + F.col("o.dj")).alias("nj"))
    present = hexes.select(F.col("i").alias("ni"), F.col("j").alias("nj"))
    return cand.join(present, ["ni", "nj"], "left_semi").select("i", "j", "ni", "nj")


def hex_averages(features: DataFrame) -> DataFrame:
    """Per hexagon: segment count and five means rounded half to even.

    ``features`` has i, j and the scored segment columns; each mean skips its
    own NULLs (NULL when all are NULL) and is per segment, not length weighted.
    """
    aggs = [F.count(F.lit(1)).alias("segments")]
    for out, src in AVG_COLUMNS.items():
        aggs.append((F.rint(F.avg(src)) + 0.0).alias(out))
    return features.groupBy("i", "j").agg(*aggs)


#: Sums are exact, so taking segments away leaves what a new sum over the rest would give.
SUMMAND, SUM = "decimal(26,12)", "decimal(36,12)"


def hex_sums(features: DataFrame) -> DataFrame:
    """Per hexagon: segment count, and the count and sum of each measure that the means are made of.

    ``features`` is as for :func:`hex_averages`.  A score depends on the
    terrain ranges of all segments, so its parts are summed instead: measures
    named ``rated_*`` cover the segments with both elevation and slope.
    """
    rated = F.col("elevation").isNotNull() & F.col("slope").isNotNull()
    measures = {name: F.col(name) for name in ("dist_flowline", "dist_waterbody", "elevation", "slope")}
    measures |= {f"rated_{name}": F.when(rated, F.col(name)) for name in RATED_COLUMNS}
    aggs = [F.count(F.lit(1)).alias("segments")]
    for name, value in measures.items():
        aggs.append(F.count(value).alias(f"n_{name}"))
        aggs.append(F.coalesce(F.sum(value.cast(SUMMAND)), F.lit(0)).cast(SUM).alias(f"sum_{name}"))
    return features.groupBy("i", "j").agg(*aggs)


def update_hex_sums(sums: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``sums`` after some segments left and others came; hexagons without segments go."""
    values = [name for name in sums.columns if name not in ("i", "j")]
    less = hex_sums(removed).select("i", "j", *[(-F.col(name)).alias(name) for name in values])
    rows = sums.unionByName(less).unionByName(hex_sums(added))
    kinds = dict(sums.dtypes)
    return rows.groupBy("i", "j").agg(*[F.sum(name).cast(kinds[name]).alias(name) for name in values]).where("segments > 0")


def averages_from_sums(sums: DataFrame, ranges: DataFrame) -> DataFrame:
    """The table of :func:`hex_averages` from sums and the current terrain ranges.

    The score is linear in its parts, so the mean score is the score of the mean parts.
    """
    mean = lambda name: F.col(f"sum_{name}").cast("double") / F.nullif(F.col(f"n_{name}"), F.lit(0))
    parts = sums.select("i", "j", "segments", *[mean(f"rated_{name}").alias(name) for name in RATED_COLUMNS],
                        *[mean(src).alias(f"mean_{src}") for src in AVG_COLUMNS.values() if src != "hydro_risk_score"])
    scored = scoring.composite_score(scoring.terrain_scores(parts, ranges)).withColumnRenamed("hydro_risk_score", "mean_hydro_risk_score")
    return scored.select("i", "j", "segments", *[(F.rint(f"mean_{src}") + 0.0).alias(out) for out, src in AVG_COLUMNS.items()])


def fill_from_neighbors(hexes: DataFrame, neighbors: DataFrame, col: str = "avg_hydro_risk") -> DataFrame:
    """Give hexagons with NULL ``col`` the mean of their neighbours' values (one pass).

    Adds risk_source: 'observed', 'neighbor' or 'none'.
    """
    vals = hexes.select(F.col("i").alias("ni"), F.col("j").alias("nj"), F.col(col).alias("_nv")).where(
        F.col("_nv").isNotNull()
    )
    empty = hexes.where(F.col(col).isNull()).select("i", "j")
    fill = (
        neighbors.join(empty, ["i", "j"], "left_semi")
        .join(vals, ["ni", "nj"])
        .groupBy("i", "j")
        .agg(F.avg("_nv").alias("_fill"))
    )
    out = hexes.join(fill, ["i", "j"], "left")
    return out.withColumns(
        {
            "risk_source": F.when(F.col(col).isNotNull(), F.lit("observed"))
            .when(F.col("_fill").isNotNull(), F.lit("neighbor"))
            .otherwise(F.lit("none")),
            col: F.coalesce(F.col(col), F.col("_fill")),
        }
    ).drop("_fill")


def exact_percentile(df: DataFrame, col: str, p: float, out: str = "p99") -> DataFrame:
    """Interpolated percentile of the non-NULL values (``percentile_cont``); one row.

    The built-in aggregate keeps one count for each distinct value.  Observed
    risks are whole numbers, so only hexagons filled from neighbours add more.
    """
    return df.agg(F.percentile(F.col(col).cast("double"), p).alias(out))


def approx_percentile(df: DataFrame, col: str, p: float, rank_error: float = 0.01, out: str = "p99") -> DataFrame:
    """Approximate percentile whose rank error is within ``rank_error``.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    its relative rank error is 1 / accuracy.
    """
    accuracy = max(1, int(round(2.0 / rank_error)))
    return df.agg(F.percentile_approx(F.col(col).cast("double"), p, accuracy).alias(out))


def cap_at_percentile(hexes: DataFrame, p99: DataFrame, col: str = "avg_hydro_risk", fill_null: bool = True) -> DataFrame:
    """Cap ``col`` at the one-row ``p99`` value; a NULL takes p99 when ``fill_null``.

    ``least`` skips NULLs, so with ``fill_null`` a NULL value becomes the cap
    and a NULL cap leaves values unchanged.
    """
    cap = p99.select(F.first(F.col(p99.columns[0]))).scalar()
    if fill_null:
        capped = F.least(F.col(col), cap)
    else:
        capped = F.when(F.col(col).isNotNull(), F.least(F.col(col), cap))
    return hexes.withColumn(col, capped)


def classify_risk(hexes: DataFrame, col: str = "avg_hydro_risk", bins: int = 6, out: str = "risk_class") -> DataFrame:
    """Equal-width classes 1..bins from the minimum to the maximum of ``col``."""
    lo = hexes.agg(F.min(col)).scalar()
    hi = hexes.agg(F.max(col)).scalar()
    width = F.nullif((hi - lo) / bins, F.lit(0.0))
    k = F.floor((F.col(col) - lo) / width) + 1
    cls = (
        F.when(F.col(col).isNull(), F.lit(None))
        .when(hi == lo, F.lit(1))
        .otherwise(F.least(F.greatest(k, F.lit(1)), F.lit(bins)))
    )
    return hexes.withColumn(out, cls.cast("int"))


def iterative_fill(hexes: DataFrame, neighbors: DataFrame, col: str = "avg_hydro_risk",
                   max_rounds: int | None = None) -> DataFrame:
    """Fill NULL ``col`` from filled neighbours round after round until nothing changes.

    Round 0 is the observed value.  In round r every hexagon still NULL with
    a neighbour valued after round r - 1 takes the plain mean of those
    values.  Adds ``rounds`` (the round that gave the value, NULL if never).
    Each round is one join and aggregate over the still-empty hexagons; the
    state is written every round so the lineage stays one round deep.
    """
    neighbors = written(neighbors.select("i", "j", "ni", "nj"))
    state = written(hexes.select("i", "j", F.col(col).alias("_v")).withColumn("rounds", F.when(F.col("_v").isNotNull(), F.lit(0))))
    r = 0
    while max_rounds is None or r < max_rounds:
        r += 1
        vals = state.where(F.col("_v").isNotNull()).select(
            F.col("i").alias("ni"), F.col("j").alias("nj"), F.col("_v").alias("_nv")
        )
        empty = state.where(F.col("_v").isNull()).select("i", "j")
        fill = written(
            neighbors.join(empty, ["i", "j"], "left_semi")
            .join(vals, ["ni", "nj"])
            .groupBy("i", "j")
            .agg(F.avg("_nv").alias("_fill"))
        )
        if fill.isEmpty():
            break
        state = written(
            state.join(fill, ["i", "j"], "left")
            .select(
                "i", "j",
                F.coalesce("_v", "_fill").alias("_v"),
                F.when(F.col("rounds").isNotNull(), F.col("rounds"))
                .when(F.col("_fill").isNotNull(), F.lit(r))
                .alias("rounds"),
            )
        )
    return hexes.drop(col).join(state.select("i", "j", F.col("_v").alias(col), F.col("rounds").cast("int")), ["i", "j"])
