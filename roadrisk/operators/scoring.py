"""Segment flood-risk scores.

Each segment gets four component scores in [0, 1] and a 0-100 composite:

* proximity to streams and waterbodies decays exponentially with distance,
  capped at ``cap`` metres and floored at ``floor`` (a NULL distance counts
  as the cap);
* elevation and slope are inverted min-max scalings over the segments that
  have both values, so low, flat roads score high.

The composite is 100 x the weighted sum (weights 0.4 flowline, 0.2 each for
waterbody, elevation and slope); it is NULL when any component is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECAY_SCALE = 100.0
DISTANCE_CAP = 2000.0
SCORE_FLOOR = 1e-6
WEIGHTS = (0.4, 0.2, 0.2, 0.2)


def proximity_score(dist: str, scale: float = DECAY_SCALE, cap: float = DISTANCE_CAP, floor: float = SCORE_FLOOR):
    d = F.coalesce(F.least(F.col(dist), F.lit(cap)), F.lit(cap))
    return F.greatest(F.exp(-d / scale), F.lit(floor))


def proximity_scores(df: DataFrame, scale: float = DECAY_SCALE, cap: float = DISTANCE_CAP, floor: float = SCORE_FLOOR) -> DataFrame:
    """Add score_flowline and score_waterbody from dist_flowline and dist_waterbody."""
    return df.withColumns(
        {
            "score_flowline": proximity_score("dist_flowline", scale, cap, floor),
            "score_waterbody": proximity_score("dist_waterbody", scale, cap, floor),
        }
    )


def terrain_ranges(df: DataFrame) -> DataFrame:
    """One row: min and max of elevation and slope over rows having both."""
    both = df.where(F.col("elevation").isNotNull() & F.col("slope").isNotNull())
    return both.agg(
        F.min("elevation").alias("min_elevation"),
        F.max("elevation").alias("max_elevation"),
        F.min("slope").alias("min_slope"),
        F.max("slope").alias("max_slope"),
    )


def terrain_scores(df: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Add score_elevation and score_slope (inverted min-max over the ranges).

    The four range values are scalar subqueries evaluated once.
    """
    r = ranges if ranges is not None else terrain_ranges(df)
    lo_e = r.select("min_elevation").scalar()
    hi_e = r.select("max_elevation").scalar()
    lo_s = r.select("min_slope").scalar()
    hi_s = r.select("max_slope").scalar()
    both = F.col("elevation").isNotNull() & F.col("slope").isNotNull()
    return df.withColumns(
        {
            "score_elevation": F.when(both, 1.0 - (F.col("elevation") - lo_e) / F.nullif(hi_e - lo_e, F.lit(0.0))),
            "score_slope": F.when(both, 1.0 - (F.col("slope") - lo_s) / F.nullif(hi_s - lo_s, F.lit(0.0))),
        }
    )


def composite_score(df: DataFrame, weights: tuple[float, float, float, float] = WEIGHTS) -> DataFrame:
    """Add hydro_risk_score = 100 x weighted sum of the four components."""
    wf, ww, we, ws = weights
    return df.withColumn(
        "hydro_risk_score",
        100.0
        * (
            wf * F.col("score_flowline")
            + ww * F.col("score_waterbody")
            + we * F.col("score_elevation")
            + ws * F.col("score_slope")
        ),
    )


def score_segments(df: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """All five scores for segments with elevation, slope and both distances."""
    return composite_score(terrain_scores(proximity_scores(df), ranges))
