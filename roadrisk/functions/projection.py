"""Albers equal-area conic projection (EPSG:5070) as Spark column expressions.

Everything downstream works in planar metres, so each layer is projected once
when it is loaded and moved back to lon/lat only when it is published.  The
formulas are those of the ellipsoidal Albers projection (Snyder, "Map
Projections: A Working Manual", 1987); the inverse starts from the
authalic-latitude series and finishes with one Newton step on q(phi), which
brings it to double precision without a data-dependent loop.

All functions build plain Column expressions, so they run inside whole-stage
code generation and, for nested geometries, inside ``transform`` lambdas.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:5070 parameters: GRS 1980 ellipsoid, standard parallels 29.5 and 45.5,
# latitude of origin 23, central meridian -96, no false easting or northing.
SEMI_MAJOR = 6378137.0
INV_FLATTENING = 298.257222101
PARALLEL_1 = 29.5
PARALLEL_2 = 45.5
ORIGIN_LAT = 23.0
CENTRAL_MERIDIAN = -96.0
ALBERS_SRID = 5070
LONLAT_SRID = 4269

_F = 1.0 / INV_FLATTENING
E2 = 2 * _F - _F * _F
E = math.sqrt(E2)


def _m(phi: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - E2 * s * s)


def _q(phi: float) -> float:
    s = math.sin(phi)
    return (1 - E2) * (s / (1 - E2 * s * s) - math.log((1 - E * s) / (1 + E * s)) / (2 * E))


_P1 = math.radians(PARALLEL_1)
_P2 = math.radians(PARALLEL_2)
N = (_m(_P1) ** 2 - _m(_P2) ** 2) / (_q(_P2) - _q(_P1))
C = _m(_P1) ** 2 + N * _q(_P1)
RHO0 = SEMI_MAJOR * math.sqrt(C - N * _q(math.radians(ORIGIN_LAT))) / N
Q_POLE = _q(math.pi / 2)
LAMBDA0 = math.radians(CENTRAL_MERIDIAN)

# Coefficients of the authalic latitude series (Snyder eq. 3-18).
_S2 = E2 / 3 + 31 * E2**2 / 180 + 517 * E2**3 / 5040
_S4 = 23 * E2**2 / 360 + 251 * E2**3 / 3780
_S6 = 761 * E2**3 / 45360


def _q_col(sin_phi, m=F):
    es = sin_phi * E
    return (1 - E2) * (sin_phi / (1 - es * es) - m.log((1 - es) / (1 + es)) / (2 * E))


def albers_xy(lon, lat, m=F):
    """Forward projection of lon/lat degrees to EPSG:5070 metres; with ``m=np``, of arrays."""
    rho = SEMI_MAJOR * m.sqrt(C - N * _q_col(m.sin(m.radians(lat)), m)) / N
    theta = (m.radians(lon) - LAMBDA0) * N
    return rho * m.sin(theta), RHO0 - rho * m.cos(theta)


def _inverse_q_lambda(x, y, m=F):
    dy = RHO0 - y
    rho2 = x * x + dy * dy
    q = (C - rho2 * (N * N) / (SEMI_MAJOR * SEMI_MAJOR)) / N
    lam = LAMBDA0 + m.atan2(x, dy) / N
    return q, lam


def _series_phi(q, m=F):
    share = q / Q_POLE
    beta = m.asin(np.clip(share, -1.0, 1.0) if m is np else F.least(F.greatest(share, F.lit(-1.0)), F.lit(1.0)))
    return beta + _S2 * m.sin(beta * 2) + _S4 * m.sin(beta * 4) + _S6 * m.sin(beta * 6)


def _newton_phi(phi, q, m=F):
    s = m.sin(phi)
    es = s * E
    one = 1 - es * es
    return phi + one * one / (2 * m.cos(phi)) * (
        q / (1 - E2) - s / one + m.log((1 - es) / (1 + es)) / (2 * E)
    )


def albers_lonlat(x, y, m=F):
    """Inverse projection of EPSG:5070 metres to lon/lat degrees.

    Written as one expression per output; use :func:`to_lonlat_columns` on a
    DataFrame to let Spark share the intermediate values.  With ``m=np`` it takes
    and returns arrays.
    """
    q, lam = _inverse_q_lambda(x, y, m)
    phi = _newton_phi(_series_phi(q, m), q, m)
    return m.degrees(lam), m.degrees(phi)


def to_albers_columns(df, lon: str, lat: str, x_out: str = "x", y_out: str = "y"):
    """Add projected ``x_out``/``y_out`` columns computed from flat lon/lat columns."""
    x, y = albers_xy(F.col(lon), F.col(lat))
    return df.withColumns({x_out: x, y_out: y})


def to_lonlat_columns(df, x: str, y: str, lon_out: str = "lon", lat_out: str = "lat"):
    """Add lon/lat columns computed from flat EPSG:5070 columns."""
    q, lam = _inverse_q_lambda(F.col(x), F.col(y))
    df = df.withColumns({"_inv_q": q, "_inv_lam": lam})
    df = df.withColumn("_inv_phi0", _series_phi(F.col("_inv_q")))
    df = df.withColumns(
        {
            lon_out: F.degrees(F.col("_inv_lam")),
            lat_out: F.degrees(_newton_phi(F.col("_inv_phi0"), F.col("_inv_q"))),
        }
    )
    return df.drop("_inv_q", "_inv_lam", "_inv_phi0")


def project_points(points: Column) -> Column:
    """array<struct<x=lon, y=lat, ...>> to array<struct<x, y>> in EPSG:5070 (z dropped)."""

    def one(p):
        x, y = albers_xy(p["x"], p["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    return F.transform(points, one)


def unproject_points(points: Column) -> Column:
    """array<struct<x, y>> in EPSG:5070 to array<struct<x=lon, y=lat>>.

    The inverse is evaluated as a chain of ``transform`` passes so each
    intermediate value is computed once per vertex.
    """
    step1 = F.transform(
        points,
        lambda p: F.struct(*[c.alias(n) for c, n in zip(_inverse_q_lambda(p["x"], p["y"]), ("q", "lam"))]),
    )
    step2 = F.transform(
        step1, lambda s: F.struct(s["q"].alias("q"), s["lam"].alias("lam"), _series_phi(s["q"]).alias("phi"))
    )
    return F.transform(
        step2,
        lambda s: F.struct(
            F.degrees(s["lam"]).alias("x"), F.degrees(_newton_phi(s["phi"], s["q"])).alias("y")
        ),
    )


def project_lines(lines: Column) -> Column:
    """Lines = array<array<Pt>> from lon/lat to EPSG:5070."""
    return F.transform(lines, project_points)


def project_polygons(polys: Column) -> Column:
    """Polys = array<array<array<Pt>>> from lon/lat to EPSG:5070."""
    return F.transform(polys, lambda part: F.transform(part, project_points))


def unproject_lines(lines: Column) -> Column:
    return F.transform(lines, unproject_points)


def unproject_polygons(polys: Column) -> Column:
    return F.transform(polys, lambda part: F.transform(part, unproject_points))


def reproject_layer(df, geom: str, kind: str, to_srid: int = ALBERS_SRID):
    """Move a whole layer's ``geom`` between lon/lat (4269) and Albers metres (5070).

    ``kind`` is "points" (array<Pt>), "lines" or "polygons".
    """
    forward = {"points": project_points, "lines": project_lines, "polygons": project_polygons}
    inverse = {"points": unproject_points, "lines": unproject_lines, "polygons": unproject_polygons}
    if to_srid == ALBERS_SRID:
        return df.withColumn(geom, forward[kind](F.col(geom)))
    if to_srid == LONLAT_SRID:
        return df.withColumn(geom, inverse[kind](F.col(geom)))
    raise ValueError(f"unsupported SRID {to_srid}")
