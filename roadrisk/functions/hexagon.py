"""Flat-topped hexagon grid arithmetic.

Hexagons have edge length ``s`` and height H = sqrt(3) s.  Cell (i, j) has its
centre at (1.5 s i, H (j + pmod(i, 2) / 2)) and vertices at (+-s, 0) and
(+-s/2, +-H/2) from it, so odd columns are shifted up by half a row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def height(s: float) -> float:
    return math.sqrt(3.0) * s


def center(i: Column, j: Column, s: float) -> tuple[Column, Column]:
    h = height(s)
    return i * (1.5 * s), (j + F.pmod(i, F.lit(2)) / 2.0) * h


def row_of(y: Column, i: Column, s: float) -> Column:
    """Row j of column i whose centre is nearest to height y (ties go up)."""
    return F.floor(y / height(s) - F.pmod(i, F.lit(2)) / 2.0 + 0.5)


def assign(x: Column, y: Column, s: float) -> tuple[Column, Column]:
    """(i, j) of the hexagon with the nearest centre; ties to lower i, then higher j.

    Only the two columns bracketing x can hold the nearest centre.
    """
    ia = F.floor(x / (1.5 * s))
    ib = ia + 1
    ja = row_of(y, ia, s)
    jb = row_of(y, ib, s)
    cxa, cya = center(ia, ja, s)
    cxb, cyb = center(ib, jb, s)
    da = (x - cxa) * (x - cxa) + (y - cya) * (y - cya)
    db = (x - cxb) * (x - cxb) + (y - cyb) * (y - cyb)
    take_a = da <= db
    return F.when(take_a, ia).otherwise(ib), F.when(take_a, ja).otherwise(jb)


def ring(i: Column, j: Column, s: float) -> Column:
    """The hexagon's closed ring, counter-clockwise from (cx + s, cy)."""
    cx, cy = center(i, j, s)
    h2 = height(s) / 2
    offs = [(s, 0.0), (s / 2, h2), (-s / 2, h2), (-s, 0.0), (-s / 2, -h2), (s / 2, -h2), (s, 0.0)]
    return F.array(*[F.struct((cx + dx).alias("x"), (cy + dy).alias("y")) for dx, dy in offs])


def polygon(i: Column, j: Column, s: float) -> Column:
    """Polys value (one part, one ring) of the hexagon."""
    return F.array(F.array(ring(i, j, s)))


# -------------------------------------------------------------- neighbours


def _vertices(i: int, j: int, s: float) -> list[tuple[float, float]]:
    h = height(s)
    cx, cy = 1.5 * s * i, h * (j + (i % 2) / 2.0)
    return [(cx + s, cy), (cx + s / 2, cy + h / 2), (cx - s / 2, cy + h / 2),
            (cx - s, cy), (cx - s / 2, cy - h / 2), (cx + s / 2, cy - h / 2)]


def _point_seg(p, a, b) -> float:
    vx, vy = b[0] - a[0], b[1] - a[1]
    l2 = vx * vx + vy * vy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * vx + (p[1] - a[1]) * vy) / l2))
    return math.hypot(p[0] - a[0] - t * vx, p[1] - a[1] - t * vy)


def polygon_gap(i1: int, j1: int, i2: int, j2: int, s: float) -> float:
    """Distance between two grid hexagons (0 when they touch).

    Grid cells never overlap, so the gap between the two convex polygons is
    the smallest vertex-to-edge distance in either direction.
    """
    a, b = _vertices(i1, j1, s), _vertices(i2, j2, s)
    best = math.inf
    for p, q in ((a, b), (b, a)):
        for v in p:
            for k in range(6):
                best = min(best, _point_seg(v, q[k], q[(k + 1) % 6]))
    return best


def neighbor_offsets(s: float, distance: float) -> dict[int, list[tuple[int, int]]]:
    """Offsets (di, dj) of the other hexagons within ``distance``, per column parity.

    Derived from the two parameters only; the table has a few dozen entries.
    """
    tol = 1e-9 * max(1.0, s)
    ri = int(math.ceil(distance / (1.5 * s))) + 2
    rj = int(math.ceil(distance / height(s))) + 2
    out = {}
    for parity in (0, 1):
        out[parity] = [
            (di, dj)
            for di in range(-ri, ri + 1)
            for dj in range(-rj, rj + 1)
            if (di, dj) != (0, 0) and polygon_gap(parity, 0, parity + di, dj, s) <= distance + tol
        ]
    return out


def grid_columns(xmin: Column, xmax: Column, s: float) -> tuple[Column, Column]:
    """First and last grid column over an extent."""
    return F.ceil((xmin - s) / (1.5 * s)), F.floor((xmax + s) / (1.5 * s))
