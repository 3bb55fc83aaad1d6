"""Brute-force NumPy references used by the tests.

Written directly from the definitions (all pairs, full ray casting, iterative
inverse projection) so they share no code with the Spark operators.
"""

from __future__ import annotations

import math

import numpy as np

A = 6378137.0
F_INV = 298.257222101
_f = 1 / F_INV
E2 = 2 * _f - _f * _f
E = math.sqrt(E2)


def _q(phi):
    s = np.sin(phi)
    return (1 - E2) * (s / (1 - E2 * s * s) - np.log((1 - E * s) / (1 + E * s)) / (2 * E))


def _m(phi):
    s = np.sin(phi)
    return np.cos(phi) / np.sqrt(1 - E2 * s * s)


P1, P2, P0, L0 = map(math.radians, (29.5, 45.5, 23.0, -96.0))
N = (_m(P1) ** 2 - _m(P2) ** 2) / (_q(P2) - _q(P1))
C = _m(P1) ** 2 + N * _q(P1)
RHO0 = A * math.sqrt(C - N * _q(P0)) / N


def albers(lon, lat):
    lon = np.asarray(lon, dtype=float)
    lat = np.asarray(lat, dtype=float)
    rho = A * np.sqrt(C - N * _q(np.radians(lat))) / N
    th = N * (np.radians(lon) - L0)
    return rho * np.sin(th), RHO0 - rho * np.cos(th)


def inverse_albers(x, y, iterations: int = 8):
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    rho = np.hypot(x, RHO0 - y)
    th = np.arctan2(x, RHO0 - y)
    q = (C - (rho * N / A) ** 2) / N
    phi = np.arcsin(q / 2)
    for _ in range(iterations):
        s = np.sin(phi)
        phi = phi + (1 - E2 * s * s) ** 2 / (2 * np.cos(phi)) * (
            q / (1 - E2) - s / (1 - E2 * s * s) + np.log((1 - E * s) / (1 + E * s)) / (2 * E)
        )
    return np.degrees(L0 + th / N), np.degrees(phi)


def rings_to_edges(rings):
    """List of (n, 2) arrays -> (m, 4) array of edges x1, y1, x2, y2."""
    out = []
    for r in rings:
        r = np.asarray(r, dtype=float)
        if len(r) == 1:
            out.append(np.hstack([r, r]))
        elif len(r) > 1:
            out.append(np.hstack([r[:-1], r[1:]]))
    return np.vstack(out) if out else np.zeros((0, 4))


def inside_even_odd(px, py, edges):
    """Boolean per point: odd number of crossings of the +x ray over all edges."""
    px = np.asarray(px, dtype=float)[:, None]
    py = np.asarray(py, dtype=float)[:, None]
    x1, y1, x2, y2 = (edges[:, k][None, :] for k in range(4))
    straddle = (y1 > py) != (y2 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xat = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    cross = straddle & (px < xat)
    return (cross.sum(axis=1) % 2) == 1


def point_seg_dist(px, py, edges):
    """Distance matrix points x edges to the closed segments."""
    px = np.asarray(px, dtype=float)[:, None]
    py = np.asarray(py, dtype=float)[:, None]
    x1, y1, x2, y2 = (edges[:, k][None, :] for k in range(4))
    vx, vy = x2 - x1, y2 - y1
    l2 = vx * vx + vy * vy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(l2 > 0, ((px - x1) * vx + (py - y1) * vy) / l2, 0.0)
    t = np.clip(t, 0, 1)
    return np.hypot(px - (x1 + t * vx), py - (y1 + t * vy))


def _orient(ax, ay, bx, by, cx, cy):
    return np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _onbox(px, py, ax, ay, bx, by):
    return (px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx)) & (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by))


def segments_meet_any(e1, e2) -> bool:
    """True when some segment of e1 shares a point with some segment of e2."""
    if len(e1) == 0 or len(e2) == 0:
        return False
    # Prune by boxes first.
    b1 = np.stack([np.minimum(e1[:, 0], e1[:, 2]), np.minimum(e1[:, 1], e1[:, 3]),
                   np.maximum(e1[:, 0], e1[:, 2]), np.maximum(e1[:, 1], e1[:, 3])], 1)
    b2 = np.stack([np.minimum(e2[:, 0], e2[:, 2]), np.minimum(e2[:, 1], e2[:, 3]),
                   np.maximum(e2[:, 0], e2[:, 2]), np.maximum(e2[:, 1], e2[:, 3])], 1)
    gx = (b1[:, None, 0] <= b2[None, :, 2]) & (b2[None, :, 0] <= b1[:, None, 2])
    gy = (b1[:, None, 1] <= b2[None, :, 3]) & (b2[None, :, 1] <= b1[:, None, 3])
    i, j = np.nonzero(gx & gy)
    if len(i) == 0:
        return False
    a, c = e1[i], e2[j]
    ax, ay, bx, by = a.T
    cx, cy, dx, dy = c.T
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    hit = ((o1 * o2 < 0) & (o3 * o4 < 0)) | ((o1 == 0) & _onbox(cx, cy, ax, ay, bx, by)) | (
        (o2 == 0) & _onbox(dx, dy, ax, ay, bx, by)) | ((o3 == 0) & _onbox(ax, ay, cx, cy, dx, dy)) | (
        (o4 == 0) & _onbox(bx, by, cx, cy, dx, dy))
    return bool(hit.any())


def project_rings(rings):
    out = []
    for r in rings:
        arr = np.array([[p["x"], p["y"]] for p in r], dtype=float)
        x, y = albers(arr[:, 0], arr[:, 1]) if len(arr) else (np.zeros(0), np.zeros(0))
        out.append(np.stack([x, y], 1))
    return out


def polygon_meets(poly_rings, region_parts) -> bool:
    """Some ring edge touches a region part's edge, or a vertex of either lies inside the other."""
    pe = rings_to_edges(poly_rings)
    verts = np.vstack(poly_rings)
    for rings in region_parts:
        re_ = rings_to_edges(rings)
        if segments_meet_any(pe, re_):
            return True
        if inside_even_odd(verts[:, 0], verts[:, 1], re_).any():
            return True
        rv = np.vstack(rings)
        if inside_even_odd(rv[:, 0], rv[:, 1], pe).any():
            return True
    return False


def hex_ring(i, j, s):
    h = math.sqrt(3) * s
    cx, cy = 1.5 * s * i, h * (j + (i % 2) / 2)
    return np.array([(cx + s, cy), (cx + s / 2, cy + h / 2), (cx - s / 2, cy + h / 2), (cx - s, cy),
                     (cx - s / 2, cy - h / 2), (cx + s / 2, cy - h / 2), (cx + s, cy)])


def ring_gap(a, b) -> float:
    """Smallest vertex-to-edge distance between two closed rings, both ways."""
    ea, eb = rings_to_edges([a]), rings_to_edges([b])
    return float(min(point_seg_dist(a[:, 0], a[:, 1], eb).min(), point_seg_dist(b[:, 0], b[:, 1], ea).min()))
