"""The hexagon surface against a pandas / NumPy rebuild from the scored segments."""

import math

import numpy as np
import pandas as pd
import pytest

import brute


def _reference(scored: pd.DataFrame, region_parts, s: float, distance: float) -> pd.DataFrame:
    h = math.sqrt(3) * s
    xmin, xmax = scored.mid_x.min(), scored.mid_x.max()
    ymin, ymax = scored.mid_y.min(), scored.mid_y.max()
    cells = []
    for i in range(math.ceil((xmin - s) / (1.5 * s)), math.floor((xmax + s) / (1.5 * s)) + 1):
        off = (i % 2) / 2
        for j in range(math.floor(ymin / h - off + 0.5), math.floor(ymax / h - off + 0.5) + 1):
            cells.append((i, j))
    grid = pd.DataFrame(cells, columns=["i", "j"])
    grid["hex_id"] = np.arange(1, len(grid) + 1)
    grid["kept"] = [brute.polygon_meets([brute.hex_ring(i, j, s)], region_parts) for i, j in cells]
    kept = grid[grid.kept].copy()

    # Nearest centre over a 5 x 5 neighbourhood of candidate cells.
    x, y = scored.mid_x.to_numpy(), scored.mid_y.to_numpy()
    i0 = np.floor(x / (1.5 * s)).astype(int)
    best_d = np.full(len(x), np.inf)
    best_i = np.zeros(len(x), dtype=int)
    best_j = np.zeros(len(x), dtype=int)
    for di in range(-1, 3):
        ii = i0 + di
        jc = np.floor(y / h - (ii % 2) / 2 + 0.5).astype(int)
        for dj in (-1, 0, 1):
            jj = jc + dj
            d = (x - 1.5 * s * ii) ** 2 + (y - h * (jj + (ii % 2) / 2)) ** 2
            better = (d < best_d) | ((d == best_d) & ((ii < best_i) | ((ii == best_i) & (jj > best_j))))
            best_d = np.where(better, d, best_d)
            best_i = np.where(better, ii, best_i)
            best_j = np.where(better, jj, best_j)
    seg = scored.assign(i=best_i, j=best_j)
    avgs = seg.groupby(["i", "j"]).agg(
        avg_hydro_risk=("hydro_risk_score", "mean"), avg_dist_flowline=("dist_flowline", "mean"),
        avg_dist_waterbody=("dist_waterbody", "mean"), avg_elevation=("elevation", "mean"), avg_slope=("slope", "mean"),
    ).apply(np.round).reset_index()
    hexes = kept.merge(avgs, on=["i", "j"], how="left")
    rings = {(i, j): brute.hex_ring(i, j, s) for i, j in zip(hexes.i, hexes.j)}
    observed = dict(zip(zip(hexes.i, hexes.j), hexes.avg_hydro_risk))
    filled, source = [], []
    for i, j, v in zip(hexes.i, hexes.j, hexes.avg_hydro_risk):
        if not np.isnan(v):
            filled.append(v)
            source.append("observed")
            continue
        vals = [observed[k] for k in rings if k != (i, j) and not np.isnan(observed[k])
                and abs(k[0] - i) <= 4 and abs(k[1] - j) <= 4
                and brute.ring_gap(rings[(i, j)], rings[k]) <= distance + 1e-6]
        filled.append(np.mean(vals) if vals else np.nan)
        source.append("neighbor" if vals else "none")
    hexes["avg_hydro_risk"] = filled
    hexes["risk_source"] = source
    vals = hexes.avg_hydro_risk.dropna().to_numpy()
    p99 = np.percentile(vals, 99) if len(vals) else np.nan
    hexes["avg_hydro_risk"] = np.where(hexes.avg_hydro_risk.isna(), p99, np.minimum(hexes.avg_hydro_risk, p99))
    return hexes.drop(columns=["kept"])


@pytest.mark.parametrize("s,distance", [(2000.0, 2500.0), (500.0, 625.0)])
def test_surface_matches_reference(run001, s, distance):
    scored = run001.scored_segments().toPandas()
    parts = [[np.array([[p["x"], p["y"]] for p in ring]) for ring in part]
             for r in run001.raw_states().collect() for part in r["geom"]]
    ref = _reference(scored, parts, s, distance).set_index(["i", "j"]).sort_index()
    got = run001.hex_surface(s, distance).toPandas().set_index(["i", "j"]).sort_index()
    assert list(got.index) == list(ref.index)
    assert (got.hex_id == ref.hex_id).all()
    assert (got.risk_source == ref.risk_source).all()
    for col in ["avg_hydro_risk", "avg_dist_flowline", "avg_dist_waterbody", "avg_elevation", "avg_slope"]:
        a, b = got[col].to_numpy(dtype=float), ref[col].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), col
        np.testing.assert_allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-12, atol=1e-9, err_msg=col)
