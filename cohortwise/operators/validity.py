"""Cluster validity indices over a k-means sweep, and the vote on k.

Every index is computed from a few aggregates of the labelled points; only
k x p x p matrices and per-anchor sums reach the driver.

- Scatter indices come from one grouped aggregate of counts, sums and cross
  products per (k, cluster): within (W), between (B) and total (T) scatter.
- Centroid indices need per-point distances to centroids and to centroid
  midpoints; they are conditional sums in one aggregate, with centroids as
  constants.
- Indices on distances between points are in ``pairwise``.
- Split indices compare each cluster at k with its successors at k + 1, from
  one aggregate per (k, cluster at k, cluster at k + 1).

A row of the labelled points can stand for many members with the same place: their
number is then in the column that ``weight`` names.

The formulas follow Charrad et al. (2014), *Journal of Statistical Software*
61(6), as this module's own definitions; values are not claimed to match any
other implementation to the digit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.kmeans import Clustering, nearest_center_expr, squared_distance_expr


def label_columns(points: DataFrame, features: Sequence[str], sols: dict[int, Clustering]) -> DataFrame:
    """Add ``cl{k}`` (1-based nearest centre) for every solution."""
    return points.select("*", *[nearest_center_expr(list(features), s.centers).alias(f"cl{k}") for k, s in sols.items()])


def _members(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


# Scatter ------------------------------------------------------------------


def scatter_stats(labelled: DataFrame, features: Sequence[str], ks: Sequence[int], weight: str | None = None) -> dict[int, dict]:
    """Per k: cluster sizes, means and within-cluster scatter matrices."""
    p = len(features)
    iu, ju = np.triu_indices(p)
    w = F.col("_w")
    long = labelled.select(
        *features, _members(weight).alias("_w"), F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"cl{k}").alias("c")) for k in ks])).alias("_kc")
    ).select("_kc.k", "_kc.c", "_w", *features)
    aggs = [F.sum(w).alias("n")]
    aggs += [F.sum(w * F.col(f)).alias(f"s{i}") for i, f in enumerate(features)]
    aggs += [F.sum(w * F.col(features[a]) * F.col(features[b])).alias(f"q{j}") for j, (a, b) in enumerate(zip(iu, ju))]
    rows = long.groupBy("k", "c").agg(*aggs).collect()
    out: dict[int, dict] = {}
    for k in ks:
        out[k] = {"n": np.zeros(k), "mean": np.zeros((k, p)), "scatter": np.zeros((k, p, p))}
    for r in rows:
        d = out[r["k"]]
        i = r["c"] - 1
        n = r["n"]
        s = np.array([r[f"s{a}"] for a in range(p)])
        q = np.zeros((p, p))
        q[iu, ju] = [r[f"q{j}"] for j in range(len(iu))]
        q[ju, iu] = q[iu, ju]
        d["n"][i] = n
        d["mean"][i] = s / n
        d["scatter"][i] = q - np.outer(s, s) / n
    return out


def _within(st) -> np.ndarray:
    return st["scatter"].sum(axis=0)


def _total(st) -> np.ndarray:
    n = st["n"]
    grand = (st["mean"] * n[:, None]).sum(axis=0) / n.sum()
    b = sum(n[i] * np.outer(st["mean"][i] - grand, st["mean"][i] - grand) for i in range(len(n)))
    return _within(st) + b


def _det(m: np.ndarray) -> float:
    sign, logdet = np.linalg.slogdet(m)
    return float(sign * math.exp(logdet)) if sign != 0 else 0.0


def _ccc(st, n: int, p: int) -> float:
    """Cubic clustering criterion (Sarle 1983) from the scatter matrices."""
    k = len(st["n"])
    W = _within(st)
    Tm = _total(st)
    r2 = 1.0 - np.trace(W) / np.trace(Tm)
    eig = np.sort(np.linalg.eigvalsh(Tm / (n - 1)))[::-1]
    s = np.sqrt(np.maximum(eig, 1e-300))
    v = float(np.prod(s))
    c = (v / k) ** (1.0 / p)
    u = s / c
    p1 = int(min((u >= 1).sum(), k - 1))
    if 0 < p1 < p:
        v1 = float(np.prod(s[:p1]))
        c = (v1 / k) ** (1.0 / p1)
        u = s / c
        b1 = float((1.0 / (n + u[:p1])).sum())
        b2 = float((u[p1:] ** 2 / (n + u[p1:])).sum())
        er2 = 1.0 - ((b1 + b2) / float((u**2).sum())) * ((n - k) ** 2 / n) * (1 + 4.0 / n)
        pstar = p1
    else:
        b1 = float((1.0 / (n + u)).sum())
        er2 = 1.0 - (b1 / float((u**2).sum())) * ((n - k) ** 2 / n) * (1 + 4.0 / n)
        pstar = p
    return float(math.log((1 - er2) / (1 - r2)) * math.sqrt(n * pstar / 2.0) / (0.001 + er2) ** 1.2)


def scatter_values(stats: dict[int, dict], p: int) -> dict[str, dict[int, float]]:
    """Raw index values per k for every scatter index (k >= 2 where needed)."""
    ks = sorted(stats)
    n = int(stats[ks[0]]["n"].sum())
    T1 = _total(stats[ks[0]])
    vals: dict[str, dict[int, float]] = {name: {} for name in (
        "ch", "kl_diff", "hartigan", "ccc", "scott", "marriot", "trcovw", "tracew", "friedman", "rubin", "ratkowsky", "ball")}
    for k in ks:
        st = stats[k]
        W = _within(st)
        B = T1 - W
        trw = float(np.trace(W))
        vals["tracew"][k] = trw
        vals["ball"][k] = trw / k
        vals["marriot"][k] = k * k * _det(W)
        vals["trcovw"][k] = float(np.trace(np.cov(W)))
        vals["kl_diff"][k] = ((k - 1) ** (2.0 / p)) * vals["tracew"].get(k - 1, float("nan")) - (k ** (2.0 / p)) * trw
        if k >= 2:
            vals["ch"][k] = (float(np.trace(B)) / (k - 1)) / (trw / (n - k)) if trw > 0 else float("nan")
            dw = _det(W)
            vals["scott"][k] = n * math.log(_det(T1) / dw) if dw > 0 else float("nan")
            vals["rubin"][k] = _det(T1) / dw if dw > 0 else float("nan")
            try:
                vals["friedman"][k] = float(np.trace(np.linalg.solve(W, B)))
            except np.linalg.LinAlgError:
                vals["friedman"][k] = float("nan")
            vals["ratkowsky"][k] = math.sqrt(float(np.mean(np.diag(B) / np.diag(T1))) / k)
            vals["ccc"][k] = _ccc(st, n, p)
        else:  # one cluster explains nothing
            vals["scott"][k], vals["friedman"][k], vals["rubin"][k] = 0.0, 0.0, 1.0
    for k in ks:
        if k + 1 in vals["tracew"]:
            vals["hartigan"][k] = (vals["tracew"][k] / vals["tracew"][k + 1] - 1.0) * (n - k - 1)
    return vals


def _get(d, k):
    v = d.get(k, float("nan"))
    return v if v is not None and not (isinstance(v, float) and math.isnan(v)) else None


def _argbest(scores: dict[int, float | None], maximize: bool) -> int | None:
    ok = [(k, v) for k, v in scores.items() if v is not None and math.isfinite(v)]
    if not ok:
        return None
    best = max(v for _, v in ok) if maximize else min(v for _, v in ok)
    return min(k for k, v in ok if v == best)


def scatter_indices(stats: dict[int, dict], p: int, candidates: Sequence[int]) -> list[tuple[str, int, float | None, bool]]:
    """``(index, k, value, proposed)`` for the scatter indices over the
    candidate ks. Each index's rule picks one k (ties to the smaller)."""
    v = scatter_values(stats, p)
    out = []

    def add(name, values: dict[int, float | None], crit: dict[int, float | None], maximize: bool):
        choice = _argbest(crit, maximize)
        for k in candidates:
            out.append((name, k, values.get(k), k == choice))

    cand = list(candidates)
    kl = {k: (abs(_get(v["kl_diff"], k) / _get(v["kl_diff"], k + 1)) if _get(v["kl_diff"], k) is not None and _get(v["kl_diff"], k + 1) not in (None, 0.0) else None) for k in cand}
    add("calinski_harabasz", {k: _get(v["ch"], k) for k in cand}, {k: _get(v["ch"], k) for k in cand}, True)
    add("krzanowski_lai", kl, kl, True)

    def diff(d, k, sign=1.0):
        if _get(d, k) is None or _get(d, k - 1) is None:
            return None
        return sign * (d[k] - d[k - 1])

    def second(d, k):
        if not all(_get(d, j) is not None for j in (k - 1, k, k + 1)):
            return None
        return (d[k + 1] - d[k]) - (d[k] - d[k - 1])

    add("hartigan", {k: _get(v["hartigan"], k) for k in cand}, {k: diff(v["hartigan"], k, -1.0) for k in cand}, True)
    add("ccc", {k: _get(v["ccc"], k) for k in cand}, {k: _get(v["ccc"], k) for k in cand}, True)
    add("scott", {k: _get(v["scott"], k) for k in cand}, {k: diff(v["scott"], k) for k in cand}, True)
    add("marriot", {k: _get(v["marriot"], k) for k in cand}, {k: second(v["marriot"], k) for k in cand}, True)
    add("trcovw", {k: _get(v["trcovw"], k) for k in cand}, {k: diff(v["trcovw"], k, -1.0) for k in cand}, True)
    add("tracew", {k: _get(v["tracew"], k) for k in cand}, {k: second(v["tracew"], k) for k in cand}, True)
    add("friedman", {k: _get(v["friedman"], k) for k in cand}, {k: diff(v["friedman"], k) for k in cand}, True)
    add("rubin", {k: _get(v["rubin"], k) for k in cand}, {k: second(v["rubin"], k) for k in cand}, False)
    add("ratkowsky", {k: _get(v["ratkowsky"], k) for k in cand}, {k: _get(v["ratkowsky"], k) for k in cand}, True)
    add("ball", {k: _get(v["ball"], k) for k in cand}, {k: diff(v["ball"], k, -1.0) for k in cand}, True)
    return out


# Centroid ------------------------------------------------------------------


def centroid_indices(labelled: DataFrame, features: Sequence[str], sols: dict[int, Clustering], stats: dict[int, dict], candidates: Sequence[int], weight: str | None = None):
    """Davies-Bouldin, SD and S_Dbw per candidate k, from one aggregate of
    distance sums and density counts (centroids and midpoints as constants)."""
    feats = list(features)
    w = _members(weight)
    count = lambda condition: F.sum(F.when(condition, w).otherwise(0))
    aggs = []
    for k in candidates:
        cen = sols[k].centers
        for i in range(k):
            own = F.col(f"cl{k}") == i + 1
            aggs.append(F.sum(F.when(own, w * F.sqrt(squared_distance_expr(feats, cen[i])))).alias(f"sp_{k}_{i}"))
    # S_Dbw density radius per k.
    radius = {}
    for k in candidates:
        var = np.array([np.diag(stats[k]["scatter"][i]) / max(stats[k]["n"][i], 1) for i in range(k)])
        radius[k] = math.sqrt(float(np.linalg.norm(var, axis=1).sum())) / k
        cen = sols[k].centers
        for i in range(k):
            for j in range(k):
                if i == j:
                    continue
                pair = F.col(f"cl{k}").isin(i + 1, j + 1)
                aggs.append(count(pair & (squared_distance_expr(feats, cen[i]) <= radius[k] ** 2)).alias(f"dv_{k}_{i}_{j}"))
                if i < j:
                    mid = (cen[i] + cen[j]) / 2.0
                    aggs.append(count(pair & (squared_distance_expr(feats, mid) <= radius[k] ** 2)).alias(f"du_{k}_{i}_{j}"))
    (row,) = labelled.agg(*aggs).collect()
    k_max = max(candidates)
    n_all = None
    out = []
    total_var = None
    first = stats[min(stats)]
    n_all = first["n"].sum()
    total_var = np.diag(_total(first)) / n_all
    dis = {}
    scat = {}
    db = {}
    sdbw = {}
    for k in candidates:
        cen = sols[k].centers
        n_c = stats[k]["n"]
        spread = np.array([(row[f"sp_{k}_{i}"] or 0.0) / max(n_c[i], 1) for i in range(k)])
        dist = np.sqrt(((cen[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2))
        ratios = [max((spread[i] + spread[j]) / dist[i, j] for j in range(k) if j != i) for i in range(k)]
        db[k] = float(np.mean(ratios))
        var = np.array([np.diag(stats[k]["scatter"][i]) / max(n_c[i], 1) for i in range(k)])
        scat[k] = float(np.linalg.norm(var, axis=1).mean() / np.linalg.norm(total_var))
        off = dist[~np.eye(k, dtype=bool)]
        dis[k] = float((off.max() / off.min()) * sum(1.0 / dist[i][np.arange(k) != i].sum() for i in range(k)))
        dens = 0.0
        for i in range(k):
            for j in range(k):
                if i == j:
                    continue
                a, b = min(i, j), max(i, j)
                du = row[f"du_{k}_{a}_{b}"]
                dv = max(row[f"dv_{k}_{i}_{j}"], row[f"dv_{k}_{j}_{i}"])
                dens += du / dv if dv > 0 else 0.0
        sdbw[k] = scat[k] + dens / (k * (k - 1))
    sd = {k: dis[k_max] * scat[k] + dis[k] for k in candidates}
    for name, vals, maximize in (("davies_bouldin", db, False), ("sd", sd, False), ("s_dbw", sdbw, False)):
        choice = _argbest(vals, maximize)
        out += [(name, k, vals[k], k == choice) for k in candidates]
    return out


# Split ---------------------------------------------------------------------

_DH_Z = 3.20


def _betacf(a, b, x):
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / (c if abs(c) > 1e-300 else 1e-300)
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / (c if abs(c) > 1e-300 else 1e-300)
        de = d * c
        h *= de
        if abs(de - 1.0) < 3e-14:
            break
    return h


def _betai(a, b, x):
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail probability of the F distribution."""
    if f <= 0:
        return 1.0
    return _betai(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def split_indices(labelled: DataFrame, features: Sequence[str], stats: dict[int, dict], candidates: Sequence[int], weight: str | None = None):
    """Duda-Hart, pseudo-t-squared and Beale for splitting one cluster at k.

    The cluster split is the one at k with the most members outside its
    largest successor at k + 1; it is split into that successor and the rest.
    """
    feats = list(features)
    p = len(feats)
    sq = None
    for f in feats:
        sq = F.col(f) * F.col(f) if sq is None else sq + F.col(f) * F.col(f)
    parts = []
    for k in candidates:
        parts.append(
            labelled.select(F.lit(k).alias("k"), F.col(f"cl{k}").alias("a"), F.col(f"cl{k + 1}").alias("b"), *feats, sq.alias("_sq"), _members(weight).alias("_w"))
        )
    u = parts[0]
    for x in parts[1:]:
        u = u.unionByName(x)
    rows = u.groupBy("k", "a", "b").agg(F.sum("_w").alias("n"), F.sum(F.col("_w") * F.col("_sq")).alias("q"), *[F.sum(F.col("_w") * F.col(f)).alias(f"s{i}") for i, f in enumerate(feats)]).collect()
    out = []
    dh, pt2, beale = {}, {}, {}
    crit_dh, crit_pt = {}, {}
    for k in candidates:
        cells = [r for r in rows if r["k"] == k]
        best = None
        for a in {r["a"] for r in cells}:
            mine = [r for r in cells if r["a"] == a]
            tot = sum(r["n"] for r in mine)
            top = max(mine, key=lambda r: (r["n"], -r["b"]))
            outside = tot - top["n"]
            if best is None or outside > best[0]:
                best = (outside, a, top["b"], mine)
        _, a, b, mine = best

        def ss(group):
            nn = sum(r["n"] for r in group)
            if nn == 0:
                return 0.0, 0
            s = np.array([sum(r[f"s{i}"] for r in group) for i in range(p)])
            return float(sum(r["q"] for r in group) - (s @ s) / nn), nn

        je1, m = ss(mine)
        ssa, _ = ss([r for r in mine if r["b"] == b])
        ssr, _ = ss([r for r in mine if r["b"] != b])
        je2 = ssa + ssr
        dh[k] = je2 / je1 if je1 > 0 else None
        crit_dh[k] = 1 - 2 / (math.pi * p) - _DH_Z * math.sqrt(2 * (1 - 8 / (math.pi**2 * p)) / (m * p)) if m > 0 else None
        pt2[k] = (je1 - je2) / (je2 / (m - 2)) if je2 > 0 and m > 2 else None
        crit_pt[k] = ((1 - crit_dh[k]) / crit_dh[k]) * (m - 2) if crit_dh[k] and m > 2 else None
        if je2 > 0 and m > 2:
            fval = ((je1 - je2) / je2) / (((m - 1) / (m - 2)) * 2 ** (2 / p) - 1)
            beale[k] = (fval, f_sf(fval, p, (m - 2) * p))
        else:
            beale[k] = (None, None)
    ch_dh = next((k for k in sorted(candidates) if dh[k] is not None and crit_dh[k] is not None and dh[k] >= crit_dh[k]), None)
    ch_pt = next((k for k in sorted(candidates) if pt2[k] is not None and crit_pt[k] is not None and pt2[k] <= crit_pt[k]), None)
    ch_be = next((k for k in sorted(candidates) if beale[k][1] is not None and beale[k][1] > 0.1), None)
    for k in candidates:
        out.append(("duda_hart", k, dh[k], crit_dh[k], k == ch_dh))
        out.append(("pseudo_t2", k, pt2[k], crit_pt[k], k == ch_pt))
        out.append(("beale", k, beale[k][0], beale[k][1], k == ch_be))
    return out


def vote(proposals: Sequence[tuple[str, int]], candidates: Sequence[int]) -> list[tuple[int, int, str, bool]]:
    """Count the indices proposing each k; the most votes wins, ties to the
    smaller k. Returns ``(k, votes, indices, chosen)``."""
    counts = {k: [] for k in candidates}
    for name, k in proposals:
        if k in counts:
            counts[k].append(name)
    best = max(len(v) for v in counts.values()) if counts else 0
    chosen = min(k for k, v in counts.items() if len(v) == best)
    return [(k, len(v), ",".join(sorted(v)), k == chosen) for k, v in sorted(counts.items())]
