"""Euclidean k-means with many starts and many cluster counts in few passes.

Every (k, start) pair is a *configuration*; all of them share every pass over the
data. Points with equal coordinates are one weighted row.

Seeding draws a pool of a few hundred points, far ones more often than near
ones, and weighs each by the points nearest to it. Each configuration then picks
its starting centres from that pool by k-means++ and improves them there.

Lloyd rounds skip what can't change. A point whose two nearest centres differ in
distance by a margin keeps its cluster while no centre moves by half of it. So a
pass returns sums for most points and only the points of least margin one by one.
The rounds go on from these alone, with the results of full rounds, until the
centres have moved too far; then another pass follows. What returns is bounded,
however many points there are: with more points, each pass serves fewer rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.operators.batch_math import (
    batch_matrix,
    column,
    squared_distances,
    stream_key,
    unit_uniform,
)

#: Points of small margin that one pass may return, over all configurations and tasks.
NEAR_POINTS = 200_000
#: Their coordinates, so that wide points don't fill the driver.
NEAR_NUMBERS = 1_200_000
#: Passes that draw the seeding pool, and the points each draws per cluster.
POOL_DRAWS = 3
POOL_PER_CLUSTER = 32
_PURPOSE_INIT = 1


@dataclass
class Clustering:
    """One k-means solution. Clusters are numbered 1..k in ``centers`` order."""

    k: int
    centers: np.ndarray
    sizes: np.ndarray
    cluster_ss: np.ndarray
    iterations: int
    converged: bool
    start: int = 0
    starts_within_ss: list[float] = field(default_factory=list)
    optima: list[np.ndarray] = field(default_factory=list)  # distinct centres that the starts reached

    @property
    def within_ss(self) -> float:
        return float(self.cluster_ss.sum())


@dataclass
class _Pass:
    """What one pass says about a configuration: per cluster the number, summed
    offsets and summed squared offsets (from ``centers``) of its settled points,
    the other points with their weights, and the least margin of a settled point."""

    centers: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    squares: np.ndarray
    margin: float
    near: np.ndarray
    weights: np.ndarray

    def holds(self, centers: np.ndarray) -> bool:
        """Whether every settled point still belongs to its cluster."""
        moved = np.sqrt(((centers - self.centers) ** 2).sum(axis=1).max())
        return not moved or 2 * moved + 1e-7 * max(1.0, float(np.abs(centers).max())) < self.margin

    def assign(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(size, mean, sum of squares around ``centers``) of each cluster; the
        mean of an empty one is its centre."""
        k, shift = len(centers), centers - self.centers
        counts, offsets = self.counts.copy(), self.offsets.copy()
        ss = self.squares - 2 * (shift * offsets).sum(axis=1) + counts * (shift**2).sum(axis=1)
        if len(self.near):
            label = squared_distances(self.near, centers).argmin(axis=1)
            counts += np.bincount(label, self.weights, k).astype(np.int64)
            offsets += _sums(label, self.weights[:, None] * (self.near - self.centers[label]), k)
            ss += np.bincount(label, self.weights * ((self.near - centers[label]) ** 2).sum(axis=1), k)
        means = np.where(counts[:, None] > 0, self.centers + offsets / np.maximum(counts, 1)[:, None], centers)
        return counts, means, np.maximum(ss, 0)


def _sums(label: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return np.column_stack([np.bincount(label, v, k) for v in values.T]) if values.shape[1] else np.zeros((k, 0))


def _distinct(points: DataFrame, features: Sequence[str] | str, id_col: str, weight: str | None = None) -> DataFrame:
    """One row per distinct point: its number of members ``_n`` and least id."""
    cols = [features] if isinstance(features, str) else list(features)
    members = F.sum(weight) if weight else F.count("*")
    return points.groupBy(*cols).agg(members.alias("_n"), F.min(id_col).alias("_id"))


def _survey(points: DataFrame, features, centers: list[np.ndarray], near: int = NEAR_POINTS) -> list[_Pass]:
    """One pass over weighted points for many configurations at once."""
    p = centers[0].shape[1]
    share = near // (len(centers) * max(1, points.rdd.getNumPartitions()))
    sums = [f"s{j}" for j in range(p)]
    schema = T.StructType([T.StructField("config", T.IntegerType()), T.StructField("slot", T.LongType()), T.StructField("n", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in ("ss", "margin", *sums)])

    def kernel(batches):
        kept = [(np.zeros((0, p)), np.zeros(0), np.zeros(0), np.zeros(0, int)) for _ in centers]
        total = [[np.zeros(len(c)), np.zeros((len(c), p)), np.zeros(len(c)), np.inf] for c in centers]
        for batch in batches:
            if not batch.num_rows:
                continue
            x, n = batch_matrix(batch, features), column(batch, "_n").astype(float)
            for i, c in enumerate(centers):
                d2 = squared_distances(x, c)
                label = d2.argmin(axis=1)
                if len(c) > 1:
                    two = np.sqrt(np.partition(d2, 1, axis=1)[:, :2])
                    margin = two[:, 1] - two[:, 0]
                else:
                    margin = np.full(len(x), np.inf)
                rows = [np.concatenate(pair) for pair in zip(kept[i], (x, n, margin, label))]
                order = np.argpartition(rows[2], share) if share < len(rows[2]) else np.arange(len(rows[2]))
                kept[i] = tuple(r[order[:share]] for r in rows)
                x_, n_, margin_, label_ = (r[order[share:]] for r in rows)
                if len(x_):
                    off = x_ - c[label_]
                    total[i][0] += np.bincount(label_, n_, len(c))
                    total[i][1] += _sums(label_, n_[:, None] * off, len(c))
                    total[i][2] += np.bincount(label_, n_ * (off**2).sum(axis=1), len(c))
                    total[i][3] = min(total[i][3], float(margin_.min()))
        first = 1 + TaskContext.get().partitionId() * share
        for i, c in enumerate(centers):
            (x, n, _, _), (count, off, ss, margin) = kept[i], total[i]
            # Slots below zero are clusters; each point on its own has a slot to itself.
            slot = np.concatenate([-1 - np.arange(len(c)), first + np.arange(len(x))])
            columns = [np.full(len(slot), i, np.int32), slot, np.concatenate([count, n]).astype(np.int64), np.concatenate([ss, np.zeros(len(x))]), np.full(len(slot), margin), *np.vstack([off, x]).T]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns], names=schema.names)

    parts = points.mapInArrow(kernel, schema).groupBy("config", "slot")
    found = parts.agg(F.sum("n").alias("n"), F.sum("ss").alias("ss"), F.min("margin").alias("margin"), *(F.sum(s).alias(s) for s in sums)).toArrow()
    config, slot, n, ss, margin = (found[c].to_numpy() for c in ("config", "slot", "n", "ss", "margin"))
    values = np.column_stack([found[s].to_numpy() for s in sums]) if p else np.zeros((len(slot), 0))
    out = []
    for i, c in enumerate(centers):
        mine = np.flatnonzero(config == i)
        mine = mine[np.argsort(slot[mine])]
        own, alone = mine[slot[mine] < 0][::-1], mine[slot[mine] > 0]
        if not len(own):  # no task had a partition to read
            out.append(_Pass(c, np.zeros(len(c), np.int64), np.zeros_like(c), np.zeros(len(c)), np.inf, np.zeros((0, p)), np.zeros(0)))
            continue
        out.append(_Pass(c, n[own].astype(np.int64), values[own], ss[own], float(margin[own].min()), values[alone], n[alone].astype(float)))
    return out


def _pool(points: DataFrame, features, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, weights) of a small stand-in for all points. The first draw goes by
    the members of each point, the later ones by members times squared distance
    to the pool so far: the largest log(u) / weight win."""
    pool = None
    for draw in range(POOL_DRAWS):
        key = stream_key(seed, _PURPOSE_INIT, draw)

        def kernel(batches, pool=pool, key=key):
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = batch_matrix(batch, features)
                weight = column(batch, "_n").astype(float)
                if pool is not None:
                    weight = weight * squared_distances(x, pool).min(axis=1)
                on = np.flatnonzero(weight > 0)
                rank = np.log(unit_uniform(column(batch, "_id")[on], key)) / weight[on]
                best = np.argsort(-rank)[:size]
                yield pa.RecordBatch.from_arrays([pa.array(rank[best]), pa.array(list(x[on[best]]), pa.list_(pa.float64()))], names=["rank", "x"])

        drawn = points.mapInArrow(kernel, "rank double, x array<double>").orderBy(F.desc("rank"), "x").limit(size).collect()
        if not drawn:
            break
        more = np.array([r.x for r in drawn], float)
        pool = more if pool is None else np.vstack([pool, more])
    cells, = _survey(points, features, [pool], near=0)
    counts, means, _ = cells.assign(pool)
    return means[counts > 0], counts[counts > 0].astype(float)


def _start(places: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ centres among the pool, improved by Lloyd rounds on it."""
    centers = places[[rng.choice(len(places), p=weights / weights.sum())]]
    while len(centers) < k:
        w = weights * ((places[:, None] - centers[None]) ** 2).sum(axis=2).min(axis=1)
        centers = np.vstack([centers, places[rng.choice(len(places), p=w / w.sum()) if w.sum() > 0 else 0]])
    pool = _Pass(centers, np.zeros(k, np.int64), np.zeros_like(centers), np.zeros(k), np.inf, places, weights)
    for _ in range(100):
        _, means, _ = pool.assign(centers)
        if np.array_equal(means, centers):
            break
        centers = means
    return centers


def renumber(centers: np.ndarray) -> np.ndarray:
    """Order of clusters by ascending sum of centroid coordinates (ties by the
    coordinates themselves)."""
    keys = [tuple([float(c.sum())] + [float(v) for v in c]) for c in centers]
    return np.array(sorted(range(len(centers)), key=lambda i: keys[i]))


def _run_lloyd(points: DataFrame, features, starts: list[np.ndarray], max_iter: int, tol: float):
    """Lloyd rounds for all configurations until each stops moving: (centres,
    sizes, sums of squares, rounds, whether it stopped) of each."""
    centers, done, rounds = list(starts), {}, [0] * len(starts)
    near = min(NEAR_POINTS, NEAR_NUMBERS // max(1, starts[0].shape[1]))
    while len(done) < len(centers):
        active, before = [i for i in range(len(centers)) if i not in done], sum(rounds)
        for i, seen in zip(active, _survey(points, features, [centers[i] for i in active], near)):
            while i not in done and seen.holds(centers[i]):
                counts, means, ss = seen.assign(centers[i])
                still = bool(np.abs(means - centers[i]).max() <= tol * max(1.0, float(np.abs(centers[i]).max())))
                if still or rounds[i] >= max_iter:
                    done[i] = (centers[i], counts, ss, rounds[i], still)
                else:
                    centers[i], rounds[i] = means, rounds[i] + 1
        if sum(rounds) - before <= len(active):  # the points served no second round
            near //= 2
    return [done[i] for i in range(len(centers))]


def kmeans_many(
    points: DataFrame,
    features: Sequence[str] | str,
    ks: Sequence[int],
    id_col: str,
    n_init: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-10,
    weight: str | None = None,
) -> dict[int, Clustering]:
    """Best-of-``n_init`` k-means solution for every k in ``ks``. A row stands for
    ``weight`` members, or for one.

    All ``len(ks) * n_init`` runs advance together; starts that agree run once.
    Each solution is then re-numbered by ascending centroid sum and polished with
    that numbering (distance ties go to the lower number) until stable. Without
    points all clusters are empty.
    """
    pts = _distinct(points, features, id_col, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pts.isEmpty():
            none = {k: np.zeros((k, 0 if isinstance(features, str) else len(features))) for k in ks}
            return {k: Clustering(k, c, np.zeros(k, np.int64), np.zeros(k), 0, True, optima=[c]) for k, c in none.items()}
        places, weights = _pool(pts, features, POOL_PER_CLUSTER * max(ks), seed)
        starts, config = [], {}
        for k in ks:
            for s in range(n_init):
                c = _start(places, weights, k, np.random.default_rng([seed, k, s]))
                c = c[renumber(c)]
                same = next((i for i, o in enumerate(starts) if o.shape == c.shape and np.allclose(o, c, rtol=0, atol=1e-9)), len(starts))
                starts += [c] * (same == len(starts))
                config[k, s] = same
        runs = _run_lloyd(pts, features, starts, max_iter, tol)
        within = lambda i: float(runs[i][2].sum())
        best = {}
        for k in ks:
            mine = [config[k, s] for s in range(n_init)]
            first = min(range(n_init), key=lambda s: (not (runs[mine[s]][1] > 0).all(), within(mine[s]), s))
            cent, cnt, sse, it, conv = runs[mine[first]]
            reached = {round(within(i) / max(within(mine[first]), 1e-300), 6): i for i in mine}
            best[k] = Clustering(k, cent, cnt, sse, it, conv, first, [within(i) for i in mine], [runs[i][0] for i in reached.values()])
        return _polish(pts, features, best, max_iter, tol)
    finally:
        pts.unpersist()


def _polish(points: DataFrame, features, best: dict[int, Clustering], max_iter: int, tol: float) -> dict[int, Clustering]:
    """Re-number by centroid sum and rerun Lloyd rounds in that numbering until
    neither the centres nor the numbering change."""
    best, open_ks = dict(best), list(best)
    for _ in range(10):
        runs = _run_lloyd(points, features, [best[k].centers[renumber(best[k].centers)] for k in open_ks], max_iter, tol)
        moving = []
        for k, (cent, cnt, sse, it, conv) in zip(open_ks, runs):
            sol = best[k]
            best[k] = Clustering(k, cent, cnt, sse, sol.iterations + it, conv, sol.start, sol.starts_within_ss, sol.optima)
            if it or (renumber(cent) != np.arange(k)).any():
                moving.append(k)
        open_ks = moving
        if not open_ks:
            break
    return best


def squared_distance_expr(features: Sequence[str], center: Sequence[float]) -> Column:
    total = None
    for f, c in zip(features, center):
        term = (F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
        total = term if total is None else total + term
    return total


def nearest_center_expr(features: Sequence[str], centers: np.ndarray) -> Column:
    """The 1-based number of the nearest centre, ties to the lower number, as a
    plain SQL expression (stays in generated code)."""
    dists = [squared_distance_expr(features, c) for c in centers]
    if len(dists) == 1:
        return F.lit(1)
    m = F.least(*dists)
    expr = None
    for i, d in enumerate(dists):
        expr = (F if expr is None else expr).when(d == m, F.lit(i + 1))
    return expr.cast("int")


def assign_clusters(
    points: DataFrame, features: Sequence[str] | str, centers: np.ndarray, id_col: str, out: str = "cluster"
) -> DataFrame:
    """Nearest-centre labels (1-based) for every point.

    Named numeric features use a SQL expression; an array feature column is
    assigned in Arrow batches, emitting ``(id, cluster, d2)``.
    """
    if not isinstance(features, str):
        return points.withColumn(out, nearest_center_expr(features, centers))
    cen = np.asarray(centers, dtype=np.float64)
    id_type = dict(points.dtypes)[id_col]
    schema = T.StructType(
        [
            T.StructField(id_col, T.LongType() if id_type == "bigint" else T.IntegerType()),
            T.StructField(out, T.IntegerType()),
            T.StructField("d2", T.DoubleType()),
        ]
    )

    def kernel(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch_matrix(batch, features)
            d2 = squared_distances(x, cen)
            lab = np.argmin(d2, axis=1)
            diff = x - cen[lab]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(batch.schema.get_field_index(id_col)),
                    pa.array((lab + 1).astype(np.int32)),
                    pa.array((diff * diff).sum(axis=1)),
                ],
                names=[id_col, out, "d2"],
            )

    return points.select(id_col, features).mapInArrow(kernel, schema)
