"""Many binary logistic regressions fitted together, one Spark pass per round.

Objective per model, with labels s in {-1, +1} and row weights m:

    R(w, b) + C * sum(m * log(1 + exp(-s (w.x + b))))

where R is half the squared L2 norm or the L1 norm, and the intercept is
penalized like a coefficient unless ``penalize_intercept=False``.

Each round every task reads its rows once (Arrow batches) and, for every model
the row belongs to, adds up the loss, gradient and Hessian of the data term;
a grouped sum combines the partitions. The driver then takes a Newton step per
model (L2) or a proximal Newton step solved by coordinate descent (L1, giving
exact zeros), with a backtracking line search evaluated for all rejected models
in one further pass. State on the driver is models x (p+1)^2 numbers; no group
of rows is ever gathered into one task, so a stratum holding a third of the
data costs no more than any other.

Rows belong to a model through the group key. Rows may also be *shared* by
every group (group index -1), which lets a family of models fitted on "all
rows except a held-out set" be expressed as shared rows plus held-out rows with
weight -1, without copying the data once per model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.operators.batch_math import batch_matrix, column
from cohortwise.operators.prepare import union_samples
from cohortwise.operators.util import BROADCAST_ROW_LIMIT, join_small, spread
from cohortwise.session import reliable_checkpoint

_ARMIJO = 1e-4
_LINE_STEPS = tuple(0.5**j for j in range(1, 31))
_CHUNK_CELLS = 2_000_000


@dataclass
class FitResult:
    """Fitted models; row ``m`` of each array is model ``m``."""

    groups: list[tuple]
    cs: list[float]
    coef: np.ndarray
    weight_sum: np.ndarray
    iterations: np.ndarray
    converged: np.ndarray

    def model_index(self, g: int, k: int) -> int:
        return g * len(self.cs) + k


def _tri(p: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(p)


def _prob_and_loss(z: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic probability of class 1 and the loss log(1 + exp(-s z)) from a
    single exponential, stable for any margin."""
    e = np.exp(-np.abs(z))
    inv = 1.0 / (1.0 + e)
    pr = np.where(z >= 0, inv, e * inv)
    nll = np.log1p(e) + np.maximum(-s[:, None] * z, 0.0)
    return pr, nll


def _point_schema(p: int) -> T.StructType:
    n_h = p * (p + 1) // 2
    return T.StructType(
        [T.StructField("m", T.IntegerType()), T.StructField("sw", T.DoubleType()), T.StructField("loss", T.DoubleType())]
        + [T.StructField(f"g{j}", T.DoubleType()) for j in range(p)]
        + [T.StructField(f"h{j}", T.DoubleType()) for j in range(n_h)]
    )


def _line_schema(n_t: int) -> T.StructType:
    return T.StructType(
        [T.StructField("m", T.IntegerType())] + [T.StructField(f"l{j}", T.DoubleType()) for j in range(n_t)]
    )


def _arrow_schema(schema: T.StructType):
    import pyarrow as pa

    return pa.schema(
        [(f.name, pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.float64()) for f in schema.fields]
    )


def _design(batch, features):
    x = batch_matrix(batch, features)
    return np.hstack([x, np.ones((x.shape[0], 1))])


def _point_kernel(features, n_cs: int, active: np.ndarray, points: np.ndarray, n_models: int, schema):
    """Loss, gradient and Hessian of the data term at ``points`` (one row per
    active model), summed over the rows of a partition."""
    pos = np.full(n_models, -1, dtype=np.int64)
    pos[active] = np.arange(len(active))
    n_act, p = points.shape
    iu, ju = _tri(p)

    def kernel(batches):
        import pyarrow as pa

        sw = np.zeros(n_act)
        loss = np.zeros(n_act)
        grad = np.zeros((n_act, p))
        hess = np.zeros((n_act, len(iu)))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _design(batch, features)
            y = column(batch, "_y").astype(np.float64)
            w = column(batch, "_w").astype(np.float64)
            g = column(batch, "_g").astype(np.int64)
            s = 2.0 * y - 1.0
            shared = g < 0
            if shared.any():
                xs, ys, ws, ss = x[shared], y[shared], w[shared], s[shared]
                step = max(16, _CHUNK_CELLS // max(1, n_act))
                for lo in range(0, len(xs), step):
                    xc, yc, wc, sc = xs[lo:lo + step], ys[lo:lo + step], ws[lo:lo + step], ss[lo:lo + step]
                    z = xc @ points.T
                    pr, nll = _prob_and_loss(z, sc)
                    r = (pr - yc[:, None]) * wc[:, None]
                    d = pr * (1.0 - pr) * wc[:, None]
                    loss += wc @ nll
                    sw += wc.sum()
                    grad += r.T @ xc
                    hess += d.T @ (xc[:, iu] * xc[:, ju])
            keyed = ~shared
            if keyed.any():
                xk, yk, wk, sk, gk = x[keyed], y[keyed], w[keyed], s[keyed], g[keyed]
                order = np.argsort(gk, kind="stable")
                gs = gk[order]
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(gs)) + 1, [len(gs)]])
                for lo, hi in zip(cuts[:-1], cuts[1:]):
                    a = pos[gs[lo] * n_cs + np.arange(n_cs)]
                    a = a[a >= 0]
                    if len(a) == 0:
                        continue
                    idx = order[lo:hi]
                    xc, yc, wc, sc = xk[idx], yk[idx], wk[idx], sk[idx]
                    z = xc @ points[a].T
                    pr, nll = _prob_and_loss(z, sc)
                    r = (pr - yc[:, None]) * wc[:, None]
                    d = pr * (1.0 - pr) * wc[:, None]
                    loss[a] += wc @ nll
                    sw[a] += wc.sum()
                    grad[a] += r.T @ xc
                    hess[a] += d.T @ (xc[:, iu] * xc[:, ju])
        arrays = [pa.array(active.astype(np.int32)), pa.array(sw), pa.array(loss)]
        arrays += [pa.array(grad[:, j]) for j in range(p)]
        arrays += [pa.array(hess[:, j]) for j in range(len(iu))]
        yield pa.RecordBatch.from_arrays(arrays, schema=_arrow_schema(schema))

    return kernel


def _line_kernel(features, n_cs: int, active: np.ndarray, base: np.ndarray, direction: np.ndarray, ts, n_models, schema):
    """Data loss at ``base + t * direction`` for every step size ``t``."""
    pos = np.full(n_models, -1, dtype=np.int64)
    pos[active] = np.arange(len(active))
    n_act = len(active)
    tv = np.asarray(ts)

    def kernel(batches):
        import pyarrow as pa

        loss = np.zeros((n_act, len(tv)))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _design(batch, features)
            y = column(batch, "_y").astype(np.float64)
            w = column(batch, "_w").astype(np.float64)
            g = column(batch, "_g").astype(np.int64)
            s = 2.0 * y - 1.0
            shared = g < 0
            if shared.any():
                xs, ws, ss = x[shared], w[shared], s[shared]
                step = max(16, _CHUNK_CELLS // max(1, n_act * len(tv)))
                for lo in range(0, len(xs), step):
                    xc, wc, sc = xs[lo:lo + step], ws[lo:lo + step], ss[lo:lo + step]
                    z0 = xc @ base.T
                    dz = xc @ direction.T
                    for j, t in enumerate(tv):
                        loss[:, j] += wc @ np.logaddexp(0.0, -sc[:, None] * (z0 + t * dz))
            keyed = ~shared
            if keyed.any():
                xk, wk, sk, gk = x[keyed], w[keyed], s[keyed], g[keyed]
                order = np.argsort(gk, kind="stable")
                gs = gk[order]
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(gs)) + 1, [len(gs)]])
                for lo, hi in zip(cuts[:-1], cuts[1:]):
                    a = pos[gs[lo] * n_cs + np.arange(n_cs)]
                    a = a[a >= 0]
                    if len(a) == 0:
                        continue
                    idx = order[lo:hi]
                    xc, wc, sc = xk[idx], wk[idx], sk[idx]
                    z0 = xc @ base[a].T
                    dz = xc @ direction[a].T
                    for j, t in enumerate(tv):
                        loss[a, j] += wc @ np.logaddexp(0.0, -sc[:, None] * (z0 + t * dz))
        arrays = [pa.array(active.astype(np.int32))] + [pa.array(loss[:, j]) for j in range(len(tv))]
        yield pa.RecordBatch.from_arrays(arrays, schema=_arrow_schema(schema))

    return kernel


def _evaluate_points(rows: DataFrame, features, n_cs, active, points, n_models):
    p = points.shape[1]
    schema = _point_schema(p)
    parts = rows.mapInArrow(_point_kernel(features, n_cs, active, points, n_models, schema), schema)
    cols = [c for c in schema.fieldNames() if c != "m"]
    agg = parts.groupBy("m").agg(*[F.sum(c).alias(c) for c in cols]).collect()
    iu, ju = _tri(p)
    sw = np.zeros(len(active))
    loss = np.zeros(len(active))
    grad = np.zeros((len(active), p))
    hess = np.zeros((len(active), p, p))
    where = {int(m): i for i, m in enumerate(active)}
    for r in agg:
        i = where[r["m"]]
        sw[i], loss[i] = r["sw"], r["loss"]
        grad[i] = [r[f"g{j}"] for j in range(p)]
        h = np.array([r[f"h{j}"] for j in range(len(iu))])
        hess[i][iu, ju] = h
        hess[i][ju, iu] = h
    return sw, loss, grad, hess


def _evaluate_line(rows: DataFrame, features, n_cs, active, base, direction, n_models):
    schema = _line_schema(len(_LINE_STEPS))
    parts = rows.mapInArrow(_line_kernel(features, n_cs, active, base, direction, _LINE_STEPS, n_models, schema), schema)
    cols = [c for c in schema.fieldNames() if c != "m"]
    agg = parts.groupBy("m").agg(*[F.sum(c).alias(c) for c in cols]).collect()
    where = {int(m): i for i, m in enumerate(active)}
    out = np.zeros((len(active), len(_LINE_STEPS)))
    for r in agg:
        out[where[r["m"]]] = [r[c] for c in cols]
    return out


def _softplus(u):
    """log(1 + exp(u)) without overflow."""
    return F.greatest(u, F.lit(0.0)) + F.log1p(F.exp(-F.abs(u)))


def _model_columns(rows: DataFrame, n_cs: int, active: np.ndarray, named: dict[str, np.ndarray]) -> DataFrame:
    """Join each row with the current state of its group's active models. The
    state table has one row per model, so it is broadcast."""
    spark = rows.sparkSession
    names = list(named)
    schema = T.StructType(
        [T.StructField("_m", T.IntegerType()), T.StructField("_gm", T.IntegerType())]
        + [T.StructField(n, T.DoubleType()) for n in names]
    )
    data = [
        (int(m), int(m) // n_cs, *[float(named[n][i]) for n in names]) for i, m in enumerate(active)
    ]
    state = spark.createDataFrame(data, schema)
    return rows.join(F.broadcast(state), F.col("_g") == F.col("_gm"))


def _linear(features, prefix: str, p: int):
    total = F.col(f"{prefix}{p - 1}")
    for j, f in enumerate(features):
        total = total + F.col(f"{prefix}{j}") * F.col(f)
    return total


def _evaluate_points_sql(rows: DataFrame, features, n_cs, active, points):
    """As the Arrow pass, for rows that each belong to their own group only:
    a join with the broadcast model state and one grouped aggregate, all in
    generated JVM code."""
    n_act, p = points.shape
    named = {f"_b{j}": points[:, j] for j in range(p)}
    j = _model_columns(rows, n_cs, active, named)
    z = _linear(features, "_b", p)
    s = F.col("_y") * 2.0 - 1.0
    j = j.select("_m", "_w", "_y", *features, z.alias("_z"), s.alias("_s"))
    pr = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_z")))
    j = j.withColumn("_p", pr)
    xs = [F.col(f) for f in features] + [F.lit(1.0)]
    r = F.col("_w") * (F.col("_p") - F.col("_y"))
    d = F.col("_w") * F.col("_p") * (F.lit(1.0) - F.col("_p"))
    iu, ju = _tri(p)
    aggs = [F.sum("_w").alias("sw"), F.sum(F.col("_w") * _softplus(-F.col("_s") * F.col("_z"))).alias("loss")]
    aggs += [F.sum(r * xs[a]).alias(f"g{a}") for a in range(p)]
    aggs += [F.sum(d * xs[a] * xs[b]).alias(f"h{k}") for k, (a, b) in enumerate(zip(iu, ju))]
    out = j.groupBy("_m").agg(*aggs).collect()
    sw = np.zeros(n_act)
    loss = np.zeros(n_act)
    grad = np.zeros((n_act, p))
    hess = np.zeros((n_act, p, p))
    where = {int(m): i for i, m in enumerate(active)}
    for row in out:
        i = where[row["_m"]]
        sw[i], loss[i] = row["sw"], row["loss"]
        grad[i] = [row[f"g{a}"] for a in range(p)]
        h = np.array([row[f"h{k}"] for k in range(len(iu))])
        hess[i][iu, ju] = h
        hess[i][ju, iu] = h
    return sw, loss, grad, hess


def _evaluate_line_sql(rows: DataFrame, features, n_cs, active, base, direction):
    n_act, p = base.shape
    named = {**{f"_b{j}": base[:, j] for j in range(p)}, **{f"_d{j}": direction[:, j] for j in range(p)}}
    j = _model_columns(rows, n_cs, active, named)
    s = F.col("_y") * 2.0 - 1.0
    j = j.select("_m", "_w", (-s * _linear(features, "_b", p)).alias("_u0"), (-s * _linear(features, "_d", p)).alias("_du"))
    aggs = [
        F.sum(F.col("_w") * _softplus(F.col("_u0") + F.lit(t) * F.col("_du"))).alias(f"l{k}")
        for k, t in enumerate(_LINE_STEPS)
    ]
    out = j.groupBy("_m").agg(*aggs).collect()
    where = {int(m): i for i, m in enumerate(active)}
    res = np.zeros((n_act, len(_LINE_STEPS)))
    for row in out:
        res[where[row["_m"]]] = [row[f"l{k}"] for k in range(len(_LINE_STEPS))]
    return res


def _penalty_value(w: np.ndarray, lam: np.ndarray, penalty: str) -> np.ndarray:
    if penalty == "l2":
        return 0.5 * (w * w * lam).sum(axis=1)
    return (np.abs(w) * lam).sum(axis=1)


def _newton_l2(w, c, grad, hess, lam):
    p = w.shape[1]
    gt = lam * w + c[:, None] * grad
    ht = c[:, None, None] * hess + lam[None, :, None] * np.eye(p)[None]
    ht += 1e-12 * np.eye(p)[None]
    d = -np.linalg.solve(ht, gt[..., None])[..., 0]
    return d, (gt * d).sum(axis=1)


def _prox_newton_l1(w, c, grad, hess, lam, sweeps: int = 500, tol: float = 1e-14):
    """Minimize c (g.(u-w) + (u-w)'H(u-w)/2) + sum(lam |u|) over u by cyclic
    coordinate descent, for all models at once. Returns d = u - w and the
    predicted decrease used by the line search."""
    gq = c[:, None] * grad
    hq = c[:, None, None] * hess
    n, p = w.shape
    u = w.copy()
    diag = np.maximum(np.einsum("mjj->mj", hq), 1e-12)
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(p):
            r = gq[:, j] + np.einsum("mk,mk->m", hq[:, j, :], u - w)
            z = u[:, j] - r / diag[:, j]
            thr = lam[j] / diag[:, j]
            new = np.sign(z) * np.maximum(np.abs(z) - thr, 0.0)
            biggest = max(biggest, float(np.abs(new - u[:, j]).max()) if n else 0.0)
            u[:, j] = new
        if biggest <= tol:
            break
    d = u - w
    delta = (gq * d).sum(axis=1) + (np.abs(u) * lam).sum(axis=1) - (np.abs(w) * lam).sum(axis=1)
    return d, delta


class TooManyGroups(ValueError):
    """More model groups than one fit can keep on the driver."""


def fit_models(
    rows: DataFrame | None,
    features: Sequence[str],
    groups: list[tuple],
    cs: Sequence[float],
    penalty: str = "l2",
    penalize_intercept: bool = True,
    max_iter: int = 100,
    tol: float = 1e-9,
    shared_rows: bool = True,
    init: np.ndarray | None = None,
    passes: tuple[Callable, Callable] | None = None,
) -> FitResult:
    """Fit ``len(groups) * len(cs)`` models on prepared rows.

    ``rows`` must hold the features, ``_y`` (0/1), ``_w`` (weight) and ``_g``
    (group index into ``groups``, or -1 for rows shared by every group). With
    ``shared_rows=False`` (no row has group -1, one model per group) each
    round is a plain SQL aggregate; otherwise an Arrow-batched pass evaluates
    all of a row's models with dense matrix products. Rows of another form bring
    their own ``passes``: for given models the weight, loss, gradient and Hessian at
    their coefficients, and the losses along a direction.
    """
    if penalty not in ("l1", "l2"):
        raise ValueError("penalty must be 'l1' or 'l2'")
    n_cs = len(cs)
    n_models = len(groups) * n_cs
    p = len(features) + 1
    lam = np.ones(p)
    if not penalize_intercept:
        lam[-1] = 0.0
    c_of = np.tile(np.asarray(cs, dtype=np.float64), len(groups))
    w = np.zeros((n_models, p)) if init is None else np.array(init, dtype=np.float64)
    trial = w.copy()
    pending = np.ones(n_models, dtype=bool)
    pre_accepted = np.ones(n_models, dtype=bool)
    f_cur = np.full(n_models, np.inf)
    direction = np.zeros((n_models, p))
    delta = np.zeros(n_models)
    iters = np.zeros(n_models, dtype=np.int64)
    converged = np.zeros(n_models, dtype=bool)
    weight_sum = np.zeros(n_models)
    for _ in range(4 * max_iter):
        active = np.nonzero(pending)[0]
        if len(active) == 0:
            break
        if passes:
            sw, loss, grad, hess = passes[0](active, trial[active])
        elif shared_rows:
            sw, loss, grad, hess = _evaluate_points(rows, features, n_cs, active, trial[active], n_models)
        else:
            sw, loss, grad, hess = _evaluate_points_sql(rows, features, n_cs, active, trial[active])
        weight_sum[active] = sw
        f_trial = _penalty_value(trial[active], lam, penalty) + c_of[active] * loss
        ok = pre_accepted[active] | (
            f_trial <= f_cur[active] + _ARMIJO * delta[active] + 1e-12 * np.abs(f_cur[active])
        )
        acc = active[ok]
        w[acc] = trial[acc]
        f_cur[acc] = f_trial[ok]
        iters[acc] += 1
        # New directions for accepted models.
        if len(acc):
            ga, ha = grad[ok], hess[ok]
            if penalty == "l2":
                d, dl = _newton_l2(w[acc], c_of[acc], ga, ha, lam)
            else:
                d, dl = _prox_newton_l1(w[acc], c_of[acc], ga, ha, lam)
            small = np.abs(d).max(axis=1) <= tol * np.maximum(1.0, np.abs(w[acc]).max(axis=1))
            done = small | (iters[acc] >= max_iter)
            fin = acc[done]
            if penalty == "l1":
                w[fin] = w[fin] + d[done]
            converged[fin] = small[done]
            pending[fin] = False
            go = acc[~done]
            direction[go] = d[~done]
            delta[go] = dl[~done]
            trial[go] = w[go] + direction[go]
            pre_accepted[go] = False
        # Backtracking for rejected trials, all in one pass.
        rej = active[~ok]
        if len(rej):
            if passes:
                lt = passes[1](rej, w[rej], direction[rej], np.asarray(_LINE_STEPS))
            elif shared_rows:
                lt = _evaluate_line(rows, features, n_cs, rej, w[rej], direction[rej], n_models)
            else:
                lt = _evaluate_line_sql(rows, features, n_cs, rej, w[rej], direction[rej])
            ts = np.asarray(_LINE_STEPS)
            f_line = _penalty_value_path(w[rej], direction[rej], ts, lam, penalty) + c_of[rej, None] * lt
            target = f_cur[rej, None] + _ARMIJO * ts[None, :] * delta[rej, None]
            good = f_line <= target + 1e-12 * np.abs(f_cur[rej, None])
            first = np.where(good.any(axis=1), good.argmax(axis=1), -1)
            stuck = first < 0
            fin = rej[stuck]
            converged[fin] = np.abs(delta[fin]) <= 1e-9 * np.maximum(1.0, np.abs(f_cur[fin]))
            pending[fin] = False
            mv = rej[~stuck]
            trial[mv] = w[mv] + ts[first[~stuck], None] * direction[mv]
            pre_accepted[mv] = True
    if penalty == "l1":
        w[np.abs(w) < 1e-13] = 0.0
    return FitResult(groups, list(cs), w, weight_sum, iters, converged)


def _penalty_value_path(w, d, ts, lam, penalty):
    pts = w[:, None, :] + ts[None, :, None] * d[:, None, :]
    if penalty == "l2":
        return 0.5 * (pts * pts * lam).sum(axis=2)
    return (np.abs(pts) * lam).sum(axis=2)


def prepare_rows(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    shared: DataFrame | None = None,
    max_groups: int = BROADCAST_ROW_LIMIT,
) -> tuple[DataFrame, list[tuple]]:
    """Project rows for fitting and number the groups.

    Returns the persisted rows (features, ``_y``, ``_w``, ``_g``) and the list
    of group keys. Rows with a missing feature, label or weight are left out.
    ``shared`` rows (same columns, no group keys) join every group.
    """
    complete = F.lit(True)
    for f in [*features, label]:
        complete = complete & F.col(f).isNotNull()
    base = data.where(complete)
    spark = data.sparkSession
    if group_cols:
        keys = base.select(*group_cols).distinct().limit(max_groups + 1).collect()
        if len(keys) > max_groups:
            raise TooManyGroups(f"more than {max_groups} model groups")
        keys = sorted((tuple(r) for r in keys), key=lambda t: tuple((v is None, v) for v in t))
        gschema = T.StructType(
            [data.schema[c] for c in group_cols] + [T.StructField("_g", T.IntegerType())]
        )
        gtab = spark.createDataFrame([(*k, i) for i, k in enumerate(keys)], gschema)
        base = base.join(F.broadcast(gtab), list(group_cols))
    else:
        keys = [()]
        base = base.withColumn("_g", F.lit(0))
    wcol = F.col(weight).cast("double") if weight else F.lit(1.0)
    cols = [*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_y"), wcol.alias("_w"), F.col("_g").cast("int")]
    rows = spread(base.select(*cols))
    if shared is not None:
        sw = F.col(weight).cast("double") if weight and weight in shared.columns else F.lit(1.0)
        # Shared rows meet every model, so they are the heavy part of a pass:
        # they get their own even spread over the cores.
        rows = rows.unionByName(
            spread(shared.where(complete).select(
                *[F.col(f).cast("double").alias(f) for f in features],
                F.col(label).cast("double").alias("_y"),
                sw.alias("_w"),
                F.lit(-1).cast("int").alias("_g"),
            ))
        )
    return rows.persist(StorageLevel.MEMORY_AND_DISK), keys


def fit_logistic(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str] = (),
    c: float | Sequence[float] = 1.0,
    weight: str | None = None,
    penalty: str = "l2",
    penalize_intercept: bool = True,
    shared: DataFrame | None = None,
    max_iter: int = 100,
    init: DataFrame | None = None,
    init_by: Sequence[str] = (),
    max_groups: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """One binary logistic model per group (and per value of ``c``).

    ``init`` optionally gives starting coefficients per ``step`` (a model
    table, e.g. the fit on all rows): fits on overlapping samples then start
    next to their optimum and need fewer passes. Its rows are matched to the
    groups on ``init_by``, a subset of ``by`` (none: one start for every
    group). Groups without a match start at zero.

    Returns the model table: group keys, ``step`` (index into ``c``), ``c``,
    ``coef`` (array in feature order), ``intercept``, ``n`` (weight total),
    ``iterations`` and ``converged``. More than ``max_groups`` groups are fitted
    in slices, each written before the next begins.
    """
    cs = [float(c)] if isinstance(c, (int, float)) else [float(v) for v in c]
    try:
        rows, keys = prepare_rows(data, features, label, by, weight, shared, max_groups)
    except TooManyGroups:
        slices = 2 * -(-data.select(*by).distinct().count() // max_groups)
        of = F.pmod(F.xxhash64(*by), F.lit(slices))
        rest = (c, weight, penalty, penalize_intercept, shared, max_iter, init, init_by, max_groups)
        return union_samples(*(reliable_checkpoint(fit_logistic(data.where(of == i), features, label, by, *rest)) for i in range(slices)))
    try:
        start = None
        if init is not None:
            init_by = list(init_by)
            pos = [list(by).index(b) for b in init_by]
            # One row per start model: bounded by the number of models.
            table = {
                (tuple(r[b] for b in init_by), r["step"]): [*r["coef"], r["intercept"]]
                for r in init.select(*init_by, "step", "coef", "intercept").collect()
            }
            zero = [0.0] * (len(features) + 1)
            start = np.array(
                [table.get((tuple(key[i] for i in pos), k), zero) for key in keys for k in range(len(cs))], dtype=np.float64
            )
        res = fit_models(
            rows, features, keys, cs, penalty, penalize_intercept, max_iter,
            shared_rows=shared is not None or len(cs) > 1, init=start,
        )
    finally:
        rows.unpersist()
    return model_table(data.sparkSession, res, [data.schema[b] for b in by])


def model_table(spark, res: FitResult, key_fields: Sequence[T.StructField]) -> DataFrame:
    schema = T.StructType(
        list(key_fields)
        + [
            T.StructField("step", T.IntegerType()),
            T.StructField("c", T.DoubleType()),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("n", T.DoubleType()),
            T.StructField("iterations", T.IntegerType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )
    rows = []
    for g, key in enumerate(res.groups):
        for k, cval in enumerate(res.cs):
            m = res.model_index(g, k)
            wv = res.coef[m]
            rows.append(
                (
                    *key,
                    k,
                    cval,
                    [float(v) + 0.0 for v in wv[:-1]],
                    float(wv[-1]) + 0.0,
                    float(res.weight_sum[m]),
                    int(res.iterations[m]),
                    bool(res.converged[m]),
                )
            )
    return spark.createDataFrame(rows, schema)


def margin_expr(features: Sequence[str], coef_col: str = "coef", intercept_col: str = "intercept"):
    """w.x + b as a SQL expression over a row joined with its model."""
    total = F.col(intercept_col)
    for i, f in enumerate(features):
        total = total + F.col(coef_col)[i] * F.col(f)
    return total


def predict(data: DataFrame, models: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Margin and prediction (1 when the margin is strictly above 0, so an
    all-zero model predicts 0) for every row, from its group's model.

    Without keys the single model enters the plan as constants. With keys the
    model table (one row per model, a number fixed by the grid, not by the data)
    is joined on them, broadcast when its size allows.
    """
    if not by:
        (row,) = models.select("coef", "intercept").collect()
        margin = F.lit(float(row["intercept"]))
        for i, f in enumerate(features):
            margin = margin + F.lit(float(row["coef"][i])) * F.col(f)
        out = data.withColumn("margin", margin)
    else:
        keep = [*by] + (["step", "c"] if "step" in models.columns and "step" not in data.columns else [])
        out = join_small(data, models.select(*keep, "coef", "intercept"), list(by))
        out = out.withColumn("margin", margin_expr(features)).drop("coef", "intercept")
    return out.withColumn("prediction", (F.col("margin") > 0).cast("int"))
