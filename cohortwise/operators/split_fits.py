"""Sparse logistic models on many training sets that each leave out a few rows.

Every row carries in how many of its members each split holds it out, so one pass over
the rows serves all splits and penalties. Models of one penalty lie close together.
Rows that all of them predict with certainty add nothing to any sum and are passed over;
with weak penalties these are most rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.operators.batch_math import batch_matrix, column
from cohortwise.operators.logistic import fit_models, model_table

#: From this margin on the loss of a right prediction, exp(-margin), is lost in rounding.
CERTAIN = 45.0
#: Rows that a task computes with at once.
STRETCH = 2048


def _sums(rows: DataFrame, features: Sequence[str], label: str, size: int, width: int, add: Callable) -> np.ndarray:
    """One pass: ``add(total, x, y, n, held)`` adds a stretch of rows to the task's
    ``(size, width)`` sums; ``x`` has a 1 behind the features."""
    names = [f"v{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width))
        for whole in batches:
            for at in range(0, whole.num_rows, STRETCH):
                batch = whole.slice(at, STRETCH)
                x = np.column_stack([batch_matrix(batch, features), np.ones(batch.num_rows)])
                add(total, x, column(batch, label).astype(np.float64), column(batch, "n").astype(np.float64), batch_matrix(batch, "held"))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), *map(pa.array, total.T)], ["m", *names])

    parts = rows.mapInArrow(run, "m int, " + ", ".join(f"{n} double" for n in names))
    out = np.zeros((size, width))
    found = parts.groupBy("m").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    out[found["m"].to_numpy()] = np.column_stack([found[n].to_numpy() for n in names])
    return out


def _logistic(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 and the loss at margins ``z``."""
    small = np.exp(-np.abs(z))
    chance = np.where(z >= 0, 1.0, small) / (1.0 + small)
    return chance, np.log1p(small) + np.maximum((1 - 2 * y) * z, 0.0)


def _passes(rows: DataFrame, features: Sequence[str], label: str, steps: int) -> tuple[Callable, Callable]:
    """Passes for ``fit_models``; model ``split * steps + step`` has that split's rows."""
    p = len(features) + 1
    i, j = np.triu_indices(p)

    def uncertain(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
        middle = w.mean(axis=0)
        reach = np.sqrt(((w - middle) ** 2).sum(axis=1).max())
        return np.flatnonzero((2 * y - 1) * (x @ middle) - reach * np.sqrt((x * x).sum(axis=1)) < CERTAIN)

    def by_step(active: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        alike = [np.flatnonzero(active % steps == k) for k in np.unique(active % steps)]
        return [(mine, active[mine] // steps) for mine in alike]

    def points(active: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, ...]:
        models = by_step(active)

        def add(total: np.ndarray, x: np.ndarray, y: np.ndarray, n: np.ndarray, held: np.ndarray) -> None:
            weights, pairs = n[:, None] - held, x[:, i] * x[:, j]
            total[:, 0] += weights.sum(axis=0)[active // steps]
            for mine, splits in models:
                at = uncertain(x, y, w[mine])
                chance, loss = _logistic(x[at] @ w[mine].T, y[at, None])
                own = weights[np.ix_(at, splits)]
                slope, bend = own * (chance - y[at, None]), own * chance * (1 - chance)
                total[mine, 1:] += np.column_stack([(own * loss).sum(axis=0), slope.T @ x[at], bend.T @ pairs[at]])

        sums = _sums(rows, features, label, len(active), 2 + p + len(i), add)
        bend = np.zeros((len(active), p, p))
        bend[:, i, j] = bend[:, j, i] = sums[:, p + 2 :]
        return sums[:, 0], sums[:, 1], sums[:, 2 : p + 2], bend

    def line(active: np.ndarray, base: np.ndarray, direction: np.ndarray, ts: np.ndarray) -> np.ndarray:
        models = by_step(active)

        def add(total: np.ndarray, x: np.ndarray, y: np.ndarray, n: np.ndarray, held: np.ndarray) -> None:
            for mine, splits in models:
                at = uncertain(x, y, np.concatenate([base[mine], base[mine] + direction[mine]]))
                own, z, along = n[at, None] - held[np.ix_(at, splits)], x[at] @ base[mine].T, x[at] @ direction[mine].T
                total[mine] += np.column_stack([(own * _logistic(z + t * along, y[at, None])[1]).sum(axis=0) for t in ts])

        return _sums(rows, features, label, len(active), len(ts), add)

    return points, line


def fit_splits(rows: DataFrame, features: Sequence[str], label: str, splits: int, whole: DataFrame) -> tuple[DataFrame, DataFrame]:
    """L1 models of all training sets for each penalty of ``whole``, the models of the
    whole cohort, which they start from; and their accuracy on what their split holds
    out (``split``, ``step``, ``accuracy``). ``rows`` are those of
    ``resample.held_out_counts``."""
    first = whole.select("step", "c", "coef", "intercept").orderBy("step").collect()
    cs, steps = [r.c for r in first], len(first)
    start = np.tile([[*r.coef, r.intercept] for r in first], (splits, 1))
    fit = fit_models(None, features, [(s,) for s in range(splits)], cs, "l1", init=start, passes=_passes(rows, features, label, steps))

    def add(total: np.ndarray, x: np.ndarray, y: np.ndarray, _: np.ndarray, held: np.ndarray) -> None:
        for s in range(splits):
            mine = slice(s * steps, (s + 1) * steps)
            total[mine, 0] += held[:, s].sum()
            total[mine, 1] += held[:, s] @ ((x @ fit.coef[mine].T > 0) == y[:, None])

    right = _sums(rows, features, label, splits * steps, 2, add)
    table = [(m // steps, m % steps, float(ok / n)) for m, (n, ok) in enumerate(right) if n]
    models = model_table(rows.sparkSession, fit, [T.StructField("split", T.IntegerType())])
    return models, rows.sparkSession.createDataFrame(table, "split int, step int, accuracy double")
