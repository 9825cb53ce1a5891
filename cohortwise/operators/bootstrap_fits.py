"""Logistic models on bootstrap replicates, without a row for each replicate.

A replicate changes only how often a row counts. So each row of the sample carries an
array with its weight in every replicate, and one pass over the rows serves all
replicates: margins, gradients and Hessians are products of the batch's features with
its matrix of weights.

Features are z-scored inside each replicate. Instead of scaling the rows anew, the
passes work on raw features, and each model's coefficients, gradient and Hessian are
carried over by its replicate's means and deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.operators.batch_math import batch_matrix, column
from cohortwise.operators.logistic import fit_models, model_table
from cohortwise.operators.resample import multinomial_draws
from cohortwise.operators.util import join_small, spread
from cohortwise.session import reliable_checkpoint

#: Rows times replicates that a task computes with at once.
CELLS = 1 << 20


@dataclass
class Replicates:
    """Rows with their weights in all replicates of their stratum. A replicate drawn
    more than once has rows of each attempt, of which ``valid`` (attempt, stratum,
    replicate) names the one that counts."""

    rows: DataFrame
    features: list[str]
    by: list[str]
    strata: list[tuple]
    keys: list[T.StructField]
    valid: np.ndarray
    moments: np.ndarray  # by stratum and replicate: weight, weight of label 1, sums and sums of squares

    @property
    def size(self) -> int:
        return self.valid.shape[2]

    def scaling(self) -> np.ndarray:
        """Per model the matrix that takes raw features and a 1 to z-scores and a 1.
        A feature that doesn't vary in a replicate is 0 there."""
        p = len(self.features)
        n = np.maximum(self.moments[:, 0], 1)[:, None]
        mean, square = self.moments[:, 2 : p + 2], self.moments[:, p + 2 :]
        var = np.maximum(n * square - mean * mean, 0) / n**2
        inverse = np.where(var > 0, 1 / np.sqrt(np.where(var > 0, var, 1)), 0)
        out = np.zeros((len(n), p + 1, p + 1))
        out[:, range(p), range(p)] = inverse
        out[:, :p, p] = -inverse * mean / n
        out[:, p, p] = 1
        return out


def _sums(reps: Replicates, active: np.ndarray, width: int, add: Callable) -> np.ndarray:
    """One pass: for each active model the sums that ``add`` makes of features (with a
    1), labels and weights of a stretch of rows and some of their stratum's models."""
    place = np.full(len(reps.strata) * reps.size, -1)
    place[active] = np.arange(len(active))
    place = place.reshape(-1, reps.size)
    features, valid, names = reps.features, reps.valid, [f"v{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(active), width))
        for batch in batches:
            x = np.column_stack([batch_matrix(batch, features), np.ones(batch.num_rows)])
            y, group = column(batch, "_y").astype(np.float64), column(batch, "_g")
            w = batch_matrix(batch, "weights") * valid[column(batch, "_a"), group] if batch.num_rows else None
            for g in np.unique(group):
                model = place[g]
                chosen, rows = np.flatnonzero(model >= 0), np.flatnonzero(group == g)
                step = max(1, CELLS // max(1, len(chosen)))
                for lo in range(0, len(rows) if len(chosen) else 0, step):
                    at = rows[lo : lo + step]
                    total[model[chosen]] += add(x[at], y[at], w[np.ix_(at, chosen)], model[chosen])
        yield pa.RecordBatch.from_arrays([pa.array(active.astype(np.int32)), *map(pa.array, total.T)], ["m", *names])

    parts = reps.rows.mapInArrow(run, "m int, " + ", ".join(f"{n} double" for n in names))
    out = np.zeros((place.size, width))
    for row in parts.groupBy("m").agg(*map(F.sum, names)).collect():
        out[row[0]] = row[1:]
    return out[active]


def _moments(reps: Replicates) -> np.ndarray:
    p = len(reps.features)

    def add(x: np.ndarray, y: np.ndarray, w: np.ndarray, _: np.ndarray) -> np.ndarray:
        return w.T @ np.column_stack([np.ones(len(x)), y, x[:, :p], x[:, :p] ** 2])

    return _sums(reps, np.arange(len(reps.strata) * reps.size), 2 * p + 2, add)


def _numbered(sample: DataFrame, by: list[str], groups: DataFrame) -> tuple[list[tuple], DataFrame]:
    """The strata in order, and a table of their numbers ``_g``."""
    strata = sorted((tuple(r) for r in groups.select(*by).distinct().collect()), key=str)
    number = T.StructType([sample.schema[b] for b in by] + [T.StructField("_g", T.IntegerType())])
    return strata, sample.sparkSession.createDataFrame([(*s, g) for g, s in enumerate(strata)], number)


def _weighted(rows: DataFrame, numbers: DataFrame, features: list[str], label: str, by: list[str], attempt: int) -> DataFrame:
    return join_small(rows, numbers, on=by).select(
        *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_y"),
        "_g", F.lit(attempt).alias("_a"), "weights",
    )


def weighted_replicates(rows: DataFrame, features: Sequence[str], label: str, by: Sequence[str], size: int) -> Replicates:
    """Rows that already carry their ``weights`` in ``size`` samples of their stratum."""
    by, features = list(by), list(features)
    rows = reliable_checkpoint(rows)
    strata, numbers = _numbered(rows, by, rows)
    ready = spread(_weighted(rows, numbers, features, label, by, 0)).persist(StorageLevel.MEMORY_AND_DISK)
    out = Replicates(ready, features, by, strata, numbers.schema.fields[:-1], np.ones((1, len(strata), size), bool), np.zeros(0))
    out.moments = _moments(out)
    return out


def draw_replicates(
    sample: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: str,
    by: Sequence[str],
    replicates: int = 100,
    seed: int = 0,
    purpose: str = "boot",
    weight: str = "weight",
    two_classes: bool = False,
    max_attempts: int = 20,
) -> Replicates:
    """The draws of ``resample.bootstrap`` (with ``two_classes``, of
    ``bootstrap_two_class``) as arrays of weights. Rows lacking a feature or the
    label are left out."""
    by, features = list(by), list(features)
    sample = sample.dropna(subset=[*features, label])
    classes = sample.groupBy(*by).agg(F.count_distinct(label).alias("_k"), F.sum(weight).alias("_draws"))
    if two_classes:
        classes = classes.where("_k >= 2")
        sample = join_small(sample, classes.select(*by), on=by)
    strata, numbers = _numbered(sample, by, classes)
    attempts, todo, out = [], None, None
    for attempt in range(max_attempts if two_classes else 1):
        drawn = multinomial_draws(
            sample, id_col, by, classes.select(*by, "_draws"), seed, purpose, replicates=replicates,
            carry=[label, *features], weight=weight, attempts=todo, arrays=True,
        )
        attempts.append(reliable_checkpoint(_weighted(drawn, numbers, features, label, by, attempt)))
        every = np.ones((attempt + 1, len(strata), replicates), bool)
        one = Replicates(attempts[-1], features, by, strata, numbers.schema.fields[:-1], every, np.zeros(0))
        moments = _moments(one)
        drawn_right = (moments[:, 0] > 0) & ((moments[:, 1] > 0) & (moments[:, 1] < moments[:, 0]) | (not two_classes))
        valid = drawn_right.reshape(1, len(strata), replicates)
        if out is None:
            out = Replicates(attempts[0], features, by, strata, one.keys, valid, moments * drawn_right[:, None])
        else:
            out.valid = np.concatenate([out.valid, valid])
            out.moments += moments * drawn_right[:, None]
        failed = np.argwhere(~out.valid.any(axis=0))
        if not len(failed):
            break
        fields = numbers.schema.fields[:-1] + [T.StructField("replicate", T.IntegerType()), T.StructField("attempt", T.IntegerType())]
        todo = sample.sparkSession.createDataFrame([(*strata[g], int(r), attempt + 1) for g, r in failed], T.StructType(fields))
    out.rows = spread(reduce(DataFrame.unionByName, attempts)).persist(StorageLevel.MEMORY_AND_DISK)
    return out


def fit_replicates(reps: Replicates, starts: DataFrame | None = None, c: float = 1.0, raw_features: bool = False) -> DataFrame:
    """One L2 model per stratum and replicate on z-scored features, in the form of
    ``fit_logistic``. ``starts`` may hold a model for each stratum to begin with. With
    ``raw_features`` the same models are given as coefficients of unscaled features."""
    p = len(reps.features) + 1
    scale = reps.scaling()
    i, j = np.triu_indices(p)

    def points(active: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, ...]:
        raw = np.einsum("mji,mj->mi", scale[active], w)

        def add(x: np.ndarray, y: np.ndarray, weights: np.ndarray, model: np.ndarray) -> np.ndarray:
            z = x @ raw[model].T
            chance = 0.5 + 0.5 * np.tanh(0.5 * z)
            loss = (weights * np.logaddexp(0, (1 - 2 * y[:, None]) * z)).sum(axis=0)
            gradient = (weights * (chance - y[:, None])).T @ x
            hessian = (weights * chance * (1 - chance)).T @ (x[:, i] * x[:, j])
            return np.column_stack([weights.sum(axis=0), loss, gradient, hessian])

        sums = _sums(reps, active, 2 + p + len(i), add)
        hessian = np.zeros((len(active), p, p))
        hessian[:, i, j] = hessian[:, j, i] = sums[:, p + 2 :]
        gradient = np.einsum("mij,mj->mi", scale[active], sums[:, 2 : p + 2])
        return sums[:, 0], sums[:, 1], gradient, scale[active] @ hessian @ scale[active].transpose(0, 2, 1)

    def line(active: np.ndarray, base: np.ndarray, direction: np.ndarray, steps: np.ndarray) -> np.ndarray:
        start, along = (np.einsum("mji,mj->mi", scale[active], w) for w in (base, direction))

        def add(x: np.ndarray, y: np.ndarray, weights: np.ndarray, model: np.ndarray) -> np.ndarray:
            sign = 1 - 2 * y[:, None]
            z, change = sign * (x @ start[model].T), sign * (x @ along[model].T)
            return np.column_stack([(weights * np.logaddexp(0, z + t * change)).sum(axis=0) for t in steps])

        return _sums(reps, active, len(steps), add)

    first = starts.select(*reps.by, "coef", "intercept").collect() if starts is not None else []
    known = {tuple(r[b] for b in reps.by): [*r["coef"], r["intercept"]] for r in first}
    init = np.repeat([known.get(s, [0.0] * p) for s in reps.strata], reps.size, axis=0).reshape(-1, p)
    groups = [(*s, r) for s in reps.strata for r in range(reps.size)]
    found = fit_models(None, reps.features, groups, [c], init=init, passes=(points, line))
    if raw_features:
        found.coef = np.einsum("mji,mj->mi", scale, found.coef)
    return model_table(reps.rows.sparkSession, found, [*reps.keys, T.StructField("replicate", T.IntegerType())]).where("n > 0")


def replicate_accuracy(reps: Replicates, models: DataFrame) -> DataFrame:
    """Share of each replicate's weight that its own model predicts right."""
    scale, w = reps.scaling(), np.zeros((len(reps.strata) * reps.size, len(reps.features) + 1))
    place = {s: g for g, s in enumerate(reps.strata)}
    rows = models.select(*reps.by, "replicate", "coef", "intercept").collect()
    active = np.array([place[tuple(r[b] for b in reps.by)] * reps.size + r["replicate"] for r in rows], np.int64)
    for m, r in zip(active, rows):
        w[m] = [*r["coef"], r["intercept"]]
    raw = np.einsum("mji,mj->mi", scale[active], w[active])

    def add(x: np.ndarray, y: np.ndarray, weights: np.ndarray, model: np.ndarray) -> np.ndarray:
        return np.column_stack([weights.sum(axis=0), (weights * ((x @ raw[model].T > 0) == y[:, None])).sum(axis=0)])

    sums = _sums(reps, active, 2, add)
    fields = [*models.select(*reps.by, "replicate").schema, T.StructField("accuracy", T.DoubleType())]
    table = [(*(r[b] for b in reps.by), r["replicate"], float(right / n)) for r, (n, right) in zip(rows, sums)]
    return models.sparkSession.createDataFrame(table, T.StructType(fields))
