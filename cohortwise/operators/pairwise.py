"""Validity indices on the distances between all pairs of points.

Points are first reduced to distinct vectors with counts, and those to *cells*: small
boxes holding vectors of one cluster at every k. Cells are then compared with cells, so
the work on pairs depends on their number and not on that of the points. For two
vectors at ``D + e``, where ``D`` leads from one cell's mean to the other's and ``e`` is
what both vectors are off their means, the distance lies between two bounds:

- at most ``t / 2 + |D + e|^2 / (2 t)`` for any ``t``; the root mean square is the best;
- at least ``|D|``, plus the part of ``e`` along ``D``, plus the square of the part
  across it over ``2 q``, where ``q`` is the largest distance there can be; and at
  least ``|D + e|^2 / q``, which is better for cells close together.

Both are quadratic in ``e``. So the bounds of all distances from a point to a cluster
add up to one quadratic form for each cell, which is evaluated at each of its vectors.
Sums of these bounds enclose every index. A cell of one vector leaves nothing open, so
as long as there are no more than ``MOST_CELLS`` distinct vectors, all values are exact.
Beyond that the cells get finer until the silhouette is known to ``TOLERANCE``.

The smallest distance between clusters and the largest within one are exact at any
size: the boxes around cells leave few places where they can be, and only the
vectors there are compared.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.batch_math import batch_matrix, column, squared_distances
from cohortwise.operators.util import spread
from cohortwise.session import reliable_checkpoint

#: Cells at first. A task holds some 700 bytes for each.
MOST_CELLS = 16_000
#: How far a mean silhouette may be from its exact value.
TOLERANCE = 0.01
#: Cells that a task compares with others at once, and classes of distances counted.
BLOCK = 128
BINS = 4096


@dataclass
class Cells:
    """Summaries of all cells, ordered by ``label``, which has one column for each k.
    ``low`` and ``high`` are the corners of the box around a cell's vectors. ``terms``
    are those of the mean; another cell's terms times ``along`` are the variance along
    the line between both means, times its squared length."""

    key: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    var: np.ndarray
    radius: np.ndarray
    low: np.ndarray
    high: np.ndarray
    terms: np.ndarray
    along: np.ndarray
    label: np.ndarray

    def take(self, at: slice | np.ndarray) -> Cells:
        return Cells(*(getattr(self, f.name)[at] for f in fields(self)))


def _terms(x: np.ndarray) -> np.ndarray:
    """1, the coordinates and their products: what a quadratic form weighs."""
    i, j = np.triu_indices(x.shape[1])
    return np.concatenate([np.ones((len(x), 1)), x, x[:, i] * x[:, j]], axis=1)


def _along(products: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """``Cells.along`` for covariances given as the upper triangle."""
    p = mean.shape[1]
    i, j = np.triu_indices(p)
    square = np.zeros((len(mean), p, p))
    square[:, i, j] = square[:, j, i] = products
    slope = (square @ mean[:, :, None])[:, :, 0]
    return np.concatenate([(slope * mean).sum(axis=1, keepdims=True), -2 * slope, products * np.where(i == j, 1.0, 2.0)], axis=1)


def _between(own: Cells, cells: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """For cells (rows) and others (columns): distance of their means, root mean square
    and largest possible distance of their vectors; and what these are at least, so
    that they can be divisors."""
    square = squared_distances(own.mean, cells.mean)
    d = np.sqrt(square)
    least = 1e-9 * float(d.max(initial=0.0)) + 1e-30
    square += own.var[:, None] + cells.var
    root = np.sqrt(square, out=square)
    most = own.radius[:, None] + cells.radius
    most += d
    return *(np.maximum(x, least, out=x) for x in (d, root, most)), least


def mean_distances(own: Cells, cells: Cells) -> tuple[np.ndarray, np.ndarray]:
    """Bounds (low, high) of the mean distance between the vectors of two cells."""
    d, root, most, _ = _between(own, cells)
    var = own.var[:, None] + cells.var
    along = np.clip((own.terms @ cells.along.T + own.along @ cells.terms.T) / d**2, 0.0, var)
    return np.minimum(np.maximum(d + (var - along) / (2 * most), root**2 / most), root), root


def _cell_columns(features: Sequence[str], least: Sequence[float], width: float) -> list:
    return [F.floor((F.col(f) - F.lit(lo)) / width) if width else F.col(f) for f, lo in zip(features, least)]


def make_cells(vectors: DataFrame, features: Sequence[str], labels: Sequence[str], most: int) -> tuple[DataFrame, Cells]:
    """``vectors`` dealt by their cell, and at most about ``most`` cells."""
    ends = vectors.agg(*[f(c) for c in features for f in (F.min, F.max)], F.count(F.lit(1))).first()
    least, reach = ends[:-1:2], max((b - a for a, b in zip(ends[:-1:2], ends[1:-1:2])), default=0.0)
    width = 0.0
    if ends[-1] > most:
        # Small steps, so that the cells are about as many as may be.
        widths = [reach / 2 ** (step / 16) for step in range(112)]
        fits = lambda w: vectors.select(F.xxhash64(*_cell_columns(features, least, w), *labels)).distinct().count() <= most
        width = widths[max(0, bisect_left(widths, True, lo=1, key=lambda w: not fits(w)) - 1)]
    vectors = vectors.withColumn("cell", F.xxhash64(*_cell_columns(features, least, width), *labels))
    p = len(features)
    i, j = np.triu_indices(p)
    w = F.col("n")
    rows = vectors.groupBy("cell", *labels).agg(
        F.sum(w), *[F.sum(w * F.col(f)) for f in features], *[f(c) for f in (F.min, F.max) for c in features],
        *[F.sum(w * (F.col(features[a]) - least[a]) * (F.col(features[b]) - least[b])) for a, b in zip(i, j)],
    ).orderBy(*labels, "cell").toPandas()
    k = 1 + len(labels)
    values = rows.iloc[:, k:].to_numpy(np.float64)
    n, mean = values[:, 0], values[:, 1 : p + 1] / values[:, :1]
    low, high = values[:, p + 1 : 2 * p + 1], values[:, 2 * p + 1 : 3 * p + 1]
    away = mean - np.array(least)
    products = values[:, 3 * p + 1 :] / values[:, :1] - away[:, i] * away[:, j]
    one = (low == high).all(axis=1)
    products[one] = 0.0
    mean = np.where(low == high, low, mean)
    radius = np.sqrt((np.maximum(high - mean, mean - low) ** 2).sum(axis=1))
    label = rows.iloc[:, 1:k].to_numpy(np.int64) - 1
    var = np.maximum(products[:, i == j].sum(axis=1), 0.0)
    dealt = vectors.repartition(4 * vectors.sparkSession.sparkContext.defaultParallelism, "cell").sortWithinPartitions("cell")
    return dealt, Cells(rows["cell"].to_numpy(), n, mean, var, radius, low, high, _terms(mean), _along(products, mean), label)


def same_labels(cells: Cells) -> list[Cells]:
    starts = np.flatnonzero(np.r_[True, (cells.label[1:] != cells.label[:-1]).any(axis=1)])
    return [cells.take(slice(lo, hi)) for lo, hi in zip(starts, [*starts[1:], len(cells.n)])]


def distance_forms(own: Cells, groups: Sequence[Cells], ks: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the sum of distances from a vector in each of ``own`` to
    the points of each cluster, for all ``ks`` in turn, as quadratic forms of the
    vector's place off its cell's mean. Each group holds cells with the same labels."""
    m, p = own.mean, own.mean.shape[1]
    i, j = np.triu_indices(p)
    sizes = 1, 1 + p, 1, 1 + p, 1, own.terms.shape[1]
    sums = [np.zeros((len(groups), len(m), size)) for size in sizes]
    for g, group in enumerate(groups):
        weights = group.terms * group.n[:, None]
        for lo in range(0, len(group.n), 4 * BLOCK):
            cells = group.take(slice(lo, lo + 4 * BLOCK))
            d, root, most, least = _between(own, cells)
            close = np.nonzero((d * (most - d) < (own.var[:, None] + cells.var) / 2) | (d <= least))
            # What the lower bound weighs: 1, the part along the line, the square, the square of that part.
            slope, square = 1 / d, 0.5 / most
            bent = square * slope * slope
            constant = d + cells.var * square - (own.terms @ cells.along.T) * bent
            constant[close] = (root[close] ** 2 - own.var[close[0]]) / most[close]
            slope[close], square[close], bent[close] = 2 / most[close], 1 / most[close], 0.0
            for values, size, total in zip((root, 1 / root, constant, slope, square, bent), sizes, sums):
                total[g] += values @ weights[lo : lo + 4 * BLOCK, :size]
    member = np.concatenate([np.arange(k)[:, None] == [group.label[0, c] for group in groups] for c, k in enumerate(ks)]).astype(float)
    roots, over, constants, slopes, squares, bents = (np.tensordot(member, total, 1).transpose(1, 0, 2) for total in sums)
    m = m[:, None]
    high = np.concatenate([roots - own.var[:, None, None] * over[:, :, :1] / 2, m * over[:, :, :1] - over[:, :, 1:], over[:, :, :1] / 2 * (i == j)], axis=2)
    s1 = bents[:, :, 1 : p + 1]
    bend = m[:, :, i] * m[:, :, j] * bents[:, :, :1] - m[:, :, i] * s1[:, :, j] - m[:, :, j] * s1[:, :, i] + bents[:, :, p + 1 :]
    low = np.concatenate([constants, m * slopes[:, :, :1] - slopes[:, :, 1:], squares * (i == j) - bend * np.where(i == j, 1.0, 2.0)], axis=2)
    return low, high


def _silhouette(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (b - a) / np.maximum(np.maximum(a, b), 1e-300)


def _add_up(parts: DataFrame, size: int) -> np.ndarray:
    out = np.zeros(size)
    for slot, value in parts.groupBy("slot").agg(F.sum("value")).collect():
        out[slot] = value
    return out


def _slots(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"slot": pa.array(np.arange(values.size), pa.int32()), "value": values.ravel()})


def distance_sums(vectors: DataFrame, features: Sequence[str], ks: Sequence[int], cells: Cells) -> np.ndarray:
    """Bounds (low, high) of the sum over points of the silhouette and of the
    distances to their cluster's points, for each k, and last to all points."""
    sizes = [np.bincount(cells.label[:, c], cells.n, k) for c, k in enumerate(ks)]
    starts = np.cumsum([0, *ks])
    by_key, groups = np.argsort(cells.key), same_labels(cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2 * len(ks) + 1))
        for batch in batches:
            every, weights = batch_matrix(batch, features), column(batch, "n").astype(np.float64)
            found, first = np.unique(by_key[np.searchsorted(cells.key, column(batch, "cell"), sorter=by_key)], return_inverse=True)
            order = np.argsort(first, kind="stable")
            for lo in range(0, len(found), BLOCK):
                own = cells.take(found[lo : lo + BLOCK])
                forms = distance_forms(own, groups, ks)
                mine = order[slice(*np.searchsorted(first[order], [lo, lo + BLOCK]))]
                for at in np.array_split(mine, -(-len(mine) // 2000)):
                    cell, w = first[at] - lo, weights[at]
                    off = _terms(every[at] - own.mean[cell])[:, :, None]
                    sums = np.maximum([(form[cell] @ off)[:, :, 0] for form in forms], 0.0)
                    rows = np.arange(len(at))
                    for c in range(len(ks)):
                        part, label = sums[:, :, starts[c] : starts[c + 1]], own.label[cell, c]
                        within = part[:, rows, label]
                        total[:, 2 * c + 1] += within @ w
                        a = within / np.maximum(sizes[c][label] - 1, 1)
                        other = part / np.maximum(sizes[c], 1e-300)
                        other[:, :, sizes[c] == 0] = np.inf
                        other[:, rows, label] = np.inf
                        b = other.min(axis=2)
                        alone = sizes[c][label] < 2
                        for side in (0, 1):
                            total[side, 2 * c] += np.where(alone, 0.0, _silhouette(a[1 - side], b[side])) @ w
                    total[:, -1] += sums[:, :, : starts[1]].sum(axis=2) @ w
        yield _slots(total)

    return _add_up(vectors.mapInArrow(run, "slot int, value double"), 4 * len(ks) + 2).reshape(2, -1)


def _blocks(cells: Cells, spark) -> DataFrame:
    """Where each block of cells starts. A block is compared with itself and the cells
    after it."""
    count = -(-len(cells.n) // BLOCK)
    return spark.range(0, len(cells.n), BLOCK, numPartitions=min(count, 8 * spark.sparkContext.defaultParallelism))


def _met(cells: Cells, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, Cells, Cells]]:
    for batch in batches:
        for lo in batch["id"].to_pylist():
            own = cells.take(slice(lo, lo + BLOCK))
            for at in range(lo, len(cells.n), 4 * BLOCK):
                yield lo, at, own, cells.take(slice(at, at + 4 * BLOCK))


def distance_classes(cells: Cells, spark) -> np.ndarray:
    """All pairs of points by their distance: for each of ``BINS`` classes of the
    least mean distance, the number of pairs, the sums of both bounds and the sum of
    what distances vary by."""
    reach = 2 * float(np.sqrt(squared_distances(cells.mean, cells.mean.mean(axis=0)[None])).max() + cells.radius.max()) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, BINS))
        for lo, at, own, others in _met(cells, batches):
            low, high = mean_distances(own, others)
            number = own.n[:, None] * others.n * np.where(np.arange(at, at + len(others.n)) < lo + BLOCK, 1.0, 2.0)
            bin_ = np.minimum(low / reach * BINS, BINS - 1).astype(np.int64).ravel()
            for row, value in enumerate((1.0, low, high, np.maximum(high**2 - low**2, 0.0))):
                total[row] += np.bincount(bin_, (number * value).ravel(), BINS)
        yield _slots(total)

    return _add_up(_blocks(cells, spark).mapInArrow(run, "slot int, value double"), 4 * BINS).reshape(4, BINS)


def _promising(cells: Cells, ks: Sequence[int], ends: np.ndarray | None, spark) -> DataFrame:
    """Pairs of cells (``cell``, ``other``) that may hold a smaller distance between
    clusters or, if ``far``, a larger one within a cluster than ``ends`` say; the bits
    of ``which`` tell for which of ``ks``. Without ``ends``, one good pair for each
    two blocks of cells and each of ``ks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, own, others in _met(cells, batches):
            shape = len(own.n), len(others.n)
            if ends is None:
                _, root, _, _ = _between(own, others)
            else:
                gap, reach = np.zeros((2, *shape))
                for f in range(cells.mean.shape[1]):
                    a, b = others.low[:, f] - own.high[:, f, None], own.low[:, f, None] - others.high[:, f]
                    gap += np.maximum(np.maximum(a, b), 0.0) ** 2
                    reach += np.minimum(a, b) ** 2
            for far in (False, True):
                which = np.zeros(shape, np.int32)
                for c in range(len(ks)):
                    asked = (own.label[:, c, None] == others.label[:, c]) == far
                    if ends is None:
                        best = np.where(asked, -root if far else root, np.inf)
                        at = np.unravel_index(best.argmin(), shape)
                        which[at] |= int(asked[at]) << c
                    else:
                        better = reach > ends[1, c] ** 2 * (1 + 1e-9) if far else gap < ends[0, c] ** 2 * (1 - 1e-9)
                        which |= (asked & better).astype(np.int32) << c
                row, other = np.nonzero(which)
                if len(row):
                    yield pa.RecordBatch.from_pydict({
                        "cell": own.key[row], "other": others.key[other], "far": np.full(len(row), far), "which": which[row, other],
                    })

    return _blocks(cells, spark).mapInArrow(run, "cell long, other long, far boolean, which int")


def extreme_distances(vectors: DataFrame, features: Sequence[str], ks: Sequence[int], cells: Cells) -> np.ndarray:
    """For each k the exact smallest distance between points of two clusters and the
    largest within one. Some distances are looked up first; after that only pairs of
    cells count whose boxes leave room for better ones."""
    square = sum((F.col(f"a.{f}") - F.col(f"b.{f}")) ** 2 for f in features)
    ends = None
    for _ in range(2):
        pairs = _promising(cells, ks, ends, vectors.sparkSession)
        compared = pairs.join(vectors.alias("a"), "cell").join(vectors.alias("b"), F.col("other") == F.col("b.cell"))
        found = compared.groupBy("far", "which").agg(F.min(square).alias("least"), F.max(square).alias("most")).collect()
        if ends is None:
            ends = np.array([np.full(len(ks), np.inf), np.full(len(ks), -1.0)])
        for far, which, least, most in found:
            for c in range(len(ks)):
                if which >> c & 1:
                    ends[int(far), c] = max(ends[1, c], math.sqrt(most)) if far else min(ends[0, c], math.sqrt(least))
    return ends


def smallest_sum(classes: np.ndarray, count: float) -> tuple[float, float]:
    """Bounds on the sum of the ``count`` smallest distances.

    At most what the classes with the smallest ones hold. At least, for any ``t``,
    ``count * t`` less what all distances fall short of ``t``; Scarf's inequality
    bounds that by the mean and the variance of each class.
    """
    n, low, high, varied = classes
    full = np.flatnonzero(n > 0)
    n, low, high, varied = n[full], low[full], high[full], varied[full]
    before = np.cumsum(n) - n
    share = np.clip((count - before) / n, 0, 1)
    upper, best = float(share @ high), 0.0
    mean, varied = low / n, varied / n
    at = int(np.searchsorted(np.cumsum(n), count))
    for t in mean[max(0, at - 40) : at + 41]:
        short = 0.5 * (np.sqrt(varied + (t - mean) ** 2) + t - mean)
        best = max(best, count * t - float(n @ short))
    return best, upper


def pairwise_values(labelled: DataFrame, features: Sequence[str], ks: Sequence[int], most_cells: int = MOST_CELLS, tolerance: float = TOLERANCE, weight: str | None = None) -> dict[str, dict[int, tuple[float, ...]]]:
    """(lowest, highest possible value) by index and k, for points with columns
    ``cl{k}`` of clusters from 1 to k; a row stands for ``weight`` points, or for one. Indices that a clustering leaves undefined,
    such as one of a single cluster, are missing. Frey's index at k needs k + 1 as
    well; where its bounds hold a division by 0 an estimate follows them."""
    out: dict[str, dict[int, tuple[float, ...]]] = {name: {} for name in ("silhouette", "dunn", "c_index", "mcclain_rao", "point_biserial", "frey")}
    features, ks = list(features), sorted(k for k in ks if k > 1)
    labels = [f"cl{k}" for k in ks]
    members = F.sum(weight) if weight else F.count(F.lit(1))
    vectors = spread(reliable_checkpoint(labelled.groupBy(*features, *labels).agg(members.cast("double").alias("n"))))
    n = vectors.agg(F.sum("n")).first()[0] or 0.0
    if n < 2:
        return out
    few = None
    while True:
        in_cells, cells = make_cells(vectors, features, labels, most_cells)
        few = few or (in_cells, cells)
        sums = distance_sums(in_cells, features, ks, cells)
        error = (sums[1, 0:-1:2] - sums[0, 0:-1:2]).max() / n / 2
        if error <= tolerance or not cells.var.any():
            break
        # With more cells the error falls about as their number grows, later more slowly.
        more = 1.1 * len(cells.n) * (error / tolerance) ** 1.25
        most_cells = int(max(1.2 * most_cells, min(8 * most_cells, more)))
    classes = distance_classes(cells, labelled.sparkSession)
    # These are exact with any cells, and the first ones are the fewest.
    apart, width = extreme_distances(few[0], features, ks, few[1])
    center = (cells.mean * cells.n[:, None]).sum(axis=0) / n
    squares = 2 * n * float(cells.n @ (cells.var + ((cells.mean - center) ** 2).sum(axis=1)))
    pairs, every = n * (n - 1), sums[:, -1]
    within, between = {}, {}
    for c, k in enumerate(ks):
        size = np.bincount(cells.label[:, c], cells.n, k)
        inner = float((size * (size - 1)).sum())
        if not 0 < inner < pairs:
            continue
        out["silhouette"][k] = tuple(sums[:, 2 * c] / n)
        if width[c] > 0 and math.isfinite(apart[c]):
            out["dunn"][k] = (apart[c] / width[c],) * 2
        own = sums[:, 2 * c + 1]
        w, b = within[k], between[k] = own / inner, (every - own[::1]) / (pairs - inner)
        if b[0] > 0:
            out["mcclain_rao"][k] = _ends(w[i] / b[j] for i in (0, 1) for j in (0, 1))
        sd = [math.sqrt(max(squares / pairs - (e / pairs) ** 2, 0.0)) for e in every]
        if min(sd) > 0:
            root = math.sqrt(inner * (pairs - inner)) / pairs
            out["point_biserial"][k] = _ends((b[j] - w[i]) * root / s for i in (0, 1) for j in (0, 1) for s in sd)
        # Each point is also paired with itself, at distance 0.
        low, high = smallest_sum(classes, inner + n), smallest_sum(classes, n * n - inner)
        top = every[0] - high[1], every[1] - high[0]
        if top[0] > low[1]:
            out["c_index"][k] = _ends((s - lo) / (hi - lo) for s in own for lo in low for hi in top)
    for k in ks:
        if k + 1 in within:
            more, less = (_ends(after[k + 1][i] - after[k][j] for i in (0, 1) for j in (0, 1)) for after in (between, within))
            if less[0] > 0 or less[1] < 0:
                out["frey"][k] = _ends(a / b for a in more for b in less)
            elif sum(less):  # known only as far as the bounds' middle
                out["frey"][k] = (-math.inf, math.inf, sum(more) / sum(less))
    return out


def _ends(values) -> tuple[float, float]:
    values = [float(v) for v in values]
    return min(values), max(values)


def pairwise_indices(labelled: DataFrame, features: Sequence[str], ks: Sequence[int], candidates: Sequence[int], **limits) -> list[tuple[str, int, float | None, float | None, bool]]:
    """(index, k, value, largest possible error, proposed) for every candidate k."""
    found = pairwise_values(labelled, features, ks, **limits)
    out = []
    for name, bounds in found.items():
        value = {k: (b[2] if len(b) > 2 else (b[0] + b[1]) / 2) for k, b in bounds.items() if k in candidates}
        error = {k: (b[1] - b[0]) / 2 if math.isfinite(b[1] - b[0]) else None for k, b in bounds.items()}
        if name == "frey":  # the last k before the index falls below 1; none if the first already is
            below = min((k for k, v in value.items() if v < 1), default=None)
            choice = max((k for k in value if below is not None and k < below), default=None)
        else:
            best = min if name in ("c_index", "mcclain_rao") else max
            choice = best(sorted(value), key=value.get, default=None)
        out += [(name, k, value.get(k), error.get(k), k == choice) for k in candidates]
    return out
