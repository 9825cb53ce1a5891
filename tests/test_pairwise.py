"""Indices on distances between points against every pair."""

import numpy as np
import pytest

from cohortwise.operators.pairwise import Cells, _along, _terms, distance_forms, pairwise_indices, pairwise_values, same_labels


def _by_every_pair(x, labels):
    """All indices by their definitions, from the full matrix of distances."""
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    i, j = np.triu_indices(len(x), 1)
    pairs, means, out = d[i, j], {}, {}
    for k, label in labels.items():
        same = label[i] == label[j]
        sums = np.stack([d[:, label == c].sum(axis=1) for c in range(1, k + 1)], axis=1)
        size = np.bincount(label, minlength=k + 1)[1:]
        own = np.arange(len(x)), label - 1
        a = sums[own] / np.maximum(size[label - 1] - 1, 1)
        other = sums / size
        other[own] = np.inf
        b = other.min(axis=1)
        out["silhouette", k] = np.where(size[label - 1] > 1, (b - a) / np.maximum(a, b), 0).mean()
        out["dunn", k] = pairs[~same].min() / pairs[same].max()
        ranked, n = np.sort(pairs), same.sum()
        out["c_index", k] = (pairs[same].sum() - ranked[:n].sum()) / (ranked[-n:].sum() - ranked[:n].sum())
        means[k] = pairs[same].mean(), pairs[~same].mean()
        out["mcclain_rao", k] = means[k][0] / means[k][1]
        out["point_biserial", k] = np.corrcoef(pairs, ~same)[0, 1]
        if k - 1 in means:
            out["frey", k - 1] = (means[k][1] - means[k - 1][1]) / (means[k][0] - means[k - 1][0])
    return out


@pytest.fixture(scope="module")
def points(spark):
    """Whole-number points with repeats, cut by lines into 2, 3 and 4 clusters, one of
    them a single point."""
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(700, 3)) * 2 + rng.integers(0, 3, 700)[:, None] * 3)
    x[0] = 40
    labels = {k: np.digitize(x @ [1, 0.5, 0.1], np.linspace(-1, 12, k)[1:]) + 1 for k in (2, 3)}
    labels[4] = np.where(np.arange(700) == 0, 4, labels[3])
    rows = [(*map(float, p), *(int(labels[k][i]) for k in labels)) for i, p in enumerate(x)]
    return spark.createDataFrame(rows, "x double, y double, z double, cl2 int, cl3 int, cl4 int"), x, labels


def test_values_are_exact_with_a_cell_for_each_vector(points):
    table, x, labels = points
    want = _by_every_pair(x, labels)
    got = {(name, k): bounds for name, found in pairwise_values(table, "xyz", labels).items() for k, bounds in found.items()}
    assert got.keys() == want.keys()
    for key, (low, high) in got.items():
        slack = 3e-3 if key[0] == "c_index" else 1e-6  # distances are counted in classes
        assert low - slack <= want[key] <= high + slack and high - low < 2 * slack, (key, want[key], low, high)


@pytest.mark.parametrize("most_cells", [30, 150])
def test_bounds_of_coarse_cells_hold_the_exact_value(points, most_cells):
    table, x, labels = points
    want = _by_every_pair(x, labels)
    found = pairwise_values(table, "xyz", labels, most_cells=most_cells, tolerance=1.0)
    assert found["silhouette"][2][0] < found["silhouette"][2][1]
    for name, by_k in found.items():
        for k, (low, high, *_) in by_k.items():
            assert low - 1e-6 <= want[name, k] <= high + 1e-6, (name, k, want[name, k], low, high)
            if name == "dunn":
                assert np.isclose(low, want[name, k]) and low == high


def test_cells_get_finer_until_the_silhouette_is_known(points):
    table, x, labels = points
    rows = pairwise_indices(table, "xyz", labels, [2, 3], most_cells=20, tolerance=0.01)
    want = _by_every_pair(x, labels)
    found = {k: (v, e) for name, k, v, e, _ in rows if name == "silhouette"}
    assert all(e <= 0.01 and abs(v - want["silhouette", k]) <= e + 1e-9 for k, (v, e) in found.items())


def test_one_form_for_a_cell_bounds_the_sums_of_all_its_vectors():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 1, 3)) + rng.uniform(-0.3, 0.3, size=(60, 20, 3))
    x[:5] = x[:5, :1]  # some cells of one vector
    label = np.sort(rng.integers(0, 2, 60))[:, None]
    mean, low, high = x.mean(axis=1), x.min(axis=1), x.max(axis=1)
    off = x - mean[:, None]
    i, j = np.triu_indices(3)
    radius = np.sqrt((np.maximum(high - mean, mean - low) ** 2).sum(axis=1))
    cells = Cells(np.arange(60), np.full(60, 20.0), mean, (off**2).sum(axis=2).mean(axis=1), radius, low, high, _terms(mean), _along((off[:, :, i] * off[:, :, j]).mean(axis=1), mean), label)
    least, most = distance_forms(cells, same_labels(cells), [2])
    for c in range(60):
        d = np.sqrt(((x[c][:, None, None] - x) ** 2).sum(axis=3)).sum(axis=2)
        want = np.stack([d[:, label[:, 0] == k].sum(axis=1) for k in (0, 1)], axis=1)
        a, b = (_terms(off[c]) @ form[c].T for form in (least, most))
        assert (a <= want + 1e-6).all() and (want <= b + 1e-6).all() and (b - a < 0.05 * want).all()


def test_no_pairs(spark):
    schema = "x double, y double, cl2 int"
    for rows in ([], [(1.0, 2.0, 1)], [(1.0, 2.0, 1)] * 5):
        found = pairwise_indices(spark.createDataFrame(rows, schema), "xy", [1, 2], [2])
        assert all(v is None and not p for *_, v, _, p in found)
