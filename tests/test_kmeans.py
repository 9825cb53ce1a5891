"""k-means against plain rounds over every point."""

import numpy as np
import pytest

from cohortwise.operators import kmeans
from cohortwise.operators.kmeans import _distinct, _survey, kmeans_many


def plain_round(x, centers):
    label = ((x[:, None] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
    means = np.array([x[label == j].mean(axis=0) if (label == j).any() else c for j, c in enumerate(centers)])
    return np.bincount(label, minlength=len(centers)), means, ((x - centers[label]) ** 2).sum()


@pytest.fixture(scope="module")
def members(spark):
    """Overlapping groups on a coarse grid, so many members share a point."""
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(c, 2.5, (900, 3)) for c in ((0, 0, 0), (5, 1, 0), (2, 6, 3), (8, 8, 1))]).round()
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    return x, spark.createDataFrame(rows, "id long, a double, b double, c double").repartition(5).cache()


def test_as_good_as_the_best_of_many_plain_starts(members):
    x, df = members
    best, rng = {}, np.random.default_rng(1)
    for k in (1, 2, 4, 6):
        for _ in range(10):
            c = x[rng.choice(len(x), k, replace=False)]
            for _ in range(300):
                c = plain_round(x, c)[1]
            best[k] = min(best.get(k, np.inf), plain_round(x, c)[2])
    for k, sol in kmeans_many(df, ["a", "b", "c"], list(best), "id").items():
        sizes, means, within = plain_round(x, sol.centers)
        assert sol.within_ss <= 1.001 * best[k] and np.isclose(sol.within_ss, within)
        assert np.allclose(means, sol.centers) and list(sizes) == list(sol.sizes)
        assert (np.diff(sol.centers.sum(axis=1)) >= 0).all()


@pytest.mark.parametrize("near", [0, 100, 100_000])
def test_rounds_between_passes_equal_plain_rounds(members, near):
    x, df = members
    centers = x[[0, 1000, 2000, 3000]]
    seen, = _survey(_distinct(df, ["a", "b", "c"], "id"), ["a", "b", "c"], [centers], near)
    rounds = 0
    while seen.holds(centers) and rounds < 50:
        sizes, means, within = seen.assign(centers)
        wanted = plain_round(x, centers)
        assert list(sizes) == list(wanted[0]) and np.allclose(means, wanted[1]) and np.isclose(within.sum(), wanted[2])
        centers, rounds = means, rounds + 1
    assert rounds >= 1 and (near < 100_000 or rounds == 50)


def test_fewer_points_than_clusters(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 4.0)], "id long, a double")
    sol = kmeans_many(df, ["a"], [3], "id")[3]
    assert sol.within_ss == 0 and sol.sizes.sum() == 3


def test_wide_points_do_not_fill_the_driver(spark, monkeypatch):
    sent, survey = [], kmeans._survey

    def watched(points, features, centers, near=kmeans.NEAR_POINTS):
        sent.append(near * centers[0].shape[1])
        return survey(points, features, centers, near)

    monkeypatch.setattr(kmeans, "_survey", watched)
    rows = [(i, [float(v) for v in x]) for i, x in enumerate(np.random.default_rng(5).normal(size=(60, 50)))]
    sol = kmeans_many(spark.createDataFrame(rows, "id long, x array<double>"), "x", [3], "id", n_init=2)[3]
    assert sol.sizes.sum() == 60 and max(sent) <= 1_200_000
