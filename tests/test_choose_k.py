"""The vote on the number of subtypes works on distinct scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.operators import pairwise, validity
from cohortwise.operators.kmeans import kmeans_many
from cohortwise.plans.choose_k import Sweep
from cohortwise.schema import SCORES


def test_rows_of_the_sweep_do_not_grow_with_the_cohort(spark, tmp_path):
    rng = np.random.default_rng(3)
    kinds = [[float(v) for v in rng.integers(0, 8, len(SCORES))] for _ in range(30)]
    rows = [(i, *kinds[i % 30], 1, 20.0, 100.0) for i in range(600)]
    columns = ", ".join(f"{s} double" for s in SCORES)
    spark.createDataFrame(rows, f"subject_id long, {columns}, sex int, age double, fiq double").write.parquet(f"{tmp_path}/participants.parquet")
    points = Sweep(spark, str(tmp_path)).points
    assert (points.count(), points.agg(F.sum("n")).first()[0]) == (30, 600)


def test_indices_of_weighted_points_are_those_of_all_members(spark):
    rng = np.random.default_rng(4)
    places = rng.normal(size=(40, 2)) + rng.integers(0, 3, 40)[:, None] * 5
    rows = [(i, float(x), float(y), int(n)) for i, ((x, y), n) in enumerate(zip(places, rng.integers(1, 6, 40)))]
    once = spark.createDataFrame(rows, "id long, x double, y double, n long")
    each = once.select("id", "x", "y", F.explode(F.sequence(F.lit(1), "n"))).drop("col")
    ks, candidates, found = [1, 2, 3, 4], [2, 3], []
    for points, weight in ((once, "n"), (each, None)):
        sols = kmeans_many(points, ["x", "y"], ks, "id", weight=weight)
        lab = validity.label_columns(points, ["x", "y"], sols)
        stats = validity.scatter_stats(lab, ["x", "y"], ks, weight)
        values = [*validity.scatter_indices(stats, 2, candidates), *validity.centroid_indices(lab, ["x", "y"], sols, stats, candidates, weight)]
        values += validity.split_indices(lab, ["x", "y"], stats, candidates, weight)
        values += pairwise.pairwise_indices(lab, ["x", "y"], ks, candidates, weight=weight)
        found.append({(v[0], v[1]): v[2] for v in values})
    assert found[0] == pytest.approx(found[1], rel=1e-6)
