"""Fits on arrays of weights against fits on one row per replicate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.operators import evaluate, prepare, resample
from cohortwise.operators.bootstrap_fits import draw_replicates, fit_replicates, replicate_accuracy
from cohortwise.operators.logistic import fit_logistic, predict
from cohortwise.plans import contrasts
from cohortwise.session import reliable_checkpoint


@pytest.mark.parametrize("two_classes", [False, True])
def test_same_draws_give_the_same_models(spark, two_classes):
    """Three strata made for the test: a large one, a tiny one whose replicates often
    miss a class, and one with a feature that never varies."""
    rng = np.random.default_rng(4)
    rows = []
    for stratum, n in (("a", 300), ("b", 6), ("c", 40)):
        for i in range(n):
            x, y = float(rng.integers(0, 12)), 7.0 if stratum == "c" else float(rng.integers(0, 5))
            label = int(i == 0) if stratum == "b" else int(x + rng.normal() * 3 > 6)
            rows.append((stratum, len(rows), label, x, y, int(rng.integers(1, 4))))
    sample = spark.createDataFrame(rows, "s string, id long, label int, x double, y double, weight long").cache()
    features, by = ["x", "y"], ["s"]
    start = fit_logistic(prepare.standardize_by(sample, features, by, weight="weight"), features, "label", by=by, weight="weight")
    reps = draw_replicates(sample, "id", features, "label", by, 20, seed=3, two_classes=two_classes)
    models = fit_replicates(reps, start)
    got = {(r["s"], r["replicate"]): r for r in models.collect()}

    if two_classes:
        long = resample.bootstrap_two_class(sample, "id", "label", by, 20, seed=3, purpose="boot", weight="weight", carry=features)
    else:
        long = resample.bootstrap(sample, "id", by, 20, seed=3, weight="weight", carry=["label", *features])
    long = prepare.standardize_by(long, features, [*by, "replicate"], weight="weight").cache()
    slow = fit_logistic(long, features, "label", by=[*by, "replicate"], weight="weight")
    want = {(r["s"], r["replicate"]): r for r in slow.collect()}
    assert got.keys() == want.keys() and len(got) == 60
    for key, r in want.items():
        assert got[key]["n"] == r["n"] and got[key]["converged"]
        assert np.allclose([*got[key]["coef"], got[key]["intercept"]], [*r["coef"], r["intercept"]], atol=1e-6), key
    right = {(r["s"], r["replicate"]): r["accuracy"] for r in evaluate.accuracy(predict(long, slow, features, [*by, "replicate"]), [*by, "replicate"]).collect()}
    mine = {(r["s"], r["replicate"]): r["accuracy"] for r in replicate_accuracy(reps, models).collect()}
    assert mine.keys() == right.keys() and np.mean([abs(mine[k] - right[k]) < 1e-12 for k in mine]) > 0.95
    assert reps.rows.groupBy("_a", "_g").agg(F.count("*")).count() >= 3


@pytest.mark.parametrize("query", [contrasts.age_bootstrap_replicates, contrasts.iq_bootstrap_replicates])
def test_replicates_are_not_kept_on_disk(spark, sf_small, monkeypatch, query):
    """A hundred replicates are many times the cohort, so only their reader may write them."""
    kept = []

    def keep(df):
        kept.append(df.columns)
        return reliable_checkpoint(df)

    monkeypatch.setattr(contrasts, "reliable_checkpoint", keep)
    monkeypatch.setattr(resample, "reliable_checkpoint", keep)
    drawn = query(spark, sf_small)
    assert kept and not any("replicate" in columns for columns in kept)
    sizes = drawn.groupBy("stratum", "replicate").agg(F.sum("weight").alias("n"))
    assert {r.n for r in sizes.groupBy("stratum").agg(F.count_distinct("n").alias("n")).collect()} == {1}
    assert drawn.exceptAll(query(spark, sf_small).repartition(3)).isEmpty()
