"""Models on training sets that leave out a few rows, from counts of equal rows."""

import numpy as np
from pyspark.sql import functions as F

from cohortwise.operators import resample
from cohortwise.operators.logistic import fit_logistic
from cohortwise.operators.split_fits import fit_splits


def test_counted_splits_give_the_models_of_rows_made_for_each_split(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, (600, 2))
    y = (x.sum(axis=1) + rng.normal(0, 0.7, 600) > 4).astype(int)
    df = spark.createDataFrame([(i, float(a), float(b), int(v)) for i, ((a, b), v) in enumerate(zip(x, y))], "id long, a double, b double, label int")
    counted = resample.held_out_counts(df, "id", "label", ["a", "b"], splits=4, seed=5).persist()
    split_rows = resample.stratified_splits(df, "id", "label", splits=4, seed=5, carry=["a", "b"])

    found = counted.select("label", "a", "b", F.posexplode("held").alias("split", "held")).groupBy("split", "label", "a", "b").agg(F.sum("held"))
    want = split_rows.where("is_test").groupBy("split", "label", "a", "b").count()
    assert {tuple(r) for r in found.collect() if r[-1]} == {tuple(r) for r in want.collect()}
    assert counted.agg(F.sum("n")).first()[0] == 600 and counted.count() < 100

    # With c = 500 all models are certain of some rows, which then aren't added up.
    cs = [0.05, 1.0, 500.0]
    whole = fit_logistic(df, ["a", "b"], "label", c=cs, penalty="l1")
    models, accuracy = fit_splits(counted, ["a", "b"], "label", 4, whole)
    alone = fit_logistic(split_rows.where("NOT is_test"), ["a", "b"], "label", by=["split"], c=cs, penalty="l1")
    key = lambda r: (r["split"], r["step"])
    right = {key(r): r for r in accuracy.collect()}
    for got, exp in zip(sorted(models.collect(), key=key), sorted(alone.collect(), key=key), strict=True):
        assert key(got) == key(exp) and got["n"] == exp["n"]
        assert np.allclose([*got["coef"], got["intercept"]], [*exp["coef"], exp["intercept"]], atol=1e-6)
        test = split_rows.where(F.col("is_test") & (F.col("split") == got["split"])).toPandas()
        chosen = test[["a", "b"]].to_numpy() @ got["coef"] + got["intercept"] > 0
        assert abs(right[key(got)]["accuracy"] - (chosen == test["label"]).mean()) < 1e-12
