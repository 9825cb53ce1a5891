"""Operator tests on small tables built here, with known answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.operators import evaluate, inference, prepare, resample, summarize
from cohortwise.operators.logistic import fit_logistic, predict
from cohortwise.operators.pairwise import pairwise_indices
from cohortwise.plans.severity import entry_groups, log_grid


def xs(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, x double")


def test_standardize_population_deviation(spark):
    out = prepare.standardize(xs(spark, [1.0, 2.0, 3.0, 10.0]), ["x"]).orderBy("id").collect()
    assert [round(r["z_x"], 6) for r in out] == [-0.848528, -0.565685, -0.282843, 1.697056]


def test_standardize_constant_column_is_zero(spark):
    out = prepare.standardize(xs(spark, [5.0, 5.0, 5.0]), ["x"]).collect()
    assert [r["z_x"] for r in out] == [0.0, 0.0, 0.0]


def test_describe_and_percentiles(spark):
    df = xs(spark, [1.0, 2.0, 3.0, 10.0]).withColumn("g", F.lit(1))
    (d,) = summarize.describe_by(df, ["x"], ["g"]).collect()
    assert d["mean"] == 4.0 and round(d["sd"], 6) == 4.082483
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 4.75)
    (q,) = summarize.quantiles(df, ["x"], {"p05": 0.05, "p95": 0.95}).collect()
    assert round(q["p05"], 6) == 1.15 and round(q["p95"], 6) == 8.95


def test_median_split_ties_and_missing(spark):
    df = xs(spark, [90.0, 100.0, 110.0, None, float("nan")])
    high = {r["id"]: r["high"] for r in prepare.median_split(df, "x").collect()}
    assert high == {0: 0, 1: 1, 2: 1}
    drop = {r["id"]: r["high"] for r in prepare.median_split(df, "x", ties="drop").collect()}
    assert drop == {0: 0, 2: 1}


def test_binarize_at_18(spark):
    from cohortwise.functions.columns import binarize

    df = xs(spark, [17.9, 18.0, 18.1, float("nan")])
    got = [r["b"] for r in df.select(binarize("x", 18.0).alias("b")).orderBy(F.col("id")).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [0, 1, 1, None]


PLAN_CASES = [(30, 10, 10, "upsample", 60), (31, 10, 10, "downsample", 20), (31, 9, 10, "skip", 0),
              (31, 7, 7, "downsample", 14), (6, 2, 10, "upsample", 12), (4, 8, 10, "upsample", 8), (5, 0, 10, "skip", 0)]


def strata_table(spark, counts):
    rows, i = [], 0
    for s, (maj, mino) in counts.items():
        for _ in range(maj):
            rows.append((i, s, 0)); i += 1
        for _ in range(mino):
            rows.append((i, s, 1)); i += 1
    return spark.createDataFrame(rows, "id long, stratum string, label int")


@pytest.mark.parametrize("maj,mino,minimum,action,size", PLAN_CASES)
def test_balance_plan(spark, maj, mino, minimum, action, size):
    df = strata_table(spark, {"s": (maj, mino)})
    (p,) = resample.balance_plan(df, "label", ["stratum"], majority=0, min_minority=minimum).collect()
    assert (p["action"], p["n_after"]) == (action, size)


def test_balance_weights_and_partition_invariance(spark):
    df = strata_table(spark, {"a": (30, 10), "b": (31, 10), "c": (6, 2)})
    plan = resample.balance_plan(df, "label", ["stratum"], 0, 3.0, 10)
    out = resample.balance(df, plan, "id", "label", ["stratum"], 0, seed=3)
    sums = {(r["stratum"], r["label"]): r["w"] for r in out.groupBy("stratum", "label").agg(F.sum("weight").alias("w")).collect()}
    assert sums == {("a", 0): 30, ("a", 1): 30, ("b", 0): 10, ("b", 1): 10, ("c", 0): 6, ("c", 1): 6}
    again = resample.balance(df.repartition(5), plan, "id", "label", ["stratum"], 0, seed=3)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_bootstrap_sizes_and_membership(spark):
    sample = spark.createDataFrame([("s", i, i % 2, 1 + i % 3) for i in range(20)], "stratum string, id long, label int, weight long")
    reps = resample.bootstrap(sample, "id", ["stratum"], replicates=7, seed=1, carry=["label"])
    totals = [r["t"] for r in reps.groupBy("replicate").agg(F.sum("weight").alias("t")).collect()]
    assert sorted(totals) == [sum(1 + i % 3 for i in range(20))] * 7
    assert {r["id"] for r in reps.collect()} <= set(range(20))


def test_capped_buckets_keep_draws_exact(spark):
    pool = spark.createDataFrame([("a", i, 1 + i % 4) for i in range(60)] + [("b", 100 + i, 1) for i in range(5)], "stratum string, id long, weight long")
    draws = spark.createDataFrame([("a", 37), ("b", 9)], "stratum string, _draws long")
    got = resample.multinomial_draws(pool, "id", ["stratum"], draws, seed=3, purpose="t", replicates=4, weight="weight", bucket_rows=2, max_buckets=3)
    totals = {(r["stratum"], r["replicate"]): r["t"] for r in got.groupBy("stratum", "replicate").agg(F.sum("weight").alias("t")).collect()}
    assert totals == {(s, r): n for s, n in (("a", 37), ("b", 9)) for r in range(4)}
    ids = {r["id"] for r in got.where(F.col("stratum") == "a").collect()}
    assert ids <= set(range(60)) and len(ids) > 3


def test_two_class_bootstrap_holds_both_rows(spark):
    sample = spark.createDataFrame([("s", 1, 0), ("s", 2, 1)], "stratum string, id long, label int")
    reps = resample.bootstrap_two_class(sample, "id", "label", ["stratum"], replicates=20, seed=0)
    per = reps.groupBy("replicate").agg(F.count_distinct("id").alias("k"), F.sum("weight").alias("w")).collect()
    assert per and all(r["k"] == 2 and r["w"] == 2 for r in per)


def test_split_quotas_and_laws(spark):
    assert resample.test_quotas({0: 140, 1: 126}, 0.1) == {0: 14, 1: 13}
    df = spark.createDataFrame([(i, 0 if i < 140 else 1) for i in range(266)], "id long, label int")
    sp = resample.stratified_splits(df, "id", "label", splits=10, test_size=0.1, seed=5)
    rows = sp.collect()
    assert len(rows) == 2660 and len({(r["split"], r["id"]) for r in rows}) == 2660
    counts = {}
    for r in rows:
        if r["is_test"]:
            counts[(r["split"], r["label"])] = counts.get((r["split"], r["label"]), 0) + 1
    assert all(counts[(s, 0)] == 14 and counts[(s, 1)] == 13 for s in range(10))
    alone = resample.stratified_splits(df.repartition(7), "id", "label", splits=10, test_size=0.1, seed=5, test_only=True).collect()
    assert sorted(alone) == sorted(r for r in rows if r["is_test"])
    # A first range that misses most limits leads to the same ones.
    wide, narrow = (resample._test_limits(df, "id", "label", 10, 0.1, 5, width) for width in (6.0, 0.01))
    assert all((wide[c] == narrow[c]).all() for c in (0, 1))


@pytest.mark.parametrize("ordered", [True, False])
def test_dense_index_positions(spark, ordered):
    df = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(50)], "id long, g string").repartition(4)
    out = resample.dense_index(df, "id", ["g"], ordered=ordered).collect()
    for g in ("a", "b"):
        pos = sorted(r["pos"] for r in out if r["g"] == g)
        assert pos == list(range(len(pos))) and all(r["n"] == len(pos) for r in out if r["g"] == g)
    if ordered:
        a = sorted((r["id"], r["pos"]) for r in out if r["g"] == "a")
        assert [p for _, p in a] == list(range(len(a)))


EIGHT = [(1, 2, 0), (2, 1, 0), (3, 4, 0), (4, 3, 1), (5, 1, 0), (6, 4, 0), (7, 2, 1), (8, 5, 1)]
FITS = [("l2", 1.0, True, (0.815464, 0.221176, -0.374009), 0.75), ("l2", 1.0, False, (0.839954, 0.225469, -0.613550), 0.75),
        ("l1", 0.1, True, (0.0, 0.0, 0.0), 0.625), ("l1", 1.0, True, (0.757302, 0.0, 0.0), 0.625),
        ("l1", 10.0, True, (1.599605, 0.099589, -0.719472), 0.75)]


@pytest.mark.parametrize("penalty,c,pen_b,want,acc", FITS)
def test_logistic_fits(spark, penalty, c, pen_b, want, acc):
    df = spark.createDataFrame([(i, float(a), float(b), y) for i, (a, b, y) in enumerate(EIGHT)], "id long, x1 double, x2 double, label int")
    z = prepare.standardize(df, ["x1", "x2"], prefix="")
    models = fit_logistic(z, ["x1", "x2"], "label", c=c, penalty=penalty, penalize_intercept=pen_b)
    (m,) = models.collect()
    got = (*m["coef"], m["intercept"])
    assert all(abs(g - w) < 1e-5 for g, w in zip(got, want))
    if penalty == "l1":
        assert all(g == 0.0 for g, w in zip(got, want) if w == 0.0)
    (a,) = evaluate.accuracy(predict(z, models, ["x1", "x2"]), weight=None).collect()
    assert a["accuracy"] == acc


def test_weight_two_equals_duplicate(spark):
    base = [(i, float(a), float(b), y) for i, (a, b, y) in enumerate(EIGHT)]
    dup = spark.createDataFrame(base + [(100, 1.0, 2.0, 0)], "id long, x1 double, x2 double, label int").withColumn("w", F.lit(1.0))
    wtd = spark.createDataFrame(base, "id long, x1 double, x2 double, label int").withColumn("w", F.when(F.col("id") == 0, 2.0).otherwise(1.0))
    a = fit_logistic(dup, ["x1", "x2"], "label", weight="w").collect()[0]
    b = fit_logistic(wtd, ["x1", "x2"], "label", weight="w").collect()[0]
    assert all(abs(x - y) < 1e-8 for x, y in zip([*a["coef"], a["intercept"]], [*b["coef"], b["intercept"]]))


def test_grouped_fits_match_single_fits(spark):
    rows = [(g, i, float(a + g), float(b), y) for g in range(3) for i, (a, b, y) in enumerate(EIGHT)]
    df = spark.createDataFrame(rows, "g int, id long, x1 double, x2 double, label int")
    grouped = {r["g"]: r for r in fit_logistic(df, ["x1", "x2"], "label", by=["g"]).collect()}
    for g in range(3):
        single = fit_logistic(df.where(F.col("g") == g), ["x1", "x2"], "label").collect()[0]
        assert abs(single["intercept"] - grouped[g]["intercept"]) < 1e-8


def test_log_grid_ends():
    g = log_grid()
    assert len(g) == 25 and abs(g[0] - 10 ** -3.5) < 1e-15 and abs(g[-1] - 10.0) < 1e-12


def test_entry_groups_example(spark):
    coefs = {"a": [0, 0.2, 0, 0.5], "b": [0, -0.1, -0.2, -0.3], "c": [0, 0, 1e-9, 0.4], "d": [0, 0, 0, 0]}
    path = spark.createDataFrame([(s, float(s), f, float(v[s]), 0.5) for f, v in coefs.items() for s in range(4)],
                                 "step int, c double, feature string, coef double, accuracy double")
    got = {r["feature"]: (r["group"], r["entry_step"], r["n_nonzero"]) for r in entry_groups(path).collect()}
    assert got == {"a": (1, 1, 2), "b": (1, 1, 2), "c": (2, 2, 2), "d": (None, None, None)}


def test_salient_features_example(spark):
    rows = [("s", "a", 1.5, 0.5, 2.0), ("s", "b", -1.0, -2.0, -1.25), ("s", "c", 1.0, -0.25, 1.75),
            ("s", "d", 1.0, -0.5, 1.5), ("s", "e", 0.5, 0.25, 0.75), ("s", "f", 1.0, 0.0, 0.0)]
    bars = spark.createDataFrame(rows, "stratum string, feature string, coef double, lo double, hi double")
    got = {r["feature"]: r["salient"] for r in inference.salient_features(bars, ["stratum"]).collect()}
    assert got == {"a": True, "b": True, "c": True, "d": False, "e": False, "f": False}


def test_confusion_and_recalls(spark):
    rows = [("s", 0, 0, 5), ("s", 0, 1, 1), ("s", 1, 0, 2), ("s", 1, 1, 1), ("t", 0, 0, 3)]
    pred = spark.createDataFrame(rows, "stratum string, label int, prediction int, weight long")
    acc = {r["stratum"]: r for r in evaluate.accuracy(pred, ["stratum"]).collect()}
    assert acc["s"]["accuracy_pct"] == 66 and math.isclose(acc["s"]["accuracy"], 6 / 9)
    pct = {(r["stratum"], r["label"], r["prediction"]): r["pct"] for r in evaluate.confusion_percent(evaluate.confusion_counts(pred, ["stratum"]), ["stratum"]).collect()}
    assert (pct[("s", 0, 0)], pct[("s", 0, 1)], pct[("s", 1, 0)], pct[("s", 1, 1)]) == (83.33, 16.67, 66.67, 33.33)
    assert pct[("t", 1, 0)] is None and pct[("t", 1, 1)] is None
    ss = {r["stratum"]: r for r in evaluate.sensitivity_specificity(pred, ["stratum"]).collect()}
    assert math.isclose(ss["s"]["sensitivity"], 5 / 6) and math.isclose(ss["s"]["specificity"], 1 / 3)
    assert ss["t"]["specificity"] is None


def test_kmeans_and_indices_on_planted_points(spark):
    from cohortwise.operators import validity
    from cohortwise.operators.kmeans import kmeans_many

    pts = spark.createDataFrame([(1, 0., 0.), (2, 0., 2.), (3, 10., 0.), (4, 10., 2.), (5, 0., 20.), (6, 0., 22.)], "id long, x double, y double")
    sols = kmeans_many(pts, ["x", "y"], [1, 2, 3, 4], "id")
    assert sorted(map(tuple, sols[3].centers.round(9).tolist())) == [(0.0, 1.0), (0.0, 21.0), (10.0, 1.0)]
    assert abs(sols[3].within_ss - 6.0) < 1e-9
    lab = validity.label_columns(pts, ["x", "y"], sols)
    st = validity.scatter_stats(lab, ["x", "y"], [1, 2, 3, 4])
    ch = {k: v for n, k, v, _ in validity.scatter_indices(st, 2, [2, 3]) if n == "calinski_harabasz"}
    assert abs(ch[3] - 166.666667) < 1e-5
    found = pairwise_indices(lab, ["x", "y"], [1, 2, 3, 4], [2, 3])
    vals = {(n, k): v for n, k, v, _, _ in found}
    assert abs(vals[("silhouette", 3)] - 0.834557) < 1e-6 and abs(vals[("dunn", 3)] - 5.0) < 1e-9


@pytest.mark.parametrize("planted", [2, 3, 4])
def test_vote_recovers_planted_clusters(spark, planted):
    from cohortwise.operators import validity
    from cohortwise.operators.kmeans import kmeans_many

    rng = np.random.default_rng(11)
    corners = [(0.0, 0.0), (20.0, 0.0), (10.0, 10.0 * math.sqrt(3)), (40.0, 30.0)][:planted]
    pts = [(i * 4 + j, float(cx + rng.normal()), float(cy + rng.normal())) for i in range(100) for j, (cx, cy) in enumerate(corners)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    names, ks, candidates = ["x", "y"], [1, 2, 3, 4, 5, 6], [2, 3, 4, 5]
    sols = kmeans_many(df, names, ks, "id", n_init=3)
    lab = validity.label_columns(df, names, sols).cache()
    st = validity.scatter_stats(lab, names, ks)
    rows = [*validity.scatter_indices(st, 2, candidates), *((n, k, v, p) for n, k, v, _, p in pairwise_indices(lab, names, ks, candidates))]
    rows += validity.centroid_indices(lab, names, sols, st, candidates)
    rows += [(n, k, v, p) for n, k, v, _, p in validity.split_indices(lab, names, st, candidates)]
    result = validity.vote([(n, k) for n, k, _, p in rows if p], candidates)
    assert [k for k, _, _, chosen in result if chosen] == [planted]


@pytest.mark.parametrize("ties", ["high", "drop"])
def test_median_split_without_values_is_empty(spark, ties):
    df = spark.createDataFrame([(1, None), (2, float("nan"))], "id long, x double")
    out = prepare.median_split(df, "x", ties=ties, median_col="m")
    assert out.columns == ["id", "x", "high", "m"] and out.isEmpty()


def test_a_members_splits_are_written_side_by_side(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(50)], "id long, label int").coalesce(1)
    rows = resample.stratified_splits(df, "id", "label", splits=10, seed=5).collect()
    assert [(r.id, r.split) for r in rows] == [(i, s) for i in range(50) for s in range(10)]
