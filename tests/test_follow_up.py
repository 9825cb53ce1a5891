"""Histories, subtypes of later assessments, their stability, and contrasts at
sites left out of the fit."""

import numpy as np
import pyspark.sql.functions as F
from cohortwise.operators.logistic import fit_logistic, predict
from cohortwise.operators.prepare import standardize
from cohortwise.plans import contrasts, export, history, intake, site_transfer
from cohortwise.schema import SCORES


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_in_any_delivery_order(spark, sf_small, tmp_path):
    whole = history.assessment_history(spark, sf_small).cache()
    columns = ["subject_id", "site_code", *SCORES, "sex", "age", "fiq", "assessed_at"]
    assert same(whole.where("is_current").select(*columns), intake.participant_merge(spark, sf_small).select(*columns))
    participants, clean = intake.read_table(spark, sf_small, "participants"), intake.clean_intake(spark, sf_small)
    for part in (1, 0, 1):
        state = history.run_assessment_history(spark, participants, clean.where(F.col("batch_id") % 2 == part), str(tmp_path / "h"), n_buckets=8)
    assert same(whole, history.versions(state, intake.read_table(spark, sf_small, "intake_batches")))


def test_auc_counts_ties_half(spark):
    rows = [("a", 0, 0.1, 2), ("a", 1, 0.1, 1), ("a", 1, 0.5, 3), ("a", 0, 0.9, 1), ("b", 1, 0.3, 1)]
    got = site_transfer.auc(spark.createDataFrame(rows, "g string, label int, margin double, n long"), ["g"])
    assert {r.g: r.auc for r in got.collect()} == {"a": (1 * 2 / 2 + 3 * 2) / (4 * 3), "b": None}


def test_held_out_site_matches_a_fit_on_the_other_sites(spark, sf_small):
    members = site_transfer.members(spark, sf_small).where("contrast = 'sex'").cache()
    got = site_transfer.held_out_sites(members).collect()
    assert all(len({r.n_train + r.n_label0 + r.n_label1 for r in got if r.stratum == s}) == 1 for s in {r.stratum for r in got})
    one = max(got, key=lambda r: min(r.n_label0, r.n_label1))
    rows = members.where(F.col("stratum") == one.stratum).withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).drop("copy", "n")
    other = rows.where(F.col("site_code") != one.site_code)
    stats = {s: other.agg(F.avg(s), F.stddev_pop(s)).first() for s in SCORES}
    z = standardize(rows, SCORES, prefix="", stats={s: tuple(v) for s, v in stats.items()})
    model = fit_logistic(z.where(F.col("site_code") != one.site_code), list(SCORES), "label")
    scored = predict(z.where(F.col("site_code") == one.site_code), model, list(SCORES)).toPandas()
    ones, zeros = (scored.margin[scored.label == v].round(9).to_numpy() for v in (1, 0))
    pairs = np.sign(ones[:, None] - zeros[None, :])
    assert abs((pairs.mean() + 1) / 2 - one.auc) < 1e-9


def test_members_of_all_sites_are_not_repeated_for_each_site(spark, monkeypatch):
    fitted = []
    fit = site_transfer.fit_replicates
    monkeypatch.setattr(site_transfer, "fit_replicates", lambda reps, **more: fitted.append(reps.rows.count()) or fit(reps, **more))
    row = lambda site, label, score: ("sex", "a", site, label, *[float(score)] * len(SCORES), 1)
    rows = [row(site, label, score) for site in "ABCDE" for label, score in ((0, 1), (0, 3), (1, 2), (1, 4))]
    columns = ["contrast", "stratum", "site_code", "label", *SCORES, "n"]
    got = site_transfer.held_out_sites(spark.createDataFrame(rows, columns)).collect()
    assert fitted == [4]
    assert {(r.n_train, r.n_label0, r.n_label1, r.auc) for r in got} == {(16, 2, 2, 0.75)} and len(got) == 5
    one = site_transfer.held_out_sites(spark.createDataFrame(rows[:4], columns)).collect()
    assert [(r.n_train, r.auc) for r in one] == [(0, None)]


def test_many_groups_are_fitted_in_slices(spark):
    rows = spark.range(400).selectExpr("int(id % 10) AS g", "double(id * 7 % 13) AS x", "int(id * 5 % 3 > 0) AS y")
    fit = lambda **most: {r.g: (*r.coef, r.intercept) for r in fit_logistic(rows, ["x"], "y", by=["g"], **most).collect()}
    whole, sliced = fit(), fit(max_groups=7)
    assert len(whole) == 10 and whole.keys() == sliced.keys() and all(np.allclose(whole[g], sliced[g]) for g in whole)


def test_export_holds_six_weights_a_stratum(spark, sf_small):
    rows = export.fitted_results_export(spark, sf_small).collect()
    strata = {}
    for r in rows:
        strata.setdefault((r.analysis, r.stratum), []).append(r)
        assert (r.lo is None) == (r.analysis in ("severity", "subtype")) and (r.lo is None or r.lo <= r.hi)
    assert all(len(v) == 6 for v in strata.values())
    assert {s for a, s in strata if a == "severity"} == {f"{i:02d}" for i in range(25)}
    fitted = {(r.contrast, r.stratum) for r in contrasts.contrast_confusion(spark, sf_small).collect()}
    assert {k for k in strata if k[0] in ("age", "sex", "iq")} == fitted
