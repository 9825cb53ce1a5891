"""Whole-query checks on the sf0.001 tables: known values and laws."""

import pyspark.sql.functions as F

from cohortwise.plans import contrasts, intake, models


def test_sparse_model_has_exact_zeros_and_confusion_sums(spark, sf_small):
    coefs = [r["coef"] for r in models.adult_sparse_logistic(spark, sf_small).collect()]
    assert any(c == 0.0 for c in coefs)
    cells = models.adult_confusion(spark, sf_small).collect()
    n = models.adult_rows(spark, sf_small).count()
    assert len(cells) == 4 and sum(r["n"] for r in cells) == n


def test_load_and_rejects_partition_the_keys(spark, sf_mid):
    clean = intake.intake_load(spark, sf_mid).select("batch_id", "row_index")
    rej = intake.intake_rejects(spark, sf_mid).select("batch_id", "row_index")
    rows = intake.read_table(spark, sf_mid, "intake_rows").select("batch_id", "row_index").distinct()
    assert clean.intersect(rej).count() == 0
    assert clean.union(rej).distinct().exceptAll(rows).count() == 0 and rows.count() == clean.count() + rej.count()


def test_stream_merge_equals_batch_merge(spark, sf_small):
    batch = intake.participant_merge(spark, sf_small)
    stream = intake.intake_stream_merge(spark, sf_small)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_merge_twice_changes_nothing(spark, sf_small, tmp_path):
    root = str(tmp_path / "participants")
    parts = intake.read_table(spark, sf_small, "participants")
    clean = intake.clean_intake(spark, sf_small)
    once = intake.run_participant_merge(spark, parts, clean, root).collect()
    twice = intake.run_participant_merge(spark, parts, clean, root).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)


def test_balanced_sample_laws(spark, sf_small):
    plan = {r["stratum"]: r["n_after"] for r in contrasts.age_balance_plan(spark, sf_small).collect()}
    sample = contrasts.balanced_age_sample(spark, sf_small)
    sums = sample.groupBy("stratum", "label").agg(F.sum("weight").alias("w")).collect()
    assert all(r["w"] * 2 == plan[r["stratum"]] for r in sums)


def test_contrast_confusion_totals(spark, sf_small):
    from cohortwise.plans import contrasts

    rows = contrasts.contrast_confusion(spark, sf_small).collect()
    totals = {(r.contrast, r.stratum, r.label): r.row_total for r in rows}
    assert {c for c, _, _ in totals} == {"age", "sex", "iq"}
    for name, plan in (("age", contrasts.age_balance_plan), ("sex", contrasts.sex_balance_plan)):
        for p in plan(spark, sf_small).collect():
            for label in (0, 1):
                assert totals.get((name, p.stratum, label)) in (None, p.n_after // 2)


def test_voted_report_covers_the_cohort(spark, sf_small):
    from cohortwise.plans import choose_k, cohort

    rows = choose_k.voted_subtype_report(spark, sf_small).collect()
    assert [r.cluster for r in sorted(rows, key=lambda r: r.cluster)] == list(range(1, rows[0].k + 1))
    assert sum(r.n for r in rows) == cohort.cohort_features(spark, sf_small).count()
