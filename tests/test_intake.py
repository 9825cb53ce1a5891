"""The incremental intake load: no row lost or repeated, however it arrives."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortwise.plans import intake
from cohortwise.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_batch_in_two_deliveries_and_a_late_batch_record(spark, sf_small, tmp_path):
    out = str(tmp_path / "loaded")
    rows, batches = read_table(spark, sf_small, "intake_rows"), read_table(spark, sf_small, "intake_batches")
    late = batches.agg(F.min("batch_id")).first()[0]
    known = batches.where(F.col("batch_id") != late)
    intake.run_intake_load(spark, known, rows.where("row_index % 2 = 0"), out)
    waiting = intake.read_loaded(spark, out, "quarantine").where("reason = 'unknown_batch'")
    assert waiting.select("batch_id").distinct().collect() == [(late,)]
    intake.run_intake_load(spark, known, rows, out)
    assert intake.run_intake_load(spark, known, rows, out) is None
    intake.run_intake_load(spark, batches, rows, out)
    assert intake.run_intake_load(spark, batches, rows, out) is None
    for part, whole in (("clean", intake.intake_load), ("quarantine", intake.intake_rejects)):
        want = whole(spark, sf_small)
        assert _same(intake.read_loaded(spark, out, part).select(*want.columns), want)
