"""Exports appear whole, whenever a run stops."""

import pytest

from cohortwise.sources.export import Export, export_inventory, read_result


def test_a_stopped_export_leaves_the_previous_one(spark, tmp_path):
    path = str(tmp_path / "results")
    table = lambda *rows: spark.createDataFrame(rows, "stratum string, x long")
    assert export_inventory(spark, path).isEmpty()
    with Export(spark, path) as out:
        out.write("a", table(("s", 1), ("t", 2)))
        out.write("b", table(("s", 3)).drop("stratum"))

    with pytest.raises(RuntimeError):
        with Export(spark, path) as out:
            out.write("a", table(("s", 9)))
            raise RuntimeError("stopped")
    assert {r.x for r in read_result(spark, path, "a").collect()} == {1, 2}
    assert {tuple(r) for r in export_inventory(spark, path).collect()} == {("a", "s", 1), ("a", "t", 1), ("b", "all", 1)}

    with Export(spark, path) as out:
        out.write("a", table(("07", 4)))
    assert [tuple(r) for r in read_result(spark, path, "a", "x long, stratum string").collect()] == [(4, "07")]
    with pytest.raises(ValueError, match="holds b"):
        read_result(spark, path, "b")


def test_results_export_reads_back_every_table(spark, sf_small):
    from cohortwise.plans.export import results_export

    rows = results_export(spark, sf_small).collect()
    assert {r.analysis for r in rows} == {"stratum_summary", "age_balance_plan", "sex_balance_plan", "contrast_stratum_sizes", "score_quantiles"}
    assert all(r.n_rows > 0 for r in rows) and len({(r.analysis, r.stratum) for r in rows}) == len(rows)
