"""Every analysis of a cohort without members has a defined result."""

import pytest

from cohortwise.plans import choose_k, cohort, severity


@pytest.fixture(scope="module")
def nobody(spark, sf_small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("nobody")
    spark.read.parquet(f"{sf_small}/participants.parquet").limit(0).write.parquet(str(folder / "participants.parquet"))
    return str(folder)


def test_no_members_no_votes_and_no_weights(spark, nobody):
    assert {r["votes"] for r in choose_k.cluster_count_vote(spark, nobody).collect()} == {0}
    rows = severity.severity_lasso_grid(spark, nobody).collect()
    assert len(rows) == 150 and all(r["coef"] == 0 and r["accuracy"] is None for r in rows)
