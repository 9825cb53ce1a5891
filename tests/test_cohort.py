import pytest

from cohortwise.plans import cohort
from sql_compare import assert_same, duck

CASES = [
    (cohort.cohort_features, cohort.COHORT_FEATURES_SQL),
    (cohort.standardize_scores, cohort.STANDARDIZE_SCORES_SQL),
    (cohort.score_validation_counts, cohort.SCORE_VALIDATION_COUNTS_SQL),
    (cohort.sex_labels, cohort.SEX_LABELS_SQL),
    (cohort.adult_flag, cohort.ADULT_FLAG_SQL),
    (cohort.iq_median_split, cohort.IQ_MEDIAN_SPLIT_SQL),
    (cohort.iq_median_split_strict, cohort.IQ_MEDIAN_SPLIT_STRICT_SQL),
    (cohort.iq_split_within_groups, cohort.IQ_SPLIT_WITHIN_GROUPS_SQL),
    (cohort.composite_score, cohort.COMPOSITE_SCORE_SQL),
    (cohort.severity_label, cohort.SEVERITY_LABEL_SQL),
    (cohort.score_quantiles, cohort.SCORE_QUANTILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duck(sf_small), sql)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    import numpy as np

    got = {r["feature"]: r for r in cohort.approx_score_quantiles(spark, sf_mid).collect()}
    exact = cohort.load_cohort(spark, sf_mid).toPandas()
    for feat, row in got.items():
        v = np.sort(exact[feat].to_numpy())
        assert row["n"] == len(v)
        for name, p in cohort.SCORE_PERCENTILES.items():
            lo = np.quantile(v, max(0.0, p - 0.001))
            hi = np.quantile(v, min(1.0, p + 0.001))
            assert lo - 1e-9 <= row[name] <= hi + 1e-9
