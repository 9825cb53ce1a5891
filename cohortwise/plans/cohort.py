"""Cohort-level preparation jobs over the participant table.

Each function takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected except one-row statistics (means, deviations,
medians) that enter later plans as constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.columns import binarize, nan_to_null, recode
from cohortwise.operators import prepare, summarize
from cohortwise.schema import ADULT_AGE, FIQ_RANGE, SCORE_RANGES, SCORES, SEX_CODES
from cohortwise.sources.tables import read_table

Z_SCORES = tuple(f"z_{s}" for s in SCORES)

# Percentiles reported for every score.
SCORE_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "participants")


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants whose six scores are all valid, scores in analysis order,
    with sex, age and IQ (NaN as NULL)."""
    return prepare.select_cohort(participants(spark, data_dir))


def cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cohort(spark, data_dir)


def standardized_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort with whole-cohort z-scores (population deviation) of the six
    scores, demographics alongside."""
    return prepare.standardize(load_cohort(spark, data_dir), SCORES, keep=["subject_id", "sex", "age", "fiq"])


def standardize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    z = standardized_cohort(spark, data_dir)
    return z.select("subject_id", *Z_SCORES, "sex", "age", "fiq")


def score_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN, out-of-range and valid counts for each measured column."""
    ranges = dict(SCORE_RANGES)
    ranges["fiq"] = FIQ_RANGE
    return summarize.validation_counts(participants(spark, data_dir), ranges, {"sex": SEX_CODES})


def sex_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels for the sex code ('Men', 'Women', other codes as text) and
    the male indicator used as a label."""
    df = participants(spark, data_dir)
    label = recode("sex", {1: "Men", 2: "Women"}, otherwise=F.col("sex").cast("string"))
    male = recode("sex", {1: 1, 2: 0}, otherwise=F.lit(None)).cast("int")
    return df.select("subject_id", "sex", label.alias("sex_label"), male.alias("male"))


def adult_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = participants(spark, data_dir)
    return df.select("subject_id", "age", binarize("age", ADULT_AGE).alias("adult"))


def iq_median_split(spark: SparkSession, data_dir: str, ties: str = "high") -> DataFrame:
    """High/low IQ at the whole-cohort median; ties high, or dropped with
    ``ties='drop'``."""
    cohort = load_cohort(spark, data_dir).select("subject_id", "fiq")
    split = prepare.median_split(cohort, "fiq", out="iq_high", ties=ties, median_col="iq_median")
    return split.select("subject_id", "fiq", "iq_median", "iq_high")


def iq_median_split_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return iq_median_split(spark, data_dir, ties="drop")


def sex_name() -> F.Column:
    return recode("sex", {1: "male", 2: "female"}, otherwise=F.lit(None))


def age_band_strict() -> F.Column:
    """'adult' above 18, 'minor' below; exactly 18 belongs to neither."""
    age = nan_to_null("age")
    return F.when(age > ADULT_AGE, "adult").when(age < ADULT_AGE, "minor")


def iq_split_within_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """High IQ at each sex by age-band group's own median: the IQ contrast's
    label. One grouped median joined back, never a per-group loop."""
    cohort = load_cohort(spark, data_dir)
    grouped = cohort.select(
        "subject_id", sex_name().alias("sex"), age_band_strict().alias("age_band"), "fiq"
    ).where(F.col("sex").isNotNull() & F.col("age_band").isNotNull())
    split = prepare.median_split_by(grouped, "fiq", ["sex", "age_band"], out="iq_high")
    return split.select("sex", "age_band", "subject_id", "fiq", "group_median", "iq_high")


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.composite_score(load_cohort(spark, data_dir), SCORES)


def severity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.severity_label(load_cohort(spark, data_dir), SCORES)


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated percentiles of each score over the cohort."""
    return summarize.quantiles(load_cohort(spark, data_dir), SCORES, SCORE_PERCENTILES)


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Percentiles from a bounded-memory sketch with rank error at most
    ``1 / accuracy``; for cohorts too large for exact percentiles."""
    return summarize.quantiles(load_cohort(spark, data_dir), SCORES, SCORE_PERCENTILES, approx_accuracy=accuracy)


# DuckDB statements of what the queries above return, over views named after
# the tables. Tests compare each query with its statement.


def is_nan_sql(x: str) -> str:
    """NaN test for DuckDB that does not rely on Parquet column statistics,
    which leave NaN out and can fold ``isnan`` to false."""
    return f"(CAST({x} AS VARCHAR) IN ('nan', '-nan'))"


def nan_to_null_sql(x: str) -> str:
    return f"(CASE WHEN {is_nan_sql(x)} THEN NULL ELSE {x} END)"


def _valid_score_sql(name: str) -> str:
    lo, hi = SCORE_RANGES[name]
    return f"({name} IS NOT NULL AND NOT {is_nan_sql(name)} AND {name} BETWEEN {lo} AND {hi})"


def cohort_cte(extra: tuple[str, ...] = ()) -> str:
    """``WITH cohort AS (...)``: the analysable cohort, with ``extra``
    participant columns after the usual ones."""
    return (
        "WITH cohort AS (SELECT subject_id, "
        + ", ".join(SCORES)
        + f", sex, age, {nan_to_null_sql('fiq')} AS fiq"
        + "".join(f", {c}" for c in extra)
        + " FROM participants WHERE "
        + " AND ".join(_valid_score_sql(s) for s in SCORES)
        + ")"
    )


COHORT_CTE = cohort_cte()

COHORT_FEATURES_SQL = f"{COHORT_CTE} SELECT * FROM cohort"

STANDARDIZE_SCORES_SQL = (
    f"{COHORT_CTE} SELECT subject_id, "
    + ", ".join(
        f"CASE WHEN stddev_pop({s}) OVER () = 0 THEN 0.0 ELSE ({s} - avg({s}) OVER ()) / stddev_pop({s}) OVER () END AS z_{s}"
        for s in SCORES
    )
    + ", sex, age, fiq FROM cohort"
)

SCORE_VALIDATION_COUNTS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {is_nan_sql(c)}) AS n_nan, "
        f"count(*) FILTER (WHERE NOT {is_nan_sql(c)} AND ({c} < {lo} OR {c} > {hi})) AS n_out_of_range, "
        f"count(*) FILTER (WHERE NOT {is_nan_sql(c)} AND {c} BETWEEN {lo} AND {hi}) AS n_valid FROM participants"
        for c, (lo, hi) in [*SCORE_RANGES.items(), ("fiq", FIQ_RANGE)]
    ]
    + [
        "SELECT 'sex', count(*), count(*) FILTER (WHERE sex IS NULL), 0, "
        "count(*) FILTER (WHERE sex NOT IN (1, 2)), count(*) FILTER (WHERE sex IN (1, 2)) FROM participants"
    ]
)

SEX_LABELS_SQL = (
    "SELECT subject_id, sex, CASE sex WHEN 1 THEN 'Men' WHEN 2 THEN 'Women' ELSE CAST(sex AS VARCHAR) END AS sex_label, "
    "CASE sex WHEN 1 THEN 1 WHEN 2 THEN 0 END AS male FROM participants"
)

ADULT_FLAG_SQL = (
    f"SELECT subject_id, age, CASE WHEN {is_nan_sql('age')} THEN NULL WHEN age >= 18 THEN 1 WHEN age < 18 THEN 0 END AS adult "
    "FROM participants"
)

IQ_MEDIAN_SPLIT_SQL = (
    f"{COHORT_CTE}, m AS (SELECT quantile_cont(fiq, 0.5) AS iq_median FROM cohort WHERE fiq IS NOT NULL) "
    "SELECT subject_id, fiq, iq_median, CASE WHEN fiq >= iq_median THEN 1 ELSE 0 END AS iq_high "
    "FROM cohort, m WHERE fiq IS NOT NULL"
)

IQ_MEDIAN_SPLIT_STRICT_SQL = (
    f"{COHORT_CTE}, m AS (SELECT quantile_cont(fiq, 0.5) AS iq_median FROM cohort WHERE fiq IS NOT NULL) "
    "SELECT subject_id, fiq, iq_median, CASE WHEN fiq > iq_median THEN 1 ELSE 0 END AS iq_high "
    "FROM cohort, m WHERE fiq <> iq_median"
)

IQ_SPLIT_WITHIN_GROUPS_SQL = (
    f"{COHORT_CTE}, g AS (SELECT subject_id, fiq, CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex, "
    "CASE WHEN age > 18 THEN 'adult' WHEN age < 18 THEN 'minor' END AS age_band FROM cohort) , "
    "k AS (SELECT * FROM g WHERE sex IS NOT NULL AND age_band IS NOT NULL AND fiq IS NOT NULL) "
    "SELECT sex, age_band, subject_id, fiq, quantile_cont(fiq, 0.5) OVER (PARTITION BY sex, age_band) AS group_median, "
    "CASE WHEN fiq >= quantile_cont(fiq, 0.5) OVER (PARTITION BY sex, age_band) THEN 1 ELSE 0 END AS iq_high FROM k"
)

_RAW_SUM_SQL = " + ".join(SCORES)

COMPOSITE_SCORE_SQL = (
    f"{COHORT_CTE}, s AS (SELECT subject_id, {_RAW_SUM_SQL} AS raw_sum FROM cohort) "
    "SELECT subject_id, raw_sum, CASE WHEN stddev_pop(raw_sum) OVER () = 0 THEN 0.0 "
    "ELSE (raw_sum - avg(raw_sum) OVER ()) / stddev_pop(raw_sum) OVER () END AS composite_z FROM s"
)

SEVERITY_LABEL_SQL = (
    f"{COHORT_CTE}, s AS (SELECT subject_id, {_RAW_SUM_SQL} AS raw_sum FROM cohort), "
    "m AS (SELECT quantile_cont(raw_sum, 0.5) AS sum_median FROM s) "
    "SELECT subject_id, raw_sum, sum_median, CASE WHEN raw_sum >= sum_median THEN 1 ELSE 0 END AS severity FROM s, m"
)

SCORE_QUANTILES_SQL = f"{COHORT_CTE} " + " UNION ALL ".join(
    f"SELECT '{s}' AS feature, count({s}) AS n, "
    + ", ".join(f"quantile_cont({s}, {p}) AS {k}" for k, p in SCORE_PERCENTILES.items())
    + " FROM cohort"
    for s in SCORES
)
