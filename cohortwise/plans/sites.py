"""Per-site score profiles: how each site's scores sit beside the cohort's.

A site whose mean on a score is far from the cohort's, measured in cohort
deviations (``shift_sd``) or in standard errors of its own mean (``shift_z``),
is one to look at for a different population or a different way of scoring.

One grouped aggregate over the cohort gives each site's count, mean and
population deviation per score (partial aggregates are combined before the
shuffle, so a site holding a large share of the rows costs no more than any
other). The cohort's figures are pooled from the site figures, so the rows are
read once: N = sum n, M = sum(n m) / N and V = sum(n (sd^2 + (m - M)^2)) / N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.operators import prepare
from cohortwise.operators.util import join_small
from cohortwise.plans.cohort import cohort_cte
from cohortwise.schema import SCORES
from cohortwise.sources.tables import read_table


def site_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and score: members, mean and population deviation, beside the
    cohort's, with the site's shift in cohort deviations and in standard
    errors of its mean."""
    cohort = prepare.select_cohort(read_table(spark, data_dir, "participants"), keep=("site_code",))
    aggs = [F.count(F.lit(1)).alias("n")]
    for s in SCORES:
        aggs += [F.avg(s).alias(f"m_{s}"), F.stddev_pop(s).alias(f"sd_{s}")]
    per_site = cohort.groupBy("site_code").agg(*aggs)
    long = per_site.select(
        "site_code",
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("feature"), F.col(f"m_{s}").alias("mean"), F.col(f"sd_{s}").alias("sd")) for s in SCORES])
        ).alias("x"),
    ).select("site_code", "x.feature", "n", "x.mean", "x.sd")
    # One row per site and score: the window holds the site list of one score.
    w = Window.partitionBy("feature")
    pooled = long.withColumn("cohort_n", F.sum("n").over(w)).withColumn(
        "cohort_mean", F.sum(F.col("n") * F.col("mean")).over(w) / F.col("cohort_n")
    )
    spread = F.col("n") * (F.col("sd") * F.col("sd") + (F.col("mean") - F.col("cohort_mean")) ** 2)
    pooled = pooled.withColumn("cohort_sd", F.sqrt(F.sum(spread).over(w) / F.col("cohort_n")))
    shift = F.col("mean") - F.col("cohort_mean")
    positive = F.col("cohort_sd") > 0
    profile = pooled.select(
        "site_code", "feature", "n", "mean", "sd", "cohort_n", "cohort_mean", "cohort_sd",
        F.when(positive, shift / F.col("cohort_sd")).alias("shift_sd"),
        F.when(positive, shift / (F.col("cohort_sd") / F.sqrt(F.col("n")))).alias("shift_z"),
    )
    names = read_table(spark, data_dir, "sites").select("site_code", "site_name")
    out = join_small(profile, names, on="site_code", how="left")
    return out.select("site_code", "site_name", *[c for c in profile.columns if c != "site_code"])


# DuckDB statement of what the query returns, over views named after the tables.

_LONG_SQL = " UNION ALL ".join(f"SELECT site_code, '{s}' AS feature, {s} AS value FROM cohort" for s in SCORES)

SITE_SCORE_PROFILE_SQL = (
    f"{cohort_cte(('site_code',))}, long AS ({_LONG_SQL}), "
    "site AS (SELECT site_code, feature, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS sd "
    "FROM long GROUP BY site_code, feature), "
    "tot AS (SELECT feature, count(*) AS cohort_n, avg(value) AS cohort_mean, stddev_pop(value) AS cohort_sd "
    "FROM long GROUP BY feature) "
    "SELECT s.site_code, n.site_name, s.feature, s.n, s.mean, s.sd, t.cohort_n, t.cohort_mean, t.cohort_sd, "
    "CASE WHEN t.cohort_sd > 0 THEN (s.mean - t.cohort_mean) / t.cohort_sd END AS shift_sd, "
    "CASE WHEN t.cohort_sd > 0 THEN (s.mean - t.cohort_mean) / (t.cohort_sd / sqrt(s.n)) END AS shift_z "
    "FROM site s JOIN tot t USING (feature) LEFT JOIN sites n ON n.site_code = s.site_code"
)
