"""Inference on fitted coefficients: per-term tables, bootstrap percentile
intervals, error bars around the original fit, and salient-feature flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coefficient_terms(models: DataFrame, features: Sequence[str], by: Sequence[str], include_intercept: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """One row per model and term: ``(by, extra, feature, coef)``."""
    names = F.array(*[F.lit(f) for f in features])
    terms = models.select(*by, *extra, F.posexplode("coef").alias("_i", "coef")).select(
        *by, *extra, F.element_at(names, F.col("_i") + 1).alias("feature"), "coef"
    )
    if include_intercept:
        terms = terms.unionByName(models.select(*by, *extra, F.lit("intercept").alias("feature"), F.col("intercept").alias("coef")))
    return terms


def coefficient_intervals(boot_models: DataFrame, features: Sequence[str], by: Sequence[str], probs: tuple[float, float] = (0.05, 0.95)) -> DataFrame:
    """Percentile interval of each coefficient over the bootstrap replicates
    (by default the 5th and 95th percentiles: a 90% interval). Groups
    without replicates have no interval."""
    terms = coefficient_terms(boot_models, features, by, extra=["replicate"])
    q = F.percentile(F.col("coef"), F.array(F.lit(probs[0]), F.lit(probs[1])))
    agg = terms.groupBy(*by, "feature").agg(F.count(F.lit(1)).alias("n_replicates"), q.alias("_q"))
    return agg.select(*by, "feature", "n_replicates", F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def error_bars(point_terms: DataFrame, intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distance from the original coefficient down to the interval's low end
    and up to its high end; either can be negative."""
    j = point_terms.join(intervals, [*by, "feature"])
    return j.select(
        *by, "feature", "coef", "lo", "hi",
        (F.col("coef") - F.col("lo")).alias("err_lo"),
        (F.col("hi") - F.col("coef")).alias("err_hi"),
    )


def salient_features(bars: DataFrame, by: Sequence[str], magnitude: float = 0.8, tail: float = 0.25) -> DataFrame:
    """Flag a feature when ``abs(coef) >= magnitude * mean(abs(coef))`` in its
    group and its interval mostly avoids zero: both bounds share a strict
    sign, or the smaller bound's share of the interval's absolute extent is
    below ``tail``. An interval of 0 to 0 is not flagged."""
    mean_abs = F.avg(F.abs("coef")).over(Window.partitionBy(*by))
    lo, hi = F.col("lo"), F.col("hi")
    same_sign = ((lo > 0) & (hi > 0)) | ((lo < 0) & (hi < 0))
    share = F.try_divide(F.least(F.abs(lo), F.abs(hi)), F.abs(lo) + F.abs(hi))
    out = bars.withColumn("mean_abs_coef", mean_abs)
    large = F.abs("coef") >= F.lit(magnitude) * F.col("mean_abs_coef")
    avoids_zero = same_sign | F.coalesce(share < tail, F.lit(False))
    return out.withColumn("salient", F.coalesce(large & avoids_zero, F.lit(False)))
