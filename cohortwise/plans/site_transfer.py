"""Do the contrasts carry over to unseen sites? Every stratum is fitted once
without each site, and the model then ranks that site's members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.operators import prepare
from cohortwise.operators.bootstrap_fits import fit_replicates, weighted_replicates
from cohortwise.operators.logistic import predict
from cohortwise.operators.util import join_small
from cohortwise.plans.cohort import participants
from cohortwise.plans.contrasts import age_strata, iq_strata, sex_strata
from cohortwise.schema import SCORES
from cohortwise.session import reliable_checkpoint

STRATUM = ["contrast", "stratum"]
MODEL = [*STRATUM, "site_code"]


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(contrast, stratum, site_code, label, scores..., n): the members of all
    strata, those alike in everything counted together."""
    cohort = prepare.select_cohort(participants(spark, data_dir), keep=("sex", "age", "fiq", "site_code"))
    median = prepare.quantile_value(cohort, "fiq", 0.5)
    carry = ["site_code"]
    strata = {"age": age_strata(cohort, median, carry), "sex": sex_strata(cohort, median, carry), "iq": iq_strata(cohort, carry)}
    rows = prepare.union_samples(*(df.withColumn("contrast", F.lit(name)) for name, df in strata.items()))
    return rows.groupBy(*MODEL, "label", *SCORES).agg(F.count("*").alias("n"))


def auc(scored: DataFrame, by: list[str]) -> DataFrame:
    """Share of (label 1, label 0) pairs in which the label-1 row has the larger
    ``margin``, ties counting half, from the weights ``n`` of equal rows. Only one
    row per distinct margin is sorted."""
    ones, zeros = (F.sum(F.when(F.col("label") == v, F.col("n")).otherwise(0)) for v in (1, 0))
    levels = scored.groupBy(*by, "margin").agg(ones.alias("n1"), zeros.alias("n0"))
    below = F.sum("n0").over(Window.partitionBy(*by).orderBy("margin")) - F.col("n0")
    won = levels.withColumn("won", F.col("n1") * (below + F.col("n0") / 2.0))
    pairs = F.sum("n1").cast("double") * F.sum("n0")
    return won.groupBy(*by).agg(F.try_divide(F.sum("won"), pairs).alias("auc"))


def held_out_sites(rows: DataFrame) -> DataFrame:
    """One row per contrast, stratum and site of ``rows`` (see ``members``).

    Members of a stratum alike in label and scores are one row that carries, for each
    site, how many of them are elsewhere: the training weights without that site. So
    all models share their passes. The ranking needs only the rows of the site itself."""
    rows = reliable_checkpoint(rows)
    count = lambda v: F.sum(F.when(F.col("label") == v, F.col("n")).otherwise(0)).alias(f"n_label{v}")
    sites = rows.groupBy(*MODEL).agg(count(0), count(1))
    whole = rows.groupBy(*STRATUM).agg(*(count(v).alias(f"all{v}") for v in (0, 1)))
    sites = reliable_checkpoint(sites.where("site_code IS NOT NULL").join(whole, STRATUM))
    both = "n_label0 > 0 AND n_label1 > 0 AND all0 > n_label0 AND all1 > n_label1"

    n_train = F.col("all0") + F.col("all1") - F.col("n_label0") - F.col("n_label1")
    out = [*MODEL, n_train.alias("n_train"), "n_label0", "n_label1"]
    codes = sorted(r[0] for r in sites.where(both).select("site_code").distinct().collect())
    if not codes:
        return sites.select(*out, F.lit(None).cast("double").alias("auc"))
    here = [F.sum(F.when(F.col("site_code") == code, F.col("n")).otherwise(0)) for code in codes]
    alike = rows.groupBy(*STRATUM, "label", *SCORES).agg(F.array(*(F.sum("n") - n for n in here)).alias("weights"))
    others = weighted_replicates(alike, SCORES, "label", STRATUM, len(codes))
    models = fit_replicates(others, raw_features=True)
    others.rows.unpersist()
    number = F.array_position(F.array(*map(F.lit, codes)), F.col("site_code")) - 1
    models = join_small(sites.where(both).select(*MODEL, number.cast("int").alias("replicate")), models, [*STRATUM, "replicate"])
    ranked = auc(predict(rows, models, SCORES, MODEL), MODEL)
    return sites.join(ranked, MODEL, "left").select(*out, "auc")


def held_out_site_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each stratum's model, fitted without a site, ranks that site."""
    return held_out_sites(members(spark, data_dir))
