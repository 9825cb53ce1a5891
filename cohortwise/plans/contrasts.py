"""Stratified contrasts: within demographic strata, balance the classes, fit a
logistic model of one demographic on the six scores, bootstrap it, and report
intervals, salient scores, confusion and a per-stratum summary.

Three presets share one pipeline:

- age: adult (age >= 18) against under 18, within sex by IQ half (ties to the
  whole-cohort median count high); under-18 is the declared majority and a
  minority of at least 10 is needed to downsample.
- sex: male against female, within age band (exactly 18 dropped) by IQ half
  (ties dropped); male is the declared majority, minimum minority 7.
- iq: high against low IQ at each sex by age-band group's own median; no
  balancing, and bootstrap replicates holding one class are redrawn.

Strata are a key column, so every stratum's fits, replicates and summaries are
computed by the same jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.columns import nan_to_null, recode
from cohortwise.operators import evaluate, inference, prepare, resample, summarize
from cohortwise.operators.bootstrap_fits import Replicates, draw_replicates, fit_replicates, replicate_accuracy
from cohortwise.operators.logistic import fit_logistic, predict
from cohortwise.plans.cohort import COHORT_CTE, age_band_strict, load_cohort, sex_name
from cohortwise.schema import ADULT_AGE, SCORES
from cohortwise.session import reliable_checkpoint

BY = ["stratum"]
REPLICATES = 100


@dataclass(frozen=True)
class Preset:
    name: str
    majority: int | None
    min_minority: int | None
    redraw_one_class: bool
    seed: int = 0


AGE = Preset("age", majority=0, min_minority=10, redraw_one_class=True)
SEX = Preset("sex", majority=1, min_minority=7, redraw_one_class=True)
IQ = Preset("iq", majority=None, min_minority=None, redraw_one_class=True)
PRESETS = {"age": AGE, "sex": SEX, "iq": IQ}


def age_strata(cohort: DataFrame, fiq_median: float, carry: Sequence[str] = ()) -> DataFrame:
    """Sex by IQ-half strata with the adult label."""
    fiq = F.col("fiq")
    sex = sex_name()
    iq = F.when(fiq >= fiq_median, "high").when(fiq < fiq_median, "low")
    stratum = F.when(sex.isNotNull() & iq.isNotNull(), F.concat_ws("_", sex, iq))
    label = F.when(nan_to_null("age") >= ADULT_AGE, 1).otherwise(0)
    return cohort.select(stratum.alias("stratum"), "subject_id", label.cast("int").alias("label"), *SCORES, *carry).where(
        F.col("stratum").isNotNull()
    )


def sex_strata(cohort: DataFrame, fiq_median: float, carry: Sequence[str] = ()) -> DataFrame:
    """Age-band by IQ-half strata (age 18 and median IQ dropped) with the male
    label."""
    fiq = F.col("fiq")
    iq = F.when(fiq > fiq_median, "high").when(fiq < fiq_median, "low")
    band = age_band_strict()
    stratum = F.when(band.isNotNull() & iq.isNotNull() & F.col("sex").isin(1, 2), F.concat_ws("_", band, iq))
    label = recode("sex", {1: 1, 2: 0}, otherwise=F.lit(None)).cast("int")
    return cohort.select(stratum.alias("stratum"), "subject_id", label.alias("label"), *SCORES, *carry).where(
        F.col("stratum").isNotNull()
    )


def iq_strata(cohort: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Sex by age-band groups labelled high IQ at the group's own median."""
    grouped = cohort.select(
        "subject_id", sex_name().alias("sex"), age_band_strict().alias("age_band"), "fiq", *SCORES, *carry
    ).where(F.col("sex").isNotNull() & F.col("age_band").isNotNull())
    split = prepare.median_split_by(grouped, "fiq", ["sex", "age_band"], out="label")
    return split.select(
        F.concat_ws("_", "sex", "age_band").alias("stratum"), "subject_id", F.col("label").cast("int"), *SCORES, *carry
    )


class Contrast:
    """One contrast over one participant table. Each stage is computed on
    first use and reused by the later ones."""

    def __init__(self, spark: SparkSession, data_dir: str, preset: Preset, replicates: int = REPLICATES):
        self.spark = spark
        self.data_dir = data_dir
        self.preset = preset
        self.replicates = replicates

    @cached_property
    def cohort(self) -> DataFrame:
        return load_cohort(self.spark, self.data_dir)

    @cached_property
    def fiq_median(self) -> float | None:
        return prepare.quantile_value(self.cohort, "fiq", 0.5)

    @cached_property
    def strata(self) -> DataFrame:
        """(stratum, subject_id, label, scores...) of every member."""
        if self.preset.name == "age":
            return age_strata(self.cohort, self.fiq_median)
        if self.preset.name == "sex":
            return sex_strata(self.cohort, self.fiq_median)
        return iq_strata(self.cohort)

    @cached_property
    def class_balance(self) -> DataFrame:
        return summarize.class_balance(self.strata, "label", BY)

    @cached_property
    def plan(self) -> DataFrame:
        """Per stratum: the balancing action (or, without balancing, 'keep' for
        two-class strata and 'single_class' otherwise) and the sample size."""
        p = self.preset
        if p.majority is not None:
            plan = resample.balance_plan(self.strata, "label", BY, p.majority, 3.0, p.min_minority)
            return plan.persist(StorageLevel.MEMORY_AND_DISK)
        cb = self.class_balance
        return cb.select(
            "stratum",
            F.col("n_label1").alias("n_majority"),
            F.col("n_label0").alias("n_minority"),
            F.lit(None).cast("double").alias("ratio"),
            F.when(F.col("n_classes") >= 2, "keep").otherwise("single_class").alias("action"),
            F.when(F.col("n_classes") >= 2, F.col("n_label0") + F.col("n_label1")).otherwise(0).cast("long").alias("n_after"),
        ).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def sample(self) -> DataFrame:
        """(stratum, subject_id, label, weight): the balanced sample, or every
        member of a two-class stratum when there is no balancing."""
        p = self.preset
        if p.majority is not None:
            bal = resample.balance(
                self.strata, self.plan, "subject_id", "label", BY, p.majority, seed=p.seed,
                purpose=f"{p.name}:balance", carry=SCORES,
            )
        else:
            keep = self.plan.where(F.col("action") == "keep").select("stratum")
            bal = self.strata.join(F.broadcast(keep), "stratum").select(
                "stratum", "subject_id", "label", *SCORES, F.lit(1).cast("long").alias("weight")
            )
        return reliable_checkpoint(bal)

    @cached_property
    def alike(self) -> DataFrame:
        """The sample with all rows alike in label and scores as one weighted row.
        Fits and their bootstrap work on these: the score ranges bound their
        number, however large the cohort."""
        rows = self.sample.groupBy(*BY, "label", *SCORES).agg(F.sum("weight").alias("weight"))
        return reliable_checkpoint(rows.withColumn("key", F.xxhash64("label", *SCORES)))

    @cached_property
    def point_rows(self) -> DataFrame:
        """``alike`` with scores z-scored inside each stratum's sample."""
        return prepare.standardize_by(self.alike, SCORES, BY, weight="weight").persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def point_models(self) -> DataFrame:
        models = fit_logistic(self.point_rows, list(SCORES), "label", by=BY, c=1.0, weight="weight")
        return models.persist()

    @cached_property
    def point_predictions(self) -> DataFrame:
        return predict(self.point_rows, self.point_models, list(SCORES), BY).select(
            "stratum", "label", "prediction", "margin", "weight"
        )

    @cached_property
    def train_accuracy(self) -> DataFrame:
        return evaluate.accuracy(self.point_predictions, BY)

    @cached_property
    def replicates_table(self) -> DataFrame:
        """(stratum, replicate, subject_id, label, weight). Draws are the same each time
        they are made, so these many rows are never kept, only made when read."""
        p = self.preset
        if p.redraw_one_class:
            return resample.bootstrap_two_class(
                self.sample, "subject_id", "label", BY, self.replicates, seed=p.seed, purpose=f"{p.name}:boot", weight="weight",
            )
        return resample.bootstrap(
            self.sample, "subject_id", BY, self.replicates, seed=p.seed, purpose=f"{p.name}:boot", weight="weight", carry=["label"],
        )

    @cached_property
    def bootstrap(self) -> Replicates:
        """The replicates of ``alike``, as weights of its rows."""
        p = self.preset
        return draw_replicates(
            self.alike, "key", SCORES, "label", BY, self.replicates, seed=p.seed, purpose=f"{p.name}:boot",
            two_classes=p.redraw_one_class,
        )

    @cached_property
    def bootstrap_models(self) -> DataFrame:
        # Replicates start from their stratum's point fit: the same unique
        # optimum (the L2 objective is strictly convex), in fewer passes.
        return fit_replicates(self.bootstrap, self.point_models, c=1.0).persist()

    @cached_property
    def bootstrap_accuracy(self) -> DataFrame:
        return replicate_accuracy(self.bootstrap, self.bootstrap_models)

    @cached_property
    def intervals(self) -> DataFrame:
        return inference.coefficient_intervals(self.bootstrap_models, list(SCORES), BY)

    @cached_property
    def error_bars(self) -> DataFrame:
        return inference.error_bars(inference.coefficient_terms(self.point_models, list(SCORES), BY), self.intervals, BY)

    @cached_property
    def salient(self) -> DataFrame:
        return inference.salient_features(self.error_bars, BY)

    @cached_property
    def confusion(self) -> DataFrame:
        return evaluate.confusion_counts(self.point_predictions, BY)

    @cached_property
    def summary(self) -> DataFrame:
        return evaluate.stratum_summary(self.plan, self.train_accuracy, BY)

    def release(self) -> None:
        """Free the cached stages; results still read later compute them anew."""
        for stage in vars(self).values():
            if isinstance(stage, DataFrame):
                stage.unpersist()
            elif isinstance(stage, Replicates):
                stage.rows.unpersist()


def _tag(df: DataFrame, contrast: str) -> DataFrame:
    return df.select(F.lit(contrast).alias("contrast"), *df.columns)


def contrast_strata_rows(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    return Contrast(spark, data_dir, preset).strata.select("stratum", "subject_id", "label")


def run_contrast(spark: SparkSession, data_dir: str, preset: Preset, output: str | None = None) -> DataFrame:
    """The whole contrast. Returns one row per stratum and score: the stratum's
    status and training accuracy, the point coefficient, its 90% bootstrap
    interval, error bars and salience, and the stratum's confusion counts
    (``n_01``: true class 0 predicted as 1). With ``output``, also writes every stage
    (plan, point fits, bootstrap fits, intervals, salience, confusion, summary)
    there, partitioned by stratum."""
    c = Contrast(spark, data_dir, preset)
    cell = lambda a, b: F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("n"))).alias(f"n_{a}{b}")
    cells = c.confusion.groupBy(*BY).agg(cell(0, 0), cell(0, 1), cell(1, 0), cell(1, 1))
    report = c.summary.join(c.salient, BY, "left").join(cells, BY, "left")
    report = reliable_checkpoint(report)
    if output:
        stages = {
            "plan": c.plan,
            "point_fits": point_fit_table(c),
            "bootstrap_fits": bootstrap_fit_table(c),
            "intervals": c.intervals,
            "salient": c.salient,
            "confusion": evaluate.confusion_percent(c.confusion, BY),
            "summary": c.summary,
        }
        for name, df in stages.items():
            df.write.mode("overwrite").partitionBy("stratum").parquet(f"{output}/{name}")
    c.release()
    return _tag(report, preset.name)


def point_fit_table(c: Contrast) -> DataFrame:
    """One row per fitted stratum and term (six scores, then the intercept)."""
    terms = inference.coefficient_terms(c.point_models, list(SCORES), BY, include_intercept=True)
    acc = c.train_accuracy.select("stratum", F.col("accuracy").alias("train_accuracy"))
    models = c.point_models.select("stratum", F.col("n").alias("n_weighted"), "iterations", "converged")
    return terms.join(models, BY).join(acc, BY)


def bootstrap_fit_table(c: Contrast) -> DataFrame:
    """One row per stratum and replicate: coefficients, intercept, in-sample
    accuracy and convergence."""
    m = c.bootstrap_models.select(
        "stratum",
        "replicate",
        *[F.col("coef")[i].alias(f"coef_{s}") for i, s in enumerate(SCORES)],
        "intercept",
        F.col("n").alias("n_weighted"),
        "converged",
    )
    return m.join(c.bootstrap_accuracy.select("stratum", "replicate", "accuracy"), ["stratum", "replicate"])


def contrast_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and percents of every fitted stratum model of the three
    contrasts, true class by predicted class."""
    parts = [_tag(evaluate.confusion_percent(Contrast(spark, data_dir, p).confusion, BY), p.name) for p in PRESETS.values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def age_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_contrast(spark, data_dir, AGE)


def sex_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_contrast(spark, data_dir, SEX)


def iq_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_contrast(spark, data_dir, IQ)


def age_contrast_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    return contrast_strata_rows(spark, data_dir, AGE)


def sex_contrast_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    return contrast_strata_rows(spark, data_dir, SEX)


def age_contrast_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Contrast(spark, data_dir, AGE).class_balance.select("stratum", "n_label0", "n_label1", "ratio", "n_classes")


def age_balance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return Contrast(spark, data_dir, AGE).plan


def sex_balance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return Contrast(spark, data_dir, SEX).plan


def balanced_age_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return Contrast(spark, data_dir, AGE).sample.select("stratum", "subject_id", "label", "weight")


def balanced_sex_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return Contrast(spark, data_dir, SEX).sample.select("stratum", "subject_id", "label", "weight")


def age_bootstrap_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicates drawn without regard to class, so one may hold a single class."""
    any_class = replace(AGE, redraw_one_class=False)
    return Contrast(spark, data_dir, any_class).replicates_table.select("stratum", "replicate", "subject_id", "label", "weight")


def iq_bootstrap_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Contrast(spark, data_dir, IQ).replicates_table.select("stratum", "replicate", "subject_id", "label", "weight")


def stratum_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each age-contrast stratum numbered 0..n-1 by subject id."""
    rows = Contrast(spark, data_dir, AGE).strata.select("stratum", "subject_id")
    return resample.dense_index(rows, "subject_id", BY, out="pos", n_out="n").select("stratum", "subject_id", "pos", "n")


def contrast_stratum_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and label counts per stratum for the age, sex and IQ contrasts,
    from one shared cohort scan per contrast."""
    parts = []
    for preset in (AGE, SEX, IQ):
        s = Contrast(spark, data_dir, preset).strata
        agg = s.groupBy("stratum").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("label") == 0).alias("n_label0"),
            F.count_if(F.col("label") == 1).alias("n_label1"),
        )
        parts.append(_tag(agg, preset.name))
    return prepare.union_samples(*parts)


def standardize_within_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six scores z-scored inside each age-contrast stratum."""
    s = Contrast(spark, data_dir, AGE).strata
    z = prepare.standardize_by(s, SCORES, BY)
    return z.select("stratum", "subject_id", *[F.col(c).alias(f"z_{c}") for c in SCORES])


def stratum_point_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag(point_fit_table(Contrast(spark, data_dir, AGE)), "age")


def bootstrap_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag(bootstrap_fit_table(Contrast(spark, data_dir, AGE)), "age")


def coefficient_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag(Contrast(spark, data_dir, AGE).intervals, "age")


def coefficient_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag(Contrast(spark, data_dir, AGE).error_bars, "age")


def salient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag(Contrast(spark, data_dir, AGE).salient, "age")


def stratum_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, balanced size and truncated training accuracy of every stratum
    of all three contrasts (point fits only; no bootstrap needed)."""
    return prepare.union_samples(
        *[_tag(Contrast(spark, data_dir, p).summary, p.name) for p in (AGE, SEX, IQ)]
    )


# DuckDB statements of what some of the queries above return, over views named
# after the tables. Tests compare each query with its statement.


_FIQ_MEDIAN_CTE = ", m AS (SELECT quantile_cont(fiq, 0.5) AS m FROM cohort WHERE fiq IS NOT NULL)"

AGE_STRATA_CTE = (
    COHORT_CTE + _FIQ_MEDIAN_CTE + ", strata AS (SELECT CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END || '_' || "
    "CASE WHEN fiq >= m THEN 'high' ELSE 'low' END AS stratum, subject_id, CASE WHEN age >= 18 THEN 1 ELSE 0 END AS label "
    "FROM cohort, m WHERE sex IN (1, 2) AND fiq IS NOT NULL)"
)

SEX_STRATA_CTE = (
    COHORT_CTE + _FIQ_MEDIAN_CTE + ", strata AS (SELECT CASE WHEN age > 18 THEN 'adult' ELSE 'minor' END || '_' || "
    "CASE WHEN fiq > m THEN 'high' ELSE 'low' END AS stratum, subject_id, CASE WHEN sex = 1 THEN 1 ELSE 0 END AS label "
    "FROM cohort, m WHERE sex IN (1, 2) AND fiq IS NOT NULL AND fiq <> m AND age <> 18)"
)

IQ_STRATA_CTE = (
    COHORT_CTE + ", g AS (SELECT subject_id, fiq, CASE sex WHEN 1 THEN 'male' ELSE 'female' END || '_' || "
    "CASE WHEN age > 18 THEN 'adult' ELSE 'minor' END AS stratum FROM cohort "
    "WHERE sex IN (1, 2) AND age <> 18 AND fiq IS NOT NULL), "
    "strata AS (SELECT stratum, subject_id, CASE WHEN fiq >= quantile_cont(fiq, 0.5) OVER (PARTITION BY stratum) "
    "THEN 1 ELSE 0 END AS label FROM g)"
)

AGE_CONTRAST_STRATA_SQL = AGE_STRATA_CTE + " SELECT * FROM strata"
SEX_CONTRAST_STRATA_SQL = SEX_STRATA_CTE + " SELECT * FROM strata"

AGE_CONTRAST_CLASS_BALANCE_SQL = (
    AGE_STRATA_CTE + " SELECT stratum, count(*) FILTER (WHERE label = 0) AS n_label0, count(*) FILTER (WHERE label = 1) AS n_label1, "
    "CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN NULL ELSE (count(*) FILTER (WHERE label = 0))::DOUBLE / "
    "count(*) FILTER (WHERE label = 1) END AS ratio, count(DISTINCT label)::INT AS n_classes FROM strata GROUP BY stratum"
)


def _plan_sql(strata_cte: str, majority: int, min_minority: int) -> str:
    minority = 1 - majority
    return (
        strata_cte
        + f", c AS (SELECT stratum, count(*) FILTER (WHERE label = {majority}) AS n_majority, "
        f"count(*) FILTER (WHERE label = {minority}) AS n_minority FROM strata GROUP BY stratum), "
        "a AS (SELECT *, CASE WHEN n_minority = 0 THEN NULL ELSE n_majority::DOUBLE / n_minority END AS ratio FROM c) "
        "SELECT stratum, n_majority, n_minority, ratio, CASE WHEN n_minority = 0 THEN 'skip' WHEN ratio <= 3 THEN 'upsample' "
        f"WHEN n_minority >= {min_minority} THEN 'downsample' ELSE 'skip' END AS action, "
        f"CASE WHEN n_minority = 0 THEN 0 WHEN ratio <= 3 THEN 2 * n_majority WHEN n_minority >= {min_minority} "
        "THEN 2 * n_minority ELSE 0 END AS n_after FROM a"
    )


AGE_BALANCE_PLAN_SQL = _plan_sql(AGE_STRATA_CTE, 0, 10)
SEX_BALANCE_PLAN_SQL = _plan_sql(SEX_STRATA_CTE, 1, 7)

CONTRAST_STRATUM_SIZES_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({cte} SELECT '{name}' AS contrast, stratum, count(*) AS n, count(*) FILTER (WHERE label = 0) AS n_label0, "
    "count(*) FILTER (WHERE label = 1) AS n_label1 FROM strata GROUP BY stratum)"
    for name, cte in (("age", AGE_STRATA_CTE), ("sex", SEX_STRATA_CTE), ("iq", IQ_STRATA_CTE))
)

STRATUM_POSITIONS_SQL = (
    AGE_STRATA_CTE + " SELECT stratum, subject_id, row_number() OVER (PARTITION BY stratum ORDER BY subject_id) - 1 AS pos, "
    "count(*) OVER (PARTITION BY stratum) AS n FROM strata"
)

STANDARDIZE_WITHIN_STRATA_SQL = (
    AGE_STRATA_CTE.replace("AS label FROM cohort, m", "AS label, " + ", ".join(SCORES) + " FROM cohort, m")
    + " SELECT stratum, subject_id, "
    + ", ".join(
        f"CASE WHEN stddev_pop({s}) OVER w = 0 THEN 0.0 ELSE ({s} - avg({s}) OVER w) / stddev_pop({s}) OVER w END AS z_{s}"
        for s in SCORES
    )
    + " FROM strata WINDOW w AS (PARTITION BY stratum)"
)
