"""Sparse severity analysis: which scores, and in what order, predict high
severity (raw score sum at or above its median) as the L1 penalty weakens.

The regularization path fits 25 penalty values on 100 stratified 90% training
sets: 2,500 models. They are fitted together: members with equal scores are one
row that knows how many of them each split holds out, so a model sees exactly its
training rows without the data being copied per split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.operators import prepare, resample
from cohortwise.operators.logistic import fit_logistic
from cohortwise.operators.split_fits import fit_splits
from cohortwise.operators.util import spread
from cohortwise.plans.cohort import Z_SCORES, load_cohort
from cohortwise.schema import SCORES
from cohortwise.session import reliable_checkpoint

GRID_START = -3.5
GRID_STOP = 1.0
GRID_STEPS = 25
SPLITS = 100
TEST_SIZE = 0.1
SEED = 0


def log_grid(start: float = GRID_START, stop: float = GRID_STOP, steps: int = GRID_STEPS) -> list[float]:
    """Penalty values 10^(start + step (stop - start) / (steps - 1)), both ends
    included."""
    width = (stop - start) / (steps - 1)
    return [10.0 ** (start + width * s) for s in range(steps)]


def severity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort z-scores with the severity label, from one projection: the
    means, deviations and the median raw sum are computed first and enter as
    constants."""
    cohort = load_cohort(spark, data_dir)
    raw_sum = prepare.sum_columns(SCORES)
    stats = prepare.column_stats(cohort.withColumn("raw_sum", raw_sum), [*SCORES])
    median = prepare.quantile_value(cohort.select(raw_sum.alias("raw_sum")), "raw_sum", 0.5)
    return cohort.select(
        "subject_id",
        *[prepare.zscore(s, *stats[s]).alias(z) for s, z in zip(SCORES, Z_SCORES)],
        (raw_sum >= F.lit(median)).cast("int").alias("severity"),
    )


def alike(rows: DataFrame, *by: str) -> DataFrame:
    """Rows equal in label and scores as one row with their count ``n``. The score
    ranges bound the number of such rows, however large the cohort."""
    return rows.groupBy(*by, "severity", *Z_SCORES).agg(F.count("*").alias("n"))


def severity_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 independent stratified 90/10 splits by severity class."""
    rows = severity_rows(spark, data_dir).select("subject_id", "severity")
    return resample.stratified_splits(rows, "subject_id", "severity", SPLITS, TEST_SIZE, seed=SEED)


def _long_coefficients(models: DataFrame, keys) -> DataFrame:
    names = F.array(*[F.lit(s) for s in SCORES])
    return models.select(*keys, "c", F.posexplode("coef").alias("_i", "coef")).select(
        *keys, "c", F.element_at(names, F.col("_i") + 1).alias("feature"), "coef"
    )


def severity_lasso_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One L1 fit of severity per grid value over the whole cohort, with its
    in-sample accuracy. The 25 models share one pass per round."""
    rows = reliable_checkpoint(alike(severity_rows(spark, data_dir)))
    models = fit_logistic(rows, list(Z_SCORES), "severity", c=log_grid(), weight="n", penalty="l1")
    acc = _accuracy_by_step(rows, models)
    out = _long_coefficients(models, ["step"]).join(acc, "step")
    return out.select("step", "c", "feature", "coef", "accuracy")


def _accuracy_by_step(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Share of members whose prediction (margin > 0) equals the label, for every
    model of a single-group fit. The models (one per grid step) enter as
    constants, so all steps are scored in one aggregate over one scan."""
    spark = rows.sparkSession
    fitted = sorted(models.select("step", "coef", "intercept").collect(), key=lambda r: r["step"])
    aggs = []
    for m in fitted:
        margin = F.lit(float(m["intercept"]))
        for f, w in zip(Z_SCORES, m["coef"]):
            margin = margin + F.lit(float(w)) * F.col(f)
        correct = ((margin > 0).cast("int") == F.col("severity")).cast("double")
        aggs.append((F.sum(correct * F.col("n")) / F.sum("n")).alias(f"a{m['step']}"))
    (row,) = rows.agg(*aggs).collect()
    # Without members there is no accuracy.
    return spark.createDataFrame([(m["step"], row[f"a{m['step']}"]) for m in fitted], "step int, accuracy double")


def entry_groups(path: DataFrame, value: str = "coef", acc: str = "accuracy") -> DataFrame:
    """Order in which features enter as the penalty weakens.

    ``path`` holds ``(step, c, feature, value, acc)``. A feature enters at the
    first step where its value is not 0; features entering together share a
    group, numbered 1, 2, ... by step. ``n_nonzero`` counts the features
    non-zero at the entry step (not cumulatively). Features that never enter
    have NULL in the other columns.
    """
    nz = F.col(value) != 0
    entry = path.groupBy("feature").agg(F.min(F.when(nz, F.col("step"))).alias("entry_step"))
    per_step = path.groupBy("step").agg(
        F.first("c").alias("c"), F.first(acc).alias("accuracy"), F.count_if(nz).alias("n_nonzero")
    )
    j = entry.join(per_step, entry["entry_step"] == per_step["step"], "left")
    grp = F.dense_rank().over(Window.orderBy(F.col("entry_step").asc_nulls_last()))
    j = j.withColumn("group", F.when(F.col("entry_step").isNotNull(), grp))
    return j.select(
        "feature",
        F.col("entry_step").cast("int").alias("entry_step"),
        F.col("group").cast("int").alias("group"),
        "c",
        "accuracy",
        F.col("n_nonzero").cast("long").alias("n_nonzero"),
    )


def severity_entry_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return entry_groups(severity_lasso_grid(spark, data_dir))


def importance_matrix(path: DataFrame, value: str = "coef", steps: int = GRID_STEPS) -> DataFrame:
    """Feature by step table of coefficients, steps as columns s00, s01, ..."""
    wide = path.groupBy("feature").pivot("step", list(range(steps))).agg(F.first(value))
    return wide.select("feature", *[F.col(str(s)).alias(f"s{s:02d}") for s in range(steps)])


def severity_importance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance_matrix(severity_lasso_grid(spark, data_dir))


def regularization_path(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """L1 fits for every (split, grid value), their mean coefficients and mean
    held-out accuracy per grid value. Returns the per-step path and the model
    table."""
    rows = severity_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    counted = resample.held_out_counts(rows, "subject_id", "severity", Z_SCORES, SPLITS, TEST_SIZE, seed=SEED)
    counted = spread(reliable_checkpoint(counted)).persist(StorageLevel.MEMORY_AND_DISK)
    rows.unpersist()
    whole = fit_logistic(counted, list(Z_SCORES), "severity", c=log_grid(), weight="n", penalty="l1")
    models, held_out = fit_splits(counted, list(Z_SCORES), "severity", SPLITS, whole)
    counted.unpersist()
    acc = held_out.groupBy("step").agg(F.avg("accuracy").alias("mean_accuracy"))
    coefs = _long_coefficients(models, ["split", "step"])
    mean = coefs.groupBy("step", "c", "feature").agg(F.avg("coef").alias("mean_coef"))
    path = mean.join(acc, "step").select("step", "c", "feature", "mean_coef", "mean_accuracy")
    return path, models


def severity_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    path, _ = regularization_path(spark, data_dir)
    return path


def severity_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end sparse severity analysis: the mean path per grid step and
    feature beside the feature's entry group on that path (mean coefficient
    first non-zero) and how many splits' fits kept it."""
    path, models = regularization_path(spark, data_dir)
    path = path.persist()
    groups = entry_groups(path, value="mean_coef", acc="mean_accuracy").select(
        "feature", "entry_step", F.col("group").alias("entry_group")
    )
    kept = _long_coefficients(models, ["split", "step"]).groupBy("step", "feature").agg(
        F.count_if(F.col("coef") != 0).alias("n_splits_nonzero")
    )
    return path.join(groups, "feature").join(kept, ["step", "feature"]).select(
        "step", "c", "feature", "mean_coef", "mean_accuracy", "n_splits_nonzero", "entry_step", "entry_group"
    )
