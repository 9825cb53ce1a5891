"""Whole-cohort models of adulthood from the six standardized scores, and
their evaluation: predictions, accuracy, confusion and class recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.functions.columns import binarize
from cohortwise.operators import evaluate
from cohortwise.operators.logistic import fit_logistic, predict
from cohortwise.plans.cohort import Z_SCORES, standardized_cohort
from cohortwise.schema import ADULT_AGE, SCORES

ADULT_C = 1.0
ADULT_SPARSE_C = 0.5


def adult_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort z-scores with label 1 for age >= 18 (rows without an age drop)."""
    z = standardized_cohort(spark, data_dir)
    return z.withColumn("label", binarize("age", ADULT_AGE)).where(F.col("label").isNotNull())


def term_table(spark: SparkSession, models: DataFrame, names=SCORES) -> DataFrame:
    """One row per term of a single model: the features in order, then the
    intercept."""
    (m,) = models.select("coef", "intercept").collect()
    rows = [(n, float(v) + 0.0) for n, v in zip(names, m["coef"])] + [("intercept", float(m["intercept"]) + 0.0)]
    return spark.createDataFrame(rows, T.StructType([T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType())]))


def adult_model(spark: SparkSession, data_dir: str, penalty: str = "l2", c: float = ADULT_C) -> tuple[DataFrame, DataFrame]:
    rows = adult_rows(spark, data_dir)
    models = fit_logistic(rows, list(Z_SCORES), "label", c=c, penalty=penalty)
    return rows, models


def adult_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalized logistic model of adulthood, C = 1, intercept penalized."""
    _, models = adult_model(spark, data_dir)
    return term_table(spark, models)


def adult_sparse_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-penalized model of adulthood, C = 0.5, exact zeros."""
    _, models = adult_model(spark, data_dir, penalty="l1", c=ADULT_SPARSE_C)
    return term_table(spark, models)


def adult_prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, models = adult_model(spark, data_dir)
    return predict(rows, models, list(Z_SCORES)).select("subject_id", "label", "margin", "prediction")


def adult_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return adult_prediction_rows(spark, data_dir)


def adult_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.accuracy(adult_prediction_rows(spark, data_dir), weight=None)


def adult_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion_counts(adult_prediction_rows(spark, data_dir), weight=None)


def adult_confusion_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion_percent(adult_confusion(spark, data_dir))


def adult_sensitivity_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.sensitivity_specificity(adult_prediction_rows(spark, data_dir), positive=0, weight=None)
