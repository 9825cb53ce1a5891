"""Evaluation of predictions: accuracy, confusion counts and percents,
sensitivity and specificity, and the per-stratum summary. Every measure honours
a ``weight`` column (a row of weight w counts w times) when one is present."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.columns import safe_ratio


def _w(df: DataFrame, weight: str | None):
    if weight and weight in df.columns:
        return F.col(weight).cast("long")
    return F.lit(1).cast("long")


def accuracy(pred: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction", weight: str | None = "weight") -> DataFrame:
    """Share of correct predictions: n, n_correct, accuracy and the accuracy
    truncated to a whole percent."""
    w = _w(pred, weight)
    out = pred.groupBy(*by).agg(
        F.sum(w).alias("n"), F.sum(F.when(F.col(label) == F.col(prediction), w).otherwise(0)).alias("n_correct")
    )
    acc = safe_ratio("n_correct", "n")
    return out.select(*by, "n", "n_correct", acc.alias("accuracy"), F.floor(acc * 100).cast("int").alias("accuracy_pct"))


_CELLS = ((0, 0), (0, 1), (1, 0), (1, 1))


def confusion_counts(pred: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction", weight: str | None = "weight") -> DataFrame:
    """Two-by-two counts, true class by predicted class, with 0 for an empty
    cell: one conditional-sum aggregate, then the four cells as rows."""
    w = _w(pred, weight)
    aggs = [
        F.sum(F.when((F.col(label) == a) & (F.col(prediction) == b), w).otherwise(0)).alias(f"c{a}{b}")
        for a, b in _CELLS
    ]
    wide = pred.groupBy(*by).agg(*aggs)
    cells = F.explode(
        F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{a}{b}").alias("n")) for a, b in _CELLS])
    )
    return wide.select(*by, cells.alias("_c")).select(*by, "_c.label", "_c.prediction", F.col("_c.n").cast("long").alias("n"))


def confusion_percent(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each cell as a percent of its true-class row, rounded half up to two
    places; NULL when the row is empty."""
    w = Window.partitionBy(*by, "label")
    out = counts.withColumn("row_total", F.sum("n").over(w))
    pct = F.round(F.try_divide(F.col("n").cast("double") * 100.0, F.col("row_total").cast("double")), 2)
    return out.select(*by, "label", "prediction", "n", "row_total", pct.alias("pct"))


def sensitivity_specificity(pred: DataFrame, by: Sequence[str] = (), positive: int = 0, label: str = "label", prediction: str = "prediction", weight: str | None = "weight") -> DataFrame:
    """Recall of the positive class (class 0 by default) and of the other
    class; each NULL when its class is empty."""
    w = _w(pred, weight)
    neg = 1 - positive
    y, p = F.col(label), F.col(prediction)
    out = pred.groupBy(*by).agg(
        F.sum(F.when(y == 0, w).otherwise(0)).alias("n_label0"),
        F.sum(F.when(y == 1, w).otherwise(0)).alias("n_label1"),
        F.sum(F.when((y == positive) & (p == positive), w).otherwise(0)).alias("_tp"),
        F.sum(F.when((y == neg) & (p == neg), w).otherwise(0)).alias("_tn"),
    )
    n_pos = F.col("n_label0") if positive == 0 else F.col("n_label1")
    n_neg = F.col("n_label1") if positive == 0 else F.col("n_label0")
    return out.select(
        *by,
        F.col("n_label0").cast("long").alias("n_label0"),
        F.col("n_label1").cast("long").alias("n_label1"),
        safe_ratio("_tp", n_pos).alias("sensitivity"),
        safe_ratio("_tn", n_neg).alias("specificity"),
    )


def stratum_summary(plan: DataFrame, acc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per stratum: status, balanced size and training accuracy truncated to a
    whole percent, or 'not enough data' with both class counts."""
    j = plan.join(acc.select(*by, "accuracy", "accuracy_pct"), list(by), "left")
    fitted = F.col("accuracy").isNotNull()
    message = F.when(
        fitted, F.format_string("%d%% accuracy, n = %d", F.col("accuracy_pct"), F.col("n_after"))
    ).otherwise(
        F.format_string("not enough data (%d / %d)", F.col("n_majority"), F.col("n_minority"))
    )
    return j.select(
        *by,
        F.when(fitted, "fitted").otherwise(F.col("action")).alias("status"),
        "action",
        "n_majority",
        "n_minority",
        "n_after",
        "accuracy",
        "accuracy_pct",
        message.alias("message"),
    )
