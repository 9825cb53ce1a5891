"""Grouped summaries: sizes, descriptive statistics, value counts, quantiles,
class balance and data-quality counts. All are single grouped aggregates with
map-side partial aggregation, so a hot group never lands whole on one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.columns import nan_to_null, safe_ratio
from cohortwise.operators.selection import percentiles


def describe_by(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group and variable, over non-NULL values: count, mean, sample
    deviation (NULL below two values), min, interpolated quartiles and max.

    The variables are unpivoted into rows first, so one aggregate serves all of
    them. Quartiles are exact for any number of distinct values.
    """
    long = df.select(
        *[F.col(b) for b in by],
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("variable"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in cols])
        ).alias("_v"),
    ).select(*by, "_v.variable", "_v.value")
    v = F.col("value")
    quartiles = percentiles(long, "value", (0.25, 0.5, 0.75), [*by, "variable"]).alias("_q")
    stats = long.groupBy(*by, "variable").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ).alias("_s")
    same = reduce(and_, (F.col(f"_s.{b}").eqNullSafe(F.col(f"_q.{b}")) for b in [*by, "variable"]))
    return stats.join(quartiles, same).select(
        *[F.col(f"_s.{c}") for c in [*by, "variable", "count", "mean", "sd", "min"]],
        *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))], "_s.max",
    )


def value_counts(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Distinct values with their counts in each group."""
    return df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))


def quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Percentiles of each column, one row per (group, column).

    Exact mode interpolates at position ``p (n - 1)``; with ``approx_accuracy``
    the bounded-memory sketch of ``percentile_approx`` is used instead, whose
    rank error is at most ``1 / approx_accuracy``. ``probs`` maps output column
    names to probabilities. ``n`` counts the non-NULL values.
    """
    long = df.select(
        *[F.col(b) for b in by],
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_v"),
    ).select(*by, "_v.feature", "_v.value")
    v = F.col("value")
    names = list(probs)
    if approx_accuracy:
        ps = F.array(*[F.lit(float(probs[k])) for k in names])
        found = long.groupBy(*by, "feature").agg(F.count(v).alias("n"), F.percentile_approx(v, ps, approx_accuracy).alias("q"))
    else:
        found = percentiles(long, "value", [probs[k] for k in names], [*by, "feature"])
    return found.select(*by, "feature", "n", *[F.col("q")[i].alias(k) for i, k in enumerate(names)])


def class_balance(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Rows per class, their ratio (class 0 over class 1, NULL without class-1
    rows) and the number of distinct classes, per group."""
    y = F.col(label)
    return df.groupBy(*by).agg(
        F.count_if(y == 0).alias("n_label0"),
        F.count_if(y == 1).alias("n_label1"),
        F.count_distinct(y).cast("int").alias("n_classes"),
    ).withColumn("ratio", safe_ratio("n_label0", "n_label1"))


def validation_counts(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    codes: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Per measured column: rows, NULLs, NaNs, out-of-range values and valid
    values; the four counts add up to the row count. ``ranges`` holds numeric
    columns with inclusive bounds, ``codes`` integer columns with valid sets.

    All counts come from one aggregate over one scan.
    """
    codes = codes or {}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c, (lo, hi) in ranges.items():
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__null"),
            F.count_if(F.isnan(x)).alias(f"{c}__nan"),
            F.count_if(x.isNotNull() & ~F.isnan(x) & ((x < lo) | (x > hi))).alias(f"{c}__oor"),
        ]
    for c, valid in codes.items():
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__null"),
            F.lit(0).cast("long").alias(f"{c}__nan"),
            F.count_if(x.isNotNull() & ~x.isin(*valid)).alias(f"{c}__oor"),
        ]
    wide = df.agg(*aggs)
    names = list(ranges) + list(codes)
    long = wide.select(
        F.col("_n").alias("n_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__null").alias("n_null"),
                        F.col(f"{c}__nan").alias("n_nan"),
                        F.col(f"{c}__oor").alias("n_out_of_range"),
                    )
                    for c in names
                ]
            )
        ).alias("_c"),
    )
    return long.select(
        "_c.column_name",
        "n_rows",
        "_c.n_null",
        "_c.n_nan",
        "_c.n_out_of_range",
        (F.col("n_rows") - F.col("_c.n_null") - F.col("_c.n_nan") - F.col("_c.n_out_of_range")).alias("n_valid"),
    )
