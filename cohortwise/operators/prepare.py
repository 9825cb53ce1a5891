"""Feature preparation: cohort selection, recoding, scaling, thresholds and strata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.columns import all_true, in_range, nan_to_null
from cohortwise.operators.selection import percentiles
from cohortwise.operators.util import join_small
from cohortwise.schema import SCORE_RANGES, SCORES


def select_cohort(
    df: DataFrame,
    id_col: str = "subject_id",
    ranges: Mapping[str, tuple[float, float]] = SCORE_RANGES,
    features: Sequence[str] = SCORES,
    keep: Sequence[str] = ("sex", "age", "fiq"),
) -> DataFrame:
    """The analysable cohort: rows whose features are all present, not NaN and
    within range, with the features in analysis order.

    ``fiq`` (and any kept double column) has NaN turned into NULL; other kept
    columns are copied as they are.
    """
    valid = all_true(in_range(f, *ranges[f]) for f in features)
    kept = []
    for c in keep:
        dtype = dict(df.dtypes)[c]
        kept.append(nan_to_null(c).alias(c) if dtype in ("double", "float") else F.col(c))
    return df.where(valid).select(F.col(id_col), *[F.col(f) for f in features], *kept)


def column_stats(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature, in one aggregate."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = df.agg(*aggs).collect()[0]
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}


def zscore(c: str | Column, mean: float | Column, sd: float | Column) -> Column:
    """(x - mean) / sd, with 0 for a constant column."""
    c = F.col(c) if isinstance(c, str) else c
    mean = F.lit(mean) if not isinstance(mean, Column) else mean
    sd = F.lit(sd) if not isinstance(sd, Column) else sd
    return F.when(sd.isNull() | (sd <= 0), F.lit(0.0)).otherwise((c - mean) / sd)


def standardize(
    df: DataFrame,
    features: Sequence[str],
    prefix: str = "z_",
    keep: Sequence[str] | None = None,
    stats: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Whole-table z-scores with the population deviation (divisor n).

    The statistics are one small aggregate; they enter the plan as constants,
    so the scaling itself is a projection with no join. ``keep`` lists the
    columns carried alongside (default: every non-feature column).
    """
    stats = stats or column_stats(df, features)
    if keep is None:
        keep = [c for c in df.columns if c not in features]
    return df.select(
        *[F.col(c) for c in keep],
        *[zscore(f, *stats[f]).alias(f"{prefix}{f}") for f in features],
    )


def standardize_by(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    weight: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Z-scores refitted inside every group, with row weights counting as
    repeated rows. Features are replaced in place (or added with ``prefix``).

    One grouped aggregate computes weighted sums; the per-group table (one row
    per group) is joined back, broadcast when its size allows.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    aggs = [F.sum(w).alias("_sw")]
    for f in features:
        aggs += [F.sum(w * F.col(f)).alias(f"_s1_{f}"), F.sum(w * F.col(f) * F.col(f)).alias(f"_s2_{f}")]
    stats = df.groupBy(*by).agg(*aggs)
    cols = [F.col(c) for c in by]
    for f in features:
        mean = F.col(f"_s1_{f}") / F.col("_sw")
        # (sw * s2 - s1^2) / sw^2 is exact for whole-number scores.
        var = (F.col("_sw") * F.col(f"_s2_{f}") - F.col(f"_s1_{f}") * F.col(f"_s1_{f}")) / (
            F.col("_sw") * F.col("_sw")
        )
        cols += [mean.alias(f"_mean_{f}"), F.sqrt(F.greatest(var, F.lit(0.0))).alias(f"_sd_{f}")]
    stats = stats.select(*cols)
    joined = join_small(df, stats, on=list(by))
    out = []
    for c in df.columns:
        if c in features:
            z = zscore(F.col(c), F.col(f"_mean_{c}"), F.col(f"_sd_{c}"))
            if prefix:
                out += [F.col(c), z.alias(f"{prefix}{c}")]
            else:
                out.append(z.alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def quantile_value(df: DataFrame, col: str, p: float) -> float | None:
    """Exact interpolated quantile at position ``p (n - 1)`` of the non-NULL values."""
    row = percentiles(df, col, [p]).first()
    return row["q"][0] if row and row["q"] else None


def median_split(
    df: DataFrame,
    col: str,
    out: str = "high",
    ties: str = "high",
    median: float | None = None,
    median_col: str | None = None,
) -> DataFrame:
    """High/low at the whole-table median of ``col``.

    ``ties="high"`` counts rows equal to the median as high; ``ties="drop"``
    drops them. Missing values drop out. The median is computed once and enters
    the plan as a constant.
    """
    x = nan_to_null(col)
    m = quantile_value(df.select(x.alias(col)), col, 0.5) if median is None else median
    if m is None:  # no values, so no halves
        none = df.where(F.lit(False)).withColumn(out, F.lit(None).cast("int"))
        return none.withColumn(median_col, F.lit(None).cast("double")) if median_col else none
    if ties == "high":
        flag = F.when(x >= m, 1).when(x < m, 0)
    elif ties == "drop":
        flag = F.when(x > m, 1).when(x < m, 0)
    else:
        raise ValueError(f"ties must be 'high' or 'drop', not {ties!r}")
    res = df.withColumn(out, flag.cast("int")).where(F.col(out).isNotNull())
    if median_col:
        res = res.withColumn(median_col, F.lit(float(m)))
    return res


def median_split_by(
    df: DataFrame,
    col: str,
    by: Sequence[str],
    out: str = "high",
    median_col: str = "group_median",
) -> DataFrame:
    """High/low at each group's own median of ``col``; ties count high and
    missing values drop out. One grouped aggregate joined back on the keys."""
    x = nan_to_null(col)
    base = df.withColumn(col, x).where(F.col(col).isNotNull())
    medians = percentiles(base, col, [0.5], by).select(*by, F.col("q")[0].alias(median_col))
    joined = join_small(base, medians, on=list(by))
    return joined.withColumn(out, (F.col(col) >= F.col(median_col)).cast("int"))


def composite_score(
    df: DataFrame, features: Sequence[str], id_col: str = "subject_id"
) -> DataFrame:
    """Row sum of the raw features, then its whole-table z-score."""
    summed = df.select(F.col(id_col), sum_columns(features).alias("raw_sum"))
    stats = column_stats(summed, ["raw_sum"])
    return summed.withColumn("composite_z", zscore("raw_sum", *stats["raw_sum"]))


def sum_columns(features: Sequence[str]) -> Column:
    total = None
    for f in features:
        total = F.col(f) if total is None else total + F.col(f)
    return total


def severity_label(
    df: DataFrame, features: Sequence[str], id_col: str = "subject_id", q: float = 0.5
) -> DataFrame:
    """1 when the raw feature sum is at or above its quantile ``q`` (the median
    by default). Raw sums are compared, so ties stay exact; z-scoring the sum
    would keep the same order."""
    summed = df.select(F.col(id_col), sum_columns(features).alias("raw_sum"))
    m = quantile_value(summed, "raw_sum", q)
    return summed.select(
        F.col(id_col),
        F.col("raw_sum"),
        F.lit(m).cast("double").alias("sum_median"),
        (F.col("raw_sum") >= F.lit(m)).cast("int").alias("severity"),
    )


def attach(df: DataFrame, other: DataFrame, id_col: str = "subject_id") -> DataFrame:
    """Put the columns of ``other`` beside ``df`` by id (left join)."""
    return df.join(other, on=id_col, how="left")


def union_samples(*dfs: DataFrame) -> DataFrame:
    """Recombine samples, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
