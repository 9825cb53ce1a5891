"""Exact percentiles by distributed selection.

``percentile`` keeps all distinct values of a group in one task. That suits scores and
ages, but not a column where every value differs. Groups with more than ``MOST_VALUES``
distinct values are therefore searched: each pass cuts the range that holds a wanted
rank at ``CUTS`` splitters, counts the rows between them and goes on in the part with
the rank, until few enough values are left to be ranked in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.session import reliable_checkpoint

MOST_VALUES = 100_000
CUTS = 64


def percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), most_values: int = MOST_VALUES) -> DataFrame:
    """(by..., n, q) per group: the number of values and an array of percentiles,
    interpolated at position ``p (n - 1)``. Null values don't count; a group of
    nothing else has n = 0 and null."""
    by, ps = list(by), F.array(*[F.lit(float(p)) for p in probs])
    counts = df.groupBy(*by, F.col(value).cast("double").alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    # There are at most rows / most_values such groups.
    large = counts.groupBy(*by).agg(F.count("_x").alias("_kinds"), F.sum(F.when(F.col("_x").isNotNull(), F.col("_n"))).alias("_total")).where(F.col("_kinds") > most_values).collect()
    n = F.coalesce(F.sum(F.when(F.col("_x").isNotNull(), F.col("_n"))), F.lit(0)).alias("n")
    whole = lambda part: part.groupBy(*by).agg(n, F.percentile(F.col("_x"), ps, F.col("_n")).alias("q"))
    if not large:
        return whole(counts)
    spark = df.sparkSession
    counts = reliable_checkpoint(counts)
    keys = T.StructType([df.schema[b] for b in by] + [T.StructField("_g", T.IntegerType())])
    groups = spark.createDataFrame([(*(r[b] for b in by), g) for g, r in enumerate(large)], keys)
    same = F.lit(True)
    for b in by:
        same = same & counts[b].eqNullSafe(groups[b])
    rows = counts.where("_x IS NOT NULL").join(F.broadcast(groups), same).select("_g", "_x", "_n")
    places = [[p * (r["_total"] - 1) for p in probs] for r in large]
    ranks = {(g, rank) for g, ps_ in enumerate(places) for at in ps_ for rank in (math.floor(at), math.ceil(at))}
    found = _values_at(rows, sorted(ranks), most_values)
    out = []
    for g, r in enumerate(large):
        ends = [(found[g, math.floor(at)], found[g, math.ceil(at)], at % 1) for at in places[g]]
        out.append((*(r[b] for b in by), r["_total"], [a if a == b else a * (1 - part) + b * part for a, b, part in ends]))
    schema = T.StructType(keys.fields[:-1] + [T.StructField("n", T.LongType()), T.StructField("q", T.ArrayType(T.DoubleType()))])
    searched = spark.createDataFrame(out, schema)
    return whole(counts.join(F.broadcast(groups), same, "left_anti")).unionByName(searched) if by else searched


def _values_at(rows: DataFrame, ranks: list[tuple[int, int]], most_values: int) -> dict[tuple[int, int], float]:
    """The value at each (group, rank from 0) of weighted distinct values."""
    spark, infinity = rows.sparkSession, float("inf")
    # Values above ``lo`` and up to ``hi``, with ``below`` rows before them.
    open_, found = {key: (-infinity, infinity, 0) for key in ranks}, {}
    while open_:
        table = spark.createDataFrame([(g, rank, *ends) for (g, rank), ends in open_.items()], "_g int, rank long, lo double, hi double, below long")
        inside = rows.join(F.broadcast(table), "_g").where("(_x > lo OR lo = double('-inf')) AND (_x <= hi OR hi = double('inf'))")
        steps = F.array(*[F.lit(i / CUTS) for i in range(1, CUTS)])
        splits = inside.groupBy("_g", "rank").agg(F.count(F.lit(1)).alias("kinds"), F.percentile_approx("_x", steps, 100 * CUTS).alias("cuts")).collect()
        few = [(r["_g"], r["rank"]) for r in splits if r["kinds"] <= most_values]
        if few:
            chosen = spark.createDataFrame(few, "_g int, rank long")
            upto = F.sum("_n").over(Window.partitionBy("_g", "rank").orderBy("_x")) + F.col("below")
            ranked = inside.join(F.broadcast(chosen), ["_g", "rank"]).withColumn("upto", upto)
            for r in ranked.where("upto > rank").groupBy("_g", "rank").agg(F.min("_x").alias("x")).collect():
                found[r["_g"], r["rank"]] = r["x"]
        many = [(r["_g"], r["rank"], sorted(set(r["cuts"]))) for r in splits if r["kinds"] > most_values]
        after = {}
        if many:
            cuts = spark.createDataFrame(many, "_g int, rank long, cuts array<double>")
            part = F.size(F.filter("cuts", lambda c: c < F.col("_x")))
            sums = inside.join(F.broadcast(cuts), ["_g", "rank"]).groupBy("_g", "rank", part.alias("part")).agg(F.sum("_n").alias("n")).collect()
            sizes = {(r["_g"], r["rank"], r["part"]): r["n"] for r in sums}
            for g, rank, ends in many:
                lo, hi, below = open_[g, rank]
                edges = [lo, *ends, hi]
                for k in range(len(edges) - 1):
                    n = sizes.get((g, rank, k), 0)
                    if below + n > rank:
                        after[g, rank] = (edges[k], edges[k + 1], below)
                        break
                    below += n
        open_ = after
    return found
