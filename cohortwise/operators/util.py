"""Small helpers for joining against tables whose size is checked first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a per-group or per-model table may have to be shipped
# to every task as a broadcast. Above it the join shuffles like any other.
BROADCAST_ROW_LIMIT = 200_000


def localize(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Return ``small`` as an in-memory relation when it has at most ``max_rows``
    rows, else unchanged. The flag says which happened."""
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return small, False
    spark = small.sparkSession
    return spark.createDataFrame(rows, small.schema), True


def spread(df: DataFrame) -> DataFrame:
    """Give an input that iterative jobs will scan many times at least one
    partition per core, so every pass uses the whole cluster. Inputs that are
    already split that finely are left alone (no extra shuffle)."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with a table that is usually small: broadcast it when its row
    count is within ``max_rows``, otherwise leave the strategy to the planner."""
    local, fits = localize(small, max_rows)
    return big.join(F.broadcast(local) if fits else local, on=on, how=how)
