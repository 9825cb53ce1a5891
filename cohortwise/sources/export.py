"""Exports: several result tables that readers see together or not at all.

Each run writes its tables to a new folder, ``<path>/run=<id>/<table>``. Only when
all are complete does one row in ``<path>/finished`` name that folder, and readers
follow the last such row. An export that stops halfway, or is still running, thus
leaves the one before it readable as a whole. Earlier runs stay on disk; whoever
owns the folder may delete those that nobody reads any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.sources.tables import path_exists

_FINISHED_SCHEMA = "seq long, run string, tables array<string>"


class Export:
    """One run of an export, used as ``with Export(spark, path) as out``. The
    tables become visible when the block ends without an error."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.run, self.tables = uuid.uuid4().hex, []

    def write(self, name: str, table: DataFrame, partition_by: Sequence[str] = ("stratum",)) -> None:
        """Write one table, partitioned by ``partition_by``. A table without a
        ``stratum`` column gets the stratum 'all'."""
        out = table if "stratum" in table.columns else table.withColumn("stratum", F.lit("all"))
        out.write.partitionBy(*partition_by).parquet(f"{self.path}/run={self.run}/{name}")
        self.tables.append(name)

    def __enter__(self) -> Export:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is None:
            last = _finished(self.spark, self.path)
            row = (last.seq + 1 if last else 0, self.run, self.tables)
            # One file, so the row appears at once.
            self.spark.createDataFrame([row], _FINISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/finished")


def _finished(spark: SparkSession, path: str):
    """The row of the last finished run, or None."""
    log = f"{path.rstrip('/')}/finished"
    if not path_exists(spark, log):
        return None
    return spark.read.schema(_FINISHED_SCHEMA).parquet(log).orderBy(F.desc("seq"), F.desc("run")).first()


def read_result(spark: SparkSession, path: str, name: str, schema: str | None = None) -> DataFrame:
    """A table of the last finished export, with its partition columns. With a
    ``schema``, partition values keep its types instead of being guessed."""
    last = _finished(spark, path)
    if last is None or name not in last.tables:
        raise ValueError(f"no finished export under {path} holds {name}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path.rstrip('/')}/run={last.run}/{name}")


def export_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Rows per (analysis, stratum) of the last finished export."""
    last = _finished(spark, path)
    out = spark.createDataFrame([], "analysis string, stratum string, n_rows long")
    for name in last.tables if last else []:
        rows = read_result(spark, path, name).groupBy(F.col("stratum").cast("string").alias("stratum")).agg(F.count(F.lit(1)).alias("n_rows"))
        out = out.unionByName(rows.withColumn("analysis", F.lit(name.removeprefix("analysis="))))
    return out
