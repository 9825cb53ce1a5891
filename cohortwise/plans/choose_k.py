"""Choosing the number of subtypes: a k-means sweep over k = 1..6 on the
standardized scores and about two dozen validity indices, each proposing one
of the candidates k = 2..5, decided by a majority vote."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.operators import pairwise, validity
from cohortwise.operators.kmeans import kmeans_many
from cohortwise.operators.util import spread
from cohortwise.plans.cohort import Z_SCORES, standardized_cohort
from cohortwise.plans.subtypes import labelled, report_from, scaled_cohort
from cohortwise.session import reliable_checkpoint

SWEEP_KS = (1, 2, 3, 4, 5, 6)
CANDIDATES = (2, 3, 4, 5)
SEED = 42

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("index", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("proposed", T.BooleanType()),
    ]
)


def _f(v):
    return None if v is None else float(v)


class Sweep:
    """The sweep over one cohort; every stage is computed once. An empty cohort has no
    index values, and so no votes.

    Members with the same scores are one row with their number ``n``. The score ranges
    bound the number of such rows, so only the first pass grows with the cohort."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def points(self) -> DataFrame:
        members = standardized_cohort(self.spark, self.data_dir).groupBy(*Z_SCORES)
        return spread(reliable_checkpoint(members.agg(F.min("subject_id").alias("subject_id"), F.count("*").alias("n"))))

    @cached_property
    def solutions(self):
        return kmeans_many(self.points, list(Z_SCORES), SWEEP_KS, id_col="subject_id", seed=SEED, weight="n")

    @property
    def empty(self) -> bool:
        return not self.solutions[1].sizes.any()

    @cached_property
    def labelled(self) -> DataFrame:
        return validity.label_columns(self.points, Z_SCORES, self.solutions).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def stats(self):
        return validity.scatter_stats(self.labelled, Z_SCORES, SWEEP_KS, "n")

    @cached_property
    def scatter(self):
        return [] if self.empty else validity.scatter_indices(self.stats, len(Z_SCORES), CANDIDATES)

    @cached_property
    def centroid(self):
        return [] if self.empty else validity.centroid_indices(self.labelled, Z_SCORES, self.solutions, self.stats, CANDIDATES, "n")

    @cached_property
    def pairwise(self):
        return [] if self.empty else pairwise.pairwise_indices(self.labelled, Z_SCORES, SWEEP_KS, CANDIDATES, weight="n")

    @cached_property
    def split(self):
        return [] if self.empty else validity.split_indices(self.labelled, Z_SCORES, self.stats, CANDIDATES, "n")


def _rows(spark, rows) -> DataFrame:
    return spark.createDataFrame([(n, int(k), _f(v), bool(p)) for n, k, v, p in rows], INDEX_SCHEMA)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    sw = Sweep(spark, data_dir)
    rows = [(k, int(s.sizes.sum()), float(s.within_ss)) for k, s in sorted(sw.solutions.items())]
    return spark.createDataFrame(rows, "k int, n bigint, within_ss double")


def calinski_harabasz_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    sw = Sweep(spark, data_dir)
    rows = [(k, _f(v), bool(p)) for n, k, v, p in sw.scatter if n == "calinski_harabasz"]
    return spark.createDataFrame(rows, "k int, ch double, proposed boolean")


def scatter_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, Sweep(spark, data_dir).scatter)


def centroid_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, Sweep(spark, data_dir).centroid)


def pairwise_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette, Dunn, C-index, McClain-Rao, point-biserial and Frey on the
    distances between all members. ``error`` is how far a value can be from the exact
    one: 0 for small cohorts, null where nothing is known."""
    rows = [(n, int(k), _f(v), _f(e), bool(p)) for n, k, v, e, p in Sweep(spark, data_dir).pairwise]
    return spark.createDataFrame(rows, "index string, k int, value double, error double, proposed boolean")


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette over all members, proven to within 0.01. No member is left
    out, so ``sampled`` is always false."""
    rows = [(int(k), _f(v), False) for n, k, v, *_ in Sweep(spark, data_dir).pairwise if n == "silhouette"]
    return spark.createDataFrame(rows, "k int, silhouette double, sampled boolean")


def split_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Sweep(spark, data_dir).split
    return spark.createDataFrame(
        [(n, int(k), _f(v), _f(c), bool(p)) for n, k, v, c, p in rows],
        "index string, k int, value double, reference double, proposed boolean",
    )


def cluster_count_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per candidate k over all indices; the winner has the most votes, ties to
    the smaller k."""
    return spark.createDataFrame(_votes(Sweep(spark, data_dir)), "k int, votes int, indices string, chosen boolean")


def voted_subtype_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtype report at the number of subtypes that wins the vote."""
    sw = Sweep(spark, data_dir)
    k = next(k for k, _, _, chosen in _votes(sw) if chosen)
    raw = labelled(scaled_cohort(spark, data_dir), sw.solutions[k])
    return report_from(raw).select(F.lit(k).alias("k"), "*")


def _votes(sw: Sweep) -> list[tuple[int, int, str, bool]]:
    proposals = [
        (n, k)
        for n, k, _v, p in [*sw.scatter, *sw.centroid]
        if p
    ] + [(n, k) for n, k, _v, _c, p in [*sw.pairwise, *sw.split] if p]
    return validity.vote(proposals, CANDIDATES)
