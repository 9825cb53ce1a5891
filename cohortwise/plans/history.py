"""Following subjects over time: every assessment as a dated version, and the
subtypes of new and reassessed subjects under a model fitted before."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.operators import prepare
from cohortwise.operators.kmeans import kmeans_many, nearest_center_expr, squared_distance_expr
from cohortwise.operators.util import join_small
from cohortwise.plans.cohort import Z_SCORES, load_cohort
from cohortwise.plans.intake import PARTICIPANT_MERGE_SQL, clean_intake
from cohortwise.plans.subtypes import SEED, SUBTYPE_K
from cohortwise.schema import SCORES
from cohortwise.session import scratch_path
from cohortwise.sources import bucketed, intake
from cohortwise.sources.tables import read_table


def run_assessment_history(
    spark: SparkSession,
    participants: DataFrame,
    clean: DataFrame,
    table_root: str,
    run_id: str | None = None,
    n_buckets: int = bucketed.N_BUCKETS,
) -> DataFrame:
    """Add the clean intake's assessments to the history table at ``table_root``
    (starting from ``participants`` when it is empty) and return its state. Late
    assessments take their place between the versions already there."""
    bucketed.upsert(
        intake.intake_candidates(clean).drop("notes"),
        table_root,
        "subject_id",
        intake.merge_history,
        n_buckets,
        run_id or f"r{uuid.uuid4().hex}",
        initial=intake.participant_candidates(participants).drop("notes"),
    )
    schema = intake.merge_history(intake.participant_candidates(participants)).schema
    state = bucketed.read_buckets(spark, table_root, schema)
    return state if state is not None else spark.createDataFrame([], schema)


def versions(state: DataFrame, batches: DataFrame) -> DataFrame:
    """A history state as numbered versions, each valid until the next, with the
    delivered file and sheet row it came from."""
    files = batches.groupBy("batch_id").agg(F.min("file_name").alias("file_name"))
    rows = state.withColumnsRenamed({"_batch_id": "batch_id", "_row_index": "row_index"})
    by_time = Window.partitionBy("subject_id").orderBy("assessed_at")
    following = F.lead("assessed_at").over(by_time)
    numbered = rows.select(
        "subject_id", "assessed_at", F.row_number().over(by_time).alias("version"), following.alias("valid_to"),
        F.lead(F.lit(True), 1, False).over(by_time).alias("_more"), "site_code", *SCORES, "sex", "age", "fiq",
        "batch_id", "row_index",
    )
    return join_small(numbered, files, on=["batch_id"], how="left").select(
        "subject_id", "assessed_at", "version", "valid_to", (~F.col("_more")).alias("is_current"), "site_code", *SCORES,
        "sex", "age", "fiq", "batch_id", "row_index", "file_name",
    )


def assessment_history(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Every assessment of every subject, from the participant table and the
    clean intake."""
    state = run_assessment_history(
        spark, read_table(spark, data_dir, "participants"), clean_intake(spark, data_dir),
        table_root or scratch_path(spark, "history"),
    )
    return versions(state, read_table(spark, data_dir, "intake_batches"))


def save_subtype_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the subtypes on the participant table and save the model: one row per
    score with its mean, deviation and coordinate in every centroid."""
    cohort = load_cohort(spark, data_dir)
    stats = prepare.column_stats(cohort, SCORES)
    points = prepare.standardize(cohort, SCORES, keep=["subject_id"], stats=stats)
    centers = kmeans_many(points, list(Z_SCORES), [SUBTYPE_K], id_col="subject_id", seed=SEED)[SUBTYPE_K].centers
    rows = [(s, *stats[s], centers[:, i].tolist()) for i, s in enumerate(SCORES)]
    spark.createDataFrame(rows, "feature string, mean double, deviation double, centers array<double>").coalesce(1).write.parquet(path)


def place(rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` with all six scores, with the saved model's nearest subtype
    (``cluster``, ties to the lower number) and the ``distance`` to it."""
    model = {r.feature: r for r in rows.sparkSession.read.parquet(model_path).collect()}
    centers = np.array([model[s].centers for s in SCORES]).T
    stats = {s: (model[s].mean, model[s].deviation) for s in SCORES}
    z = prepare.standardize(rows.dropna(subset=list(SCORES)), SCORES, stats=stats)
    nearest = F.least(*(squared_distance_expr(Z_SCORES, c) for c in centers))
    return z.withColumns({"cluster": nearest_center_expr(Z_SCORES, centers), "distance": F.sqrt(nearest)}).drop(*Z_SCORES)


def merged_cohort_subtypes(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Everyone in the merged participant table in the subtypes already found,
    beside the subtype their earlier row had. The model is read back from where
    it was saved and not fitted again."""
    model_path = model_path or scratch_path(spark, "subtype_model")
    save_subtype_model(spark, data_dir, model_path)
    participants = intake.participant_candidates(read_table(spark, data_dir, "participants"))
    merged = intake.merge_candidates(participants.unionByName(intake.intake_candidates(clean_intake(spark, data_dir))))
    now = place(merged.select("subject_id", "_src", *SCORES), model_path)
    before = place(participants.select("subject_id", *SCORES), model_path).select("subject_id", F.col("cluster").alias("cluster_before"))
    known = participants.select("subject_id", F.lit(None).cast("int").alias("cluster_before")).union(before)
    known = known.groupBy("subject_id").agg(F.min("cluster_before").alias("cluster_before"), F.lit(True).alias("_known"))
    status = F.when(F.col("_known").isNull(), "new").when(F.col("_src") == 1, "reassessed").otherwise("kept")
    return prepare.attach(now, known).select("subject_id", status.alias("status"), "cluster_before", "cluster", "distance")


# A DuckDB statement of the history, over views named after the tables.

_CANDIDATES_CTE = PARTICIPANT_MERGE_SQL[: PARTICIPANT_MERGE_SQL.index(", w AS (")]

ASSESSMENT_HISTORY_SQL = (
    f"{_CANDIDATES_CTE}, d AS (SELECT *, row_number() OVER (PARTITION BY subject_id, assessed_at ORDER BY src DESC, "
    "loaded_at DESC NULLS LAST, batch_id DESC NULLS LAST, row_index DESC NULLS LAST) AS rk FROM cand) "
    "SELECT subject_id, assessed_at, row_number() OVER w AS version, lead(assessed_at) OVER w AS valid_to, "
    "lead(assessed_at) OVER w IS NULL AS is_current, d.site_code, " + ", ".join(SCORES) + ", sex, age, fiq, "
    "d.batch_id, row_index, file_name FROM d LEFT JOIN intake_batches b ON d.batch_id = b.batch_id WHERE rk = 1 "
    "WINDOW w AS (PARTITION BY subject_id ORDER BY assessed_at)"
)
