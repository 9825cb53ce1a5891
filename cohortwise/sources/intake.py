"""Intake of delivered spreadsheet batches: header validation, cleaning,
quarantine, reconciliation and the merge into the participant table.

Rows arrive already mapped to names, one row per sheet row, with identical
repeats. A batch is accepted only when its header names each expected column
exactly once; rows of unknown or malformed batches and rows without a subject
id go to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.columns import clean_to_range, nan_to_null
from cohortwise.operators.util import join_small
from cohortwise.schema import INTAKE_HEADER_FIELDS, SCORE_RANGES, SCORES, SEX_CODES

VALUE_COLUMNS = (*SCORES, "sex", "age", "fiq")


def header_ok(header: str | Column = "header") -> Column:
    """True when the trimmed, lower-cased header cells contain every expected
    field exactly once."""
    h = F.col(header) if isinstance(header, str) else header

    def is_field(name: str):
        return lambda cell: F.lower(F.trim(cell)) == F.lit(name)

    checks = [F.size(F.filter(h, is_field(f))) == 1 for f in INTAKE_HEADER_FIELDS]
    out = F.coalesce(checks[0], F.lit(False))
    for c in checks[1:]:
        out = out & F.coalesce(c, F.lit(False))
    return out & h.isNotNull()


def clean_values(df: DataFrame) -> DataFrame:
    """Scores NaN or out of range become NULL, IQ NaN becomes NULL, and sex
    codes other than 1 and 2 become NULL. Other columns are unchanged."""
    cols = []
    for c in df.columns:
        if c in SCORE_RANGES:
            cols.append(clean_to_range(c, *SCORE_RANGES[c]).alias(c))
        elif c == "fiq":
            cols.append(nan_to_null("fiq").alias("fiq"))
        elif c == "sex":
            cols.append(F.when(F.col("sex").isin(*SEX_CODES), F.col("sex")).cast("int").alias("sex"))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def classify_rows(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Every distinct (batch_id, row_index) of the intake rows with the batch's
    site, its header verdict and a ``reason`` (NULL when accepted).

    Identical repeats share their key, so dropping duplicates on the key keeps
    one copy; the shuffle is on the full key, so a bulk batch is spread over
    many tasks. The batch table is joined broadcast when its size allows.
    """
    b = batches.select("batch_id", F.col("site_code").alias("_site"), header_ok("header").alias("_header_ok"))
    distinct = rows.dropDuplicates(["batch_id", "row_index"])
    j = join_small(distinct, b, on=["batch_id"], how="left")
    reason = (
        F.when(F.col("_header_ok").isNull(), "unknown_batch")
        .when(~F.col("_header_ok"), "bad_header")
        .when(F.col("subject_id").isNull(), "no_subject_id")
    )
    return j.withColumn("reason", reason)


def load(batches: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean intake table and the quarantine table."""
    classified = classify_rows(batches, rows)
    clean = clean_values(
        classified.where(F.col("reason").isNull()).select(
            "batch_id", "row_index", "subject_id", F.col("_site").alias("site_code"),
            *VALUE_COLUMNS, "assessed_at", "loaded_at",
        )
    )
    rejects = classified.where(F.col("reason").isNotNull()).select("batch_id", "row_index", "subject_id", "reason")
    return clean, rejects


def reconcile(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Per delivered batch: rows read (repeats included), distinct rows,
    duplicates, header verdict, accepted rows and whether the declared count
    matches the distinct rows received. Batches with no rows get zeros."""
    stats = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("row_index").alias("rows_distinct"),
        F.count_distinct(F.when(F.col("subject_id").isNotNull(), F.col("row_index"))).alias("_with_id"),
    )
    b = batches.select("batch_id", "site_code", "declared_rows", header_ok("header").alias("header_ok"))
    j = b.join(stats, "batch_id", "left")
    read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("rows_distinct"), F.lit(0)).cast("long")
    accepted = F.when(F.col("header_ok"), F.coalesce(F.col("_with_id"), F.lit(0))).otherwise(0).cast("long")
    return j.select(
        "batch_id", "site_code", "declared_rows",
        read.alias("rows_read"), distinct.alias("rows_distinct"), (read - distinct).alias("duplicate_rows"),
        "header_ok", accepted.alias("rows_accepted"),
        (F.col("declared_rows").cast("long") == distinct).alias("count_matches"),
    )


def conflicts(clean: DataFrame) -> DataFrame:
    """Subjects whose accepted rows report at least two distinct score sets
    (NULLs compare equal), with row and version counts and the assessment
    time range."""
    scores = F.struct(*[F.col(s) for s in SCORES])
    agg = clean.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(scores).alias("n_versions"),
        F.min("assessed_at").alias("first_assessed"),
        F.max("assessed_at").alias("last_assessed"),
    )
    return agg.where(F.col("n_versions") >= 2)


# Merge ------------------------------------------------------------------

MERGED_COLUMNS = ("subject_id", "site_code", *SCORES, "sex", "age", "fiq", "assessed_at", "notes")
_RANK_FIELDS = ("assessed_at", "_src", "_loaded_at", "_batch_id", "_row_index")
_VALUE_FIELDS = ("site_code", *SCORES, "sex", "age", "fiq")


def participant_candidates(participants: DataFrame) -> DataFrame:
    """Participant rows as merge candidates: cleaned values, source rank 0."""
    p = clean_values(participants.select("subject_id", "site_code", *VALUE_COLUMNS, "assessed_at", "notes"))
    return p.select(
        "subject_id", "assessed_at", F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("_loaded_at"), F.lit(None).cast("long").alias("_batch_id"),
        F.lit(None).cast("int").alias("_row_index"), *_VALUE_FIELDS, "notes",
    )


def intake_candidates(clean: DataFrame) -> DataFrame:
    """Clean intake rows as merge candidates: source rank 1, no notes."""
    return clean.select(
        "subject_id", "assessed_at", F.lit(1).alias("_src"), F.col("loaded_at").alias("_loaded_at"),
        F.col("batch_id").alias("_batch_id"), F.col("row_index").alias("_row_index"), *_VALUE_FIELDS,
        F.lit(None).cast("string").alias("notes"),
    )


def merge_candidates(candidates: DataFrame) -> DataFrame:
    """One row per subject: the candidate with the latest assessment, ties to
    intake over the participant table, then later load time, larger batch id,
    larger row index. Notes come from the participant row whatever wins (intake
    candidates carry none, and a merged table carries its participant notes).

    This is one grouped ``max`` over a struct ordered by the ranking fields:
    associative, commutative and idempotent, so merging batches one by one in
    any order, or the same batch twice, gives the same table. Partial
    aggregation runs before the shuffle, so a subject reported many times
    costs one row per task.
    """
    best = F.max(F.struct(*[F.col(c) for c in _RANK_FIELDS], *[F.col(c) for c in _VALUE_FIELDS]))
    notes = F.max("notes")
    agg = candidates.groupBy("subject_id").agg(best.alias("_w"), notes.alias("notes"))
    return agg.select(
        "subject_id", *[F.col(f"_w.{c}").alias(c) for c in _RANK_FIELDS], *[F.col(f"_w.{c}").alias(c) for c in _VALUE_FIELDS],
        "notes",
    )


def merge_history(candidates: DataFrame) -> DataFrame:
    """One row per subject and assessment time: of candidates for the same
    assessment, the one that ``merge_candidates`` would keep. A grouped ``max``
    as well, so batches can be merged one by one, in any order or twice."""
    best = F.max(F.struct(*_RANK_FIELDS[1:], *_VALUE_FIELDS)).alias("_w")
    return candidates.groupBy("subject_id", "assessed_at").agg(best).select("subject_id", "assessed_at", "_w.*")


def merged_view(state: DataFrame) -> DataFrame:
    """The merged participant table without its ranking columns."""
    return state.select(*MERGED_COLUMNS)
