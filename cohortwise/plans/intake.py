"""Intake jobs: load delivered batches into a clean table with a quarantine,
reconcile batch counts, find conflicting reports, and merge the clean intake
into the participant table, in batch or as a stream.

The load is incremental and restartable. Each run processes only rows that no
earlier run settled, writes its clean and quarantine rows to folders of its own,
and then appends its run id to the log. Readers follow the log, so a run that
stops part-way leaves no visible rows and its rows are simply processed again by
the next run: nothing is lost or repeated. Rows of a batch not yet known are
quarantined but stay open, and load once its record arrives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.schema import INTAKE_HEADER_FIELDS, INTAKE_ROWS, SCORES
from cohortwise.session import reliable_checkpoint, scratch_path
from cohortwise.sources import bucketed, intake
from cohortwise.sources.bucketed import N_BUCKETS
from cohortwise.operators.util import join_small
from cohortwise.sources.tables import is_folder, path_exists, read_table, table_path

CLEAN_COLUMNS = (
    "batch_id", "row_index", "subject_id", "site_code", *SCORES, "sex", "age", "fiq", "assessed_at", "loaded_at",
)

ROW_KEY = ["batch_id", "row_index"]
#: Whether a row's verdict is final.
SETTLED = "coalesce(reason <> 'unknown_batch', true)"


def _commit_log(output: str) -> str:
    return f"{output.rstrip('/')}/_commits"


def committed_runs(spark: SparkSession, output: str) -> DataFrame | None:
    log = _commit_log(output)
    return spark.read.parquet(log) if path_exists(spark, log) else None


def run_intake_load(spark: SparkSession, batches: DataFrame, rows: DataFrame, output: str) -> str | None:
    """Load every intake row not settled before into ``output``: clean rows
    under ``clean/``, rejected rows with their reason under ``quarantine/``. Rows
    may come in any number of deliveries of their batch. Returns the run id, or
    None when nothing was new."""
    classified = intake.classify_rows(batches, rows)
    settled = _settled_rows(spark, output)
    if settled is not None:
        classified = classified.join(settled, ROW_KEY, "left_anti")
        waiting = _runs_part(spark, output, "quarantine").where(f"NOT {SETTLED}").select(*ROW_KEY).distinct()
        still = classified.where(f"NOT {SETTLED}").join(waiting, ROW_KEY, "left_semi").select(*ROW_KEY)
        classified = classified.join(still, ROW_KEY, "left_anti")
    classified = reliable_checkpoint(classified)
    if classified.isEmpty():
        return None
    run = uuid.uuid4().hex
    clean = intake.clean_values(
        classified.where(F.col("reason").isNull()).select(
            "batch_id", "row_index", "subject_id", F.col("_site").alias("site_code"),
            *intake.VALUE_COLUMNS, "assessed_at", "loaded_at",
        )
    ).select(*CLEAN_COLUMNS)
    rejects = classified.where(F.col("reason").isNotNull()).select("batch_id", "row_index", "subject_id", "reason")
    clean.write.mode("overwrite").parquet(f"{output}/clean/run={run}")
    rejects.write.mode("overwrite").parquet(f"{output}/quarantine/run={run}")
    # One file: the commit is all or nothing.
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(_commit_log(output))
    return run


def _runs_part(spark: SparkSession, output: str, part: str) -> DataFrame | None:
    """All committed rows of ``clean`` or ``quarantine``."""
    log = committed_runs(spark, output)
    runs = sorted({r["run"] for r in log.select("run").distinct().collect()}) if log is not None else []
    paths = [f"{output}/{part}/run={r}" for r in runs if path_exists(spark, f"{output}/{part}/run={r}")]
    if not paths:
        return None
    return spark.read.option("basePath", f"{output}/{part}").parquet(*paths).drop("run")


def _settled_rows(spark: SparkSession, output: str) -> DataFrame | None:
    """Keys of all rows that are loaded or rejected for good."""
    clean, rejects = _runs_part(spark, output, "clean"), _runs_part(spark, output, "quarantine")
    if clean is None or rejects is None:
        return None
    return clean.select(*ROW_KEY).union(rejects.where(SETTLED).select(*ROW_KEY))


def read_loaded(spark: SparkSession, output: str, part: str) -> DataFrame:
    """The committed rows of ``clean`` or ``quarantine``: only folders of runs
    recorded in the commit log are read. A row that was quarantined while its
    batch was unknown leaves the quarantine once it is settled."""
    found = _runs_part(spark, output, part)
    if found is None or part == "clean":
        return found
    waiting = found.where(f"NOT {SETTLED}").join(_settled_rows(spark, output), ROW_KEY, "left_anti")
    return found.where(SETTLED).unionByName(waiting)


def load_job(spark: SparkSession, data_dir: str, output: str | None = None) -> str:
    output = output or scratch_path(spark, "intake")
    run_intake_load(spark, read_table(spark, data_dir, "intake_batches"), read_table(spark, data_dir, "intake_rows"), output)
    return output


def intake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean intake rows: well-formed batches, a subject id, repeats once."""
    out = load_job(spark, data_dir)
    df = read_loaded(spark, out, "clean")
    return df.select(*CLEAN_COLUMNS) if df is not None else _empty_clean(spark)


def intake_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: rows the load rejects, with the reason."""
    out = load_job(spark, data_dir)
    df = read_loaded(spark, out, "quarantine")
    if df is None:
        return spark.createDataFrame([], "batch_id bigint, row_index int, subject_id bigint, reason string")
    return df.select("batch_id", "row_index", "subject_id", "reason")


def _empty_clean(spark: SparkSession) -> DataFrame:
    schema = intake.clean_values(spark.createDataFrame([], INTAKE_ROWS)).schema
    return spark.createDataFrame([], schema).withColumn("site_code", F.lit(None).cast("string")).select(*CLEAN_COLUMNS)


def clean_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean intake rows computed directly (no tables written)."""
    clean, _ = intake.load(read_table(spark, data_dir, "intake_batches"), read_table(spark, data_dir, "intake_rows"))
    return clean


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.reconcile(read_table(spark, data_dir, "intake_batches"), read_table(spark, data_dir, "intake_rows"))


def intake_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.conflicts(clean_intake(spark, data_dir)).select(
        "subject_id", "n_rows", "n_versions", "first_assessed", "last_assessed"
    )


def intake_site_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending site: delivered rows (copies once), how many were loaded
    before their assessment date, and the median, 95th percentile and maximum
    of whole days from assessment to load, to find sites that send late.

    Days are whole numbers, so each site's exact percentile keeps one count
    per distinct day value, merged across tasks before the shuffle; a site
    sending a large share of the rows costs no more than any other."""
    rows = read_table(spark, data_dir, "intake_rows").select("batch_id", "row_index", "assessed_at", "loaded_at")
    rows = rows.dropDuplicates(["batch_id", "row_index"])
    senders = read_table(spark, data_dir, "intake_batches").select("batch_id", "site_code")
    days = join_small(rows, senders, on="batch_id").select(
        "site_code", F.datediff(F.to_date("loaded_at"), F.to_date("assessed_at")).alias("days")
    )
    return days.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("days") < 0, 1)).alias("n_negative"),
        F.percentile(F.col("days"), F.lit(0.5)).alias("median_days"),
        F.percentile(F.col("days"), F.lit(0.95)).alias("p95_days"),
        F.max("days").alias("max_days"),
    )


def read_merged(spark: SparkSession, table_root: str) -> DataFrame:
    """The current participant table kept at ``table_root``."""
    schema = intake.merge_candidates(intake.intake_candidates(_empty_clean(spark))).schema
    state = bucketed.read_buckets(spark, table_root, schema)
    return intake.merged_view(state if state is not None else spark.createDataFrame([], schema))


def run_participant_merge(
    spark: SparkSession,
    participants: DataFrame,
    clean: DataFrame,
    table_root: str,
    run_id: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Upsert the clean intake into the participant table kept at
    ``table_root`` (starting from ``participants`` when the table is empty).

    Only the hash buckets of subjects in ``clean`` are rewritten. ``run_id``
    names the run: repeating a run with the same id does nothing, and any
    repeat gives the same table since the merge is idempotent."""
    bucketed.upsert(
        intake.intake_candidates(clean),
        table_root,
        "subject_id",
        intake.merge_candidates,
        n_buckets,
        run_id or f"r{uuid.uuid4().hex}",
        initial=intake.participant_candidates(participants),
    )
    return read_merged(spark, table_root)


def participant_merge(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Participant table after merging the clean intake: each subject keeps its
    latest assessment."""
    table_root = table_root or scratch_path(spark, "participants")
    return run_participant_merge(
        spark, read_table(spark, data_dir, "participants"), clean_intake(spark, data_dir), table_root
    )


def intake_stream_merge(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The participant table after applying the intake rows as a stream."""
    from cohortwise.streaming.intake_merge import run_stream_merge

    table_root = table_root or scratch_path(spark, "participants_stream")
    rows = table_path(data_dir, "intake_rows")
    folder = is_folder(spark, rows)
    run_stream_merge(
        spark,
        source=rows if folder else data_dir,
        file_pattern=None if folder else "intake_rows.parquet",
        batches=read_table(spark, data_dir, "intake_batches"),
        participants=read_table(spark, data_dir, "participants"),
        table_root=table_root,
    )
    return read_merged(spark, table_root)


# DuckDB statements of what the queries above return, over views named after
# the tables. Tests compare each query with its statement.


def _clean_sql(c: str) -> str:
    from cohortwise.plans.cohort import is_nan_sql
    from cohortwise.schema import SCORE_RANGES

    if c in SCORE_RANGES:
        lo, hi = SCORE_RANGES[c]
        return f"CASE WHEN {is_nan_sql(c)} OR NOT ({c} BETWEEN {lo} AND {hi}) THEN NULL ELSE {c} END AS {c}"
    if c == "fiq":
        return f"CASE WHEN {is_nan_sql('fiq')} THEN NULL ELSE fiq END AS fiq"
    if c == "sex":
        return "CASE WHEN sex IN (1, 2) THEN sex END AS sex"
    return c


_HEADER_OK_SQL = " AND ".join(
    f"len(list_filter(header, lambda x: lower(trim(x)) = '{f}')) = 1" for f in INTAKE_HEADER_FIELDS
)

_CLASSIFIED_CTE = (
    f"WITH b AS (SELECT batch_id, site_code AS bsite, ({_HEADER_OK_SQL}) AS ok FROM intake_batches), "
    "r AS (SELECT DISTINCT ON (batch_id, row_index) * FROM intake_rows), "
    "j AS (SELECT r.*, b.bsite, b.ok, CASE WHEN b.ok IS NULL THEN 'unknown_batch' WHEN NOT b.ok THEN 'bad_header' "
    "WHEN r.subject_id IS NULL THEN 'no_subject_id' END AS reason FROM r LEFT JOIN b USING (batch_id))"
)

_CLEAN_SELECT = (
    "SELECT batch_id, row_index, subject_id, bsite AS site_code, "
    + ", ".join(_clean_sql(c) for c in (*SCORES, "sex", "age", "fiq"))
    + ", assessed_at, loaded_at FROM j WHERE reason IS NULL"
)

INTAKE_LOAD_SQL = f"{_CLASSIFIED_CTE} {_CLEAN_SELECT}"

INTAKE_REJECTS_SQL = f"{_CLASSIFIED_CTE} SELECT batch_id, row_index, subject_id, reason FROM j WHERE reason IS NOT NULL"

BATCH_RECONCILIATION_SQL = (
    f"WITH b AS (SELECT batch_id, site_code, declared_rows, ({_HEADER_OK_SQL}) AS header_ok FROM intake_batches), "
    "s AS (SELECT batch_id, count(*) AS rows_read, count(DISTINCT row_index) AS rows_distinct, "
    "count(DISTINCT CASE WHEN subject_id IS NOT NULL THEN row_index END) AS with_id FROM intake_rows GROUP BY batch_id) "
    "SELECT b.batch_id, site_code, declared_rows, coalesce(rows_read, 0) AS rows_read, coalesce(rows_distinct, 0) AS rows_distinct, "
    "coalesce(rows_read, 0) - coalesce(rows_distinct, 0) AS duplicate_rows, header_ok, "
    "CASE WHEN header_ok THEN coalesce(with_id, 0) ELSE 0 END AS rows_accepted, "
    "declared_rows = coalesce(rows_distinct, 0) AS count_matches FROM b LEFT JOIN s USING (batch_id)"
)

INTAKE_CONFLICTS_SQL = (
    f"{_CLASSIFIED_CTE}, clean AS ({_CLEAN_SELECT}) SELECT subject_id, count(*) AS n_rows, "
    f"count(DISTINCT ({', '.join(SCORES)})) AS n_versions, min(assessed_at) AS first_assessed, "
    "max(assessed_at) AS last_assessed FROM clean GROUP BY subject_id HAVING count(DISTINCT ("
    + ", ".join(SCORES)
    + ")) >= 2"
)

PARTICIPANT_MERGE_SQL = (
    f"{_CLASSIFIED_CTE}, clean AS ({_CLEAN_SELECT}), "
    "p AS (SELECT subject_id, site_code, "
    + ", ".join(_clean_sql(c) for c in (*SCORES, "sex", "age", "fiq"))
    + ", assessed_at, notes FROM participants), "
    "cand AS (SELECT subject_id, site_code, " + ", ".join(SCORES) + ", sex, age, fiq, assessed_at, 0 AS src, "
    "NULL::TIMESTAMP AS loaded_at, NULL::BIGINT AS batch_id, NULL::INT AS row_index FROM p UNION ALL "
    "SELECT subject_id, site_code, " + ", ".join(SCORES) + ", sex, age, fiq, assessed_at, 1, loaded_at, batch_id, row_index FROM clean), "
    "w AS (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY assessed_at DESC, src DESC, loaded_at DESC NULLS LAST, "
    "batch_id DESC NULLS LAST, row_index DESC NULLS LAST) AS rk FROM cand) "
    "SELECT w.subject_id, w.site_code, " + ", ".join(f"w.{s}" for s in SCORES) + ", w.sex, w.age, w.fiq, w.assessed_at, p.notes "
    "FROM w LEFT JOIN p USING (subject_id) WHERE rk = 1"
)

INTAKE_SITE_LATENCY_SQL = (
    "WITH r AS (SELECT DISTINCT batch_id, row_index, assessed_at, loaded_at FROM intake_rows), "
    "d AS (SELECT b.site_code, date_diff('day', CAST(r.assessed_at AS DATE), CAST(r.loaded_at AS DATE)) AS days "
    "FROM r JOIN intake_batches b USING (batch_id)) "
    "SELECT site_code, count(*) AS n_rows, count(*) FILTER (WHERE days < 0) AS n_negative, "
    "quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.95) AS p95_days, max(days) AS max_days "
    "FROM d GROUP BY site_code"
)
