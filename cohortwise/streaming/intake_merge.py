"""Continuous upsert of intake rows into the participant table.

Intake rows are read as a file stream. Each micro-batch is classified against
the static batch table (rows of unknown or malformed batches and rows without a
subject id go to the quarantine, one folder per micro-batch), and its clean
rows are upserted into the participant table, kept as hash buckets of the
subject id: a micro-batch rewrites only the buckets its subjects fall in, as a
version named after the stream and the micro-batch id, so its cost follows its own size rather
than the table's.

Exactly once: the merge is a grouped max over a total order, so applying a row
twice, or rows in any order and any split, gives the same table. A micro-batch
replayed after a restart finds its version already in the bucket log and does
nothing; one that stopped part-way rewrites the same folders. The stream's own
progress lives in its checkpoint folder, which also names the stream: another
checkpoint on the same table starts over and applies every row again.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortwise.schema import INTAKE_ROWS
from cohortwise.sources import bucketed, intake
from cohortwise.sources.bucketed import N_BUCKETS


def stream_name(checkpoint: str) -> str:
    """A stream's part in the names of the versions it writes."""
    return f"s{sha256(checkpoint.encode()).hexdigest()[:12]}-"


def upsert_batch(
    spark: SparkSession,
    rows: DataFrame,
    batches: DataFrame,
    participants: DataFrame,
    table_root: str,
    epoch: int,
    n_buckets: int = N_BUCKETS,
    stream: str = "",
) -> None:
    version = f"{stream}e{epoch:09d}"
    if bucketed.has_version(spark, table_root, version):
        return
    # The micro-batch feeds both the quarantine and the upsert: read it once.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, rejects = intake.load(batches, rows)
        rejects.write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/_quarantine/epoch={version}")
        bucketed.upsert(
            intake.intake_candidates(clean),
            table_root,
            "subject_id",
            intake.merge_candidates,
            n_buckets,
            version,
            initial=intake.participant_candidates(participants),
        )
    finally:
        rows.unpersist()


def run_stream_merge(
    spark: SparkSession,
    source: str,
    batches: DataFrame,
    participants: DataFrame,
    table_root: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
    file_pattern: str | None = None,
    n_buckets: int = N_BUCKETS,
):
    """Start the stream over the folder ``source`` (only files matching
    ``file_pattern`` when given); with ``until_done`` process everything
    available and return when finished (``availableNow`` trigger). Unless
    given, the checkpoint is kept beside the table, one for each source, so a
    later call goes on where this one stopped."""
    checkpoint = checkpoint or f"{table_root.rstrip('/')}/_streams/{stream_name(source + '|' + (file_pattern or ''))}"
    reader = spark.readStream.schema(INTAKE_ROWS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    batches = batches.cache()

    def start_table() -> None:
        start = intake.participant_candidates(participants)
        bucketed.start_table(start, table_root, "subject_id", intake.merge_candidates, n_buckets)

    def apply(df: DataFrame, epoch: int) -> None:
        upsert_batch(df.sparkSession, df, batches, participants, table_root, epoch, n_buckets, stream_name(checkpoint))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    # The table holds its participants even if no intake row ever arrives. The first
    # micro-batch writes them together with its own rows, so a run that ends needs to
    # write them only if there was none.
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        start_table()
        return query
    start_table()
    return writer.start()
