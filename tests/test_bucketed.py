"""The bucketed upsert table and the stream merge built on it."""

import os

import pyspark.sql.functions as F
import pytest

from cohortwise.plans import intake
from cohortwise.sources import bucketed
from cohortwise.sources.tables import read_table
from cohortwise.streaming.intake_merge import run_stream_merge


def _keep_latest(df):
    best = F.max(F.struct("ts", "val"))
    return df.groupBy("k").agg(best.alias("w")).select("k", "w.ts", "w.val")


def _folders(root):
    return sorted(d for d in os.listdir(root) if d.startswith("v="))


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    root = str(tmp_path / "t")
    schema = "k long, ts int, val string"
    # Small rows built for the test, with a repeated key and a null key.
    initial = spark.createDataFrame([(k, 1, f"a{k}") for k in range(40)] + [(3, 0, "old"), (None, 1, "nokey")], schema)
    bucketed.upsert(initial.limit(0), root, "k", _keep_latest, 8, "v0", initial=initial)
    first = {b: p for b, p in bucketed.current_paths(spark, root).items()}
    assert len(first) > 1
    update = spark.createDataFrame([(7, 2, "new"), (7, 2, "new"), (8, 0, "stale")], schema)
    bucketed.upsert(update, root, "k", _keep_latest, 8, "v1")
    after = bucketed.current_paths(spark, root)
    changed = {b for b in after if after[b] != first.get(b)}
    want = {r["b"] for r in update.select(bucketed.bucket_of("k", 8).alias("b")).distinct().collect()}
    assert changed == want
    state = {r["k"]: (r["ts"], r["val"]) for r in bucketed.read_buckets(spark, root, schema).collect()}
    assert len(state) == 41 and state[7] == (2, "new") and state[8] == (1, "a8") and state[3] == (1, "a3")
    assert state[None] == (1, "nokey")
    # Replaying a logged version writes nothing.
    bucketed.upsert(update, root, "k", _keep_latest, 8, "v1")
    assert _folders(root) == ["v=v0", "v=v1"]


def test_stream_in_many_micro_batches_equals_batch_merge(spark, sf_small, tmp_path):
    src = tmp_path / "intake"
    rows = read_table(spark, sf_small, "intake_rows")
    # Deliver the intake as several files, so the stream sees several micro-batches.
    rows.repartition(4, "batch_id").write.parquet(str(src))
    batches = read_table(spark, sf_small, "intake_batches")
    participants = read_table(spark, sf_small, "participants")
    root = str(tmp_path / "stream")
    run_stream_merge(
        spark, str(src), batches, participants, root,
        checkpoint=str(tmp_path / "ckpt"), max_files_per_trigger=1, n_buckets=16,
    )
    assert len(_folders(root)) >= 2
    stream = intake.read_merged(spark, root)
    batch = intake.participant_merge(spark, sf_small)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_stream_restart_from_checkpoint_and_replay(spark, sf_small, tmp_path):
    from cohortwise.streaming.intake_merge import stream_name, upsert_batch

    rows = read_table(spark, sf_small, "intake_rows")
    parts = [rows.where(F.pmod(F.col("batch_id"), F.lit(2)) == i) for i in range(2)]
    src = tmp_path / "intake"
    batches = read_table(spark, sf_small, "intake_batches")
    participants = read_table(spark, sf_small, "participants")
    root = str(tmp_path / "stream")
    ckpt = str(tmp_path / "ckpt")
    # First delivery, then a stop; the second delivery arrives before the restart.
    parts[0].write.parquet(str(src / "d0"))
    run_stream_merge(spark, str(src / "*"), batches, participants, root, checkpoint=ckpt, n_buckets=8)
    parts[1].write.parquet(str(src / "d1"))
    run_stream_merge(spark, str(src / "*"), batches, participants, root, checkpoint=ckpt, n_buckets=8)
    stream = intake.read_merged(spark, root)
    batch = intake.participant_merge(spark, sf_small)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
    # Replaying a committed micro-batch leaves the table as it is.
    folders = _folders(root)
    upsert_batch(spark, parts[0], batches, participants, root, 0, n_buckets=8, stream=stream_name(ckpt))
    assert _folders(root) == folders


def test_second_stream_call_loses_nothing(spark, sf_small, tmp_path):
    rows = read_table(spark, sf_small, "intake_rows")
    batches, participants = read_table(spark, sf_small, "intake_batches"), read_table(spark, sf_small, "participants")
    src, root = tmp_path / "intake", str(tmp_path / "stream")
    for i in range(2):  # no checkpoint given: the second call goes on, on the same table
        rows.where(F.pmod("row_index", F.lit(2)) == i).write.parquet(str(src / f"d{i}"))
        run_stream_merge(spark, str(src / "*"), batches, participants, root, n_buckets=8)
    # Another checkpoint applies everything again, which changes nothing.
    run_stream_merge(spark, str(src / "*"), batches, participants, root, checkpoint=str(tmp_path / "other"), n_buckets=8)
    stream, batch = intake.read_merged(spark, root), intake.participant_merge(spark, sf_small)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_other_bucket_count_is_refused(spark, tmp_path):
    rows = spark.range(20).selectExpr("id AS k", "1 AS v")
    bucketed.upsert(rows, str(tmp_path / "t"), "k", lambda df: df.dropDuplicates(["k"]), 8, "v0")
    with pytest.raises(ValueError, match="8 buckets"):
        bucketed.upsert(rows, str(tmp_path / "t"), "k", lambda df: df.dropDuplicates(["k"]), 5, "v1")


def test_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    root, size = str(tmp_path / "t"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(20000).selectExpr("id AS k", "1 AS ts", "sha2(string(id), 256) AS val")
    spark.conf.set(size, "64k")
    try:
        bucketed.upsert(rows.limit(0), root, "k", _keep_latest, 1, "v0", initial=rows)
    finally:
        spark.conf.unset(size)
    assert len([f for f in os.listdir(f"{root}/v=v0/bucket=0") if f.endswith(".parquet")]) > 1
    assert bucketed.read_buckets(spark, root, rows.schema).count() == 20000


@pytest.mark.parametrize("form", ["file", "folder", "empty"])
def test_stream_merge_equals_batch_merge_however_the_rows_are_stored(spark, sf_small, tmp_path, form):
    for name in ("participants", "intake_batches", "intake_rows"):
        source = f"{sf_small}/{name}.parquet"
        if name != "intake_rows" or form == "file":
            os.symlink(source, tmp_path / f"{name}.parquet")
        else:
            rows = spark.read.parquet(source)
            rows.limit(0 if form == "empty" else 10**9).write.parquet(str(tmp_path / f"{name}.parquet"))
    stream = intake.intake_stream_merge(spark, str(tmp_path))
    batch = intake.participant_merge(spark, str(tmp_path))
    assert stream.count() == batch.count() > 0
    assert batch.exceptAll(stream).isEmpty() and stream.exceptAll(batch).isEmpty()


def test_stream_writes_participants_once_with_its_first_rows(spark, sf_small, tmp_path):
    rows, root = f"{sf_small}/intake_rows.parquet", tmp_path / "stream"
    batches, participants = read_table(spark, sf_small, "intake_batches"), read_table(spark, sf_small, "participants")
    run_stream_merge(spark, os.path.dirname(rows), batches, participants, str(root), file_pattern="intake_rows.parquet", n_buckets=8)
    assert len([v for v in os.listdir(root) if v.startswith("v=")]) == 1
    stream, batch = intake.read_merged(spark, str(root)), intake.participant_merge(spark, sf_small)
    assert batch.exceptAll(stream).isEmpty() and stream.exceptAll(batch).isEmpty()
