"""A keyed table stored as hash buckets, upserted bucket by bucket.

An upsert rewrites only the buckets that its rows hash into: their current
files are read, merged with the new rows and written to a new version folder;
every other bucket keeps its files. Small, frequent updates (a stream's
micro-batches) therefore cost in proportion to the buckets they touch, not to
the whole table.

Layout under the table root::

    v=<version>/bucket=<b>/part-*.parquet   data of bucket b as of <version>
    _buckets/                                log: (seq, version, bucket, path, n_buckets)

The log is the commit point. Data is written first, then one log record per
written bucket is appended; readers take, per bucket, the path with the
highest ``seq``. A write that fails before the log append leaves the previous
state current, and an upsert whose version is already logged does nothing, so
a retried micro-batch acts once. The merge function must be idempotent
(merging a row into a state that already holds it changes nothing), which also
covers a retry after a partial failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.sources.tables import path_exists

BUCKET = "bucket"
# Default bucket count; size it so one bucket is a few hundred MB at most.
N_BUCKETS = 64
_LOG_SCHEMA = "seq long, version string, bucket int, path string, n_buckets int"


def bucket_of(key: str, n_buckets: int) -> Column:
    """Bucket number of a key column: xxhash64 modulo the bucket count."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int")


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_buckets"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    log = _log_path(root)
    if not path_exists(spark, log):
        return None
    return spark.read.schema(_LOG_SCHEMA).parquet(log)


def has_version(spark: SparkSession, root: str, version: str) -> bool:
    log = _log(spark, root)
    return log is not None and bool(log.where(F.col("version") == version).limit(1).collect())


def current_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """Current data folder of every bucket (at most one row per bucket reaches
    the driver)."""
    log = _log(spark, root)
    if log is None:
        return {}
    rows = log.groupBy(BUCKET).agg(F.max_by("path", "seq").alias("path")).collect()
    return {r[BUCKET]: r["path"] for r in rows}


def read_buckets(spark: SparkSession, root: str, schema, buckets=None) -> DataFrame | None:
    """The current rows of ``buckets`` (all buckets when None), or None when
    none of them holds data."""
    paths = current_paths(spark, root)
    chosen = sorted(paths[b] for b in (paths if buckets is None else buckets) if b in paths)
    if not chosen:
        return None
    return spark.read.schema(schema).parquet(*chosen)


def upsert(
    updates: DataFrame,
    root: str,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
    n_buckets: int,
    version: str,
    initial: DataFrame | None = None,
) -> None:
    """Merge ``updates`` into the table at ``root`` as ``version``.

    ``merge`` maps the union of current and new rows to the new state (one row
    per key). When the table is still empty, ``initial`` (if given) is merged
    in as its starting content, and every bucket is written. Later upserts
    rewrite only the buckets holding a key of ``updates``. The bucket count is
    fixed by the first upsert; another one is refused.
    """
    spark = updates.sparkSession
    if has_version(spark, root, version):
        return
    log = _log(spark, root)
    made_with = log.agg(F.max("n_buckets")).first()[0] if log is not None else None
    if made_with not in (None, n_buckets):
        raise ValueError(f"the table at {root} has {made_with} buckets, not {n_buckets}")
    state_schema = merge(updates.limit(0)).schema
    cached = None
    if log is None:
        rows = updates.unionByName(initial) if initial is not None else updates
    else:
        cached = updates.withColumn(BUCKET, bucket_of(key, n_buckets)).persist(StorageLevel.MEMORY_AND_DISK)
        # Bounded by the bucket count, whatever the size of the update.
        touched = [r[BUCKET] for r in cached.select(BUCKET).distinct().collect()]
        if not touched:
            cached.unpersist()
            return
        current = read_buckets(spark, root, state_schema, touched)
        rows = cached.drop(BUCKET)
        if current is not None:
            rows = current.unionByName(rows, allowMissingColumns=True)
    merged = merge(rows).withColumn(BUCKET, bucket_of(key, n_buckets))
    out = f"{root.rstrip('/')}/v={version}"
    # Few files a bucket, but several tasks for a large one.
    merged.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(out)
    if cached is not None:
        cached.unpersist()
    written = _written_buckets(spark, out)
    if not written:
        return
    seq = 0 if log is None else (log.agg(F.max("seq")).collect()[0][0] or 0) + 1
    records = [(seq, version, b, f"{out}/{BUCKET}={b}", n_buckets) for b in written]
    spark.createDataFrame(records, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(root))


def start_table(
    initial: DataFrame, root: str, key: str, merge: Callable[[DataFrame], DataFrame], n_buckets: int
) -> None:
    """Write ``initial`` as the content of the table at ``root`` unless it has some."""
    if _log(initial.sparkSession, root) is None:
        upsert(initial, root, key, merge, n_buckets, "start")


def _written_buckets(spark: SparkSession, out: str) -> list[int]:
    """Bucket numbers of the folders a partitioned write left under ``out``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{BUCKET}="
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))
