"""Reproducible, exact-size resampling: positions, class balancing, bootstrap
replicates and stratified train/test splits.

Every random choice is a hash of its key (seed, purpose, stratum, replicate,
attempt, draw number), so a draw never depends on partitioning, retries or
executor loss. Draws are generated from the rows being resampled, never from a
driver-side list, and multiplicities become a ``weight`` column instead of
copied rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.operators.batch_math import batch_matrix, column, mix64_into, stream_key
from cohortwise.operators.util import join_small
from cohortwise.session import reliable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
_PURPOSE_SPLIT = 2


def dense_index(
    df: DataFrame,
    order: str | Sequence[str],
    by: Sequence[str] = (),
    out: str = "pos",
    n_out: str | None = "n",
    ordered: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Positions 0..n-1 within each group, and the group size. ``order`` is a
    column or columns unique within a group.

    Both modes are skew-safe: a hot group is spread over many tasks and only a
    table of (group, piece) counts is combined.

    - ``ordered=True``: positions follow ascending ``order``. Rows are
      range-partitioned and sorted, numbered inside their partition, and
      checkpointed; a row's position is its number plus the count of the
      group's rows in earlier partitions.
    - ``ordered=False``: any fixed bijection will do (as for resampling, where
      draws only need stable positions). Rows fall into ``buckets`` hash
      buckets of their order key; each (group, bucket) is ranked by a window,
      and bucket offsets are cumulative counts. Nothing is sorted globally and
      the result is the same under any partitioning.
    """
    okeys = [order] if isinstance(order, str) else list(order)
    if not ordered:
        spark = df.sparkSession
        nb = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucketed = df.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in okeys]), F.lit(nb)))
        w = Window.partitionBy(*by, "_b").orderBy(*okeys)
        ranked = bucketed.withColumn("_r", F.row_number().over(w) - 1)
        sizes = bucketed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
        prev = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_cnt").over(prev), F.lit(0)))
        if n_out:
            sizes = sizes.withColumn(n_out, F.sum("_cnt").over(Window.partitionBy(*by)))
        joined = join_small(ranked, sizes.drop("_cnt"), on=[*by, "_b"])
        return joined.withColumn(out, (F.col("_offset") + F.col("_r")).cast("long")).drop("_b", "_r", "_offset")
    keys = [*by, *okeys]
    numbered = df.orderBy(*keys).withColumn("_rid", F.monotonically_increasing_id())
    numbered = reliable_checkpoint(numbered)
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    seg = numbered.groupBy(*by, part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"), F.min(local).alias("_first"))
    w_prev = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w_prev), F.lit(0)))
    if n_out:
        seg = seg.withColumn(n_out, F.sum("_cnt").over(Window.partitionBy(*by)))
    seg = seg.drop("_cnt")
    joined = join_small(numbered.withColumn("_part", part), seg, on=[*by, "_part"])
    res = joined.withColumn(out, (F.col("_offset") + local - F.col("_first")).cast("long"))
    return res.drop("_rid", "_part", "_offset", "_first")


def balance_plan(
    df: DataFrame,
    label: str,
    by: Sequence[str],
    majority: int,
    max_ratio: float = 3.0,
    min_minority: int = 10,
) -> DataFrame:
    """Per stratum: 'upsample' when majority/minority <= ``max_ratio``;
    otherwise 'downsample' when the minority has at least ``min_minority``
    rows; otherwise (or with an empty minority) 'skip'. ``n_after`` is the
    balanced size, 0 for a skip."""
    minority = 1 - majority
    y = F.col(label)
    counts = df.groupBy(*by).agg(
        F.count_if(y == majority).alias("n_majority"), F.count_if(y == minority).alias("n_minority")
    )
    ratio = F.try_divide(F.col("n_majority").cast("double"), F.col("n_minority").cast("double"))
    action = (
        F.when(F.col("n_minority") == 0, "skip")
        .when(ratio <= max_ratio, "upsample")
        .when(F.col("n_minority") >= min_minority, "downsample")
        .otherwise("skip")
    )
    n_after = (
        F.when(action == "upsample", 2 * F.col("n_majority"))
        .when(action == "downsample", 2 * F.col("n_minority"))
        .otherwise(0)
        .cast("long")
    )
    return counts.select(*by, "n_majority", "n_minority", ratio.alias("ratio"), action.alias("action"), n_after.alias("n_after"))


def _key_seed(*parts) -> int:
    """A stable 32-bit number for a seed component (strings hashed with
    CRC-32, which, unlike Python's ``hash``, is the same in every process)."""
    import zlib

    return zlib.crc32("\u001f".join(str(p) for p in parts).encode()) & 0xFFFFFFFF


def multinomial_draws(
    pool: DataFrame,
    id_col: str,
    by: Sequence[str],
    draws: DataFrame,
    seed: int,
    purpose: str,
    replicates: int = 1,
    carry: Sequence[str] = (),
    weight: str | None = None,
    attempts: DataFrame | None = None,
    arrays: bool = False,
    values_of: str | None = None,
    bucket_rows: int = 20_000,
    max_buckets: int = 50_000,
) -> DataFrame:
    """Exact-size draws with replacement, as weights.

    For every stratum (the ``by`` keys) and replicate, ``draws._draws`` units
    are drawn uniformly with replacement from the stratum's multiset of pool
    units (a row of weight w counts w times). Returns
    ``(by, replicate, attempt, id, carry..., weight)`` for every unit drawn.

    The draw is hierarchical and exact. Units fall into hash buckets of about
    ``bucket_rows`` units; per (stratum, replicate) the draws are split over
    the buckets by a multinomial draw proportional to bucket sizes (a small
    table, computed in tasks), and each bucket then draws its share among its
    own units, in one cogrouped task per bucket. No group larger than a bucket
    is ever in one task, and no row per draw is ever shuffled. Every random
    number comes from a generator seeded by (seed, purpose, stratum,
    replicate, attempt, bucket), so the rows are the same under any
    partitioning. ``attempts`` (by, replicate, attempt) restricts the draw to
    those replicates, with those attempt numbers. With ``arrays`` a unit is one row
    ``(by, id, carry..., weights)``: its weight in every replicate. With ``values_of``,
    a carried column, only ``(by, replicate, attempt, values_of)`` returns: which of
    its values each bucket draws.
    """
    import numpy as np
    import pandas as pd

    spark = pool.sparkSession
    by = list(by)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    units = pool.select(*by, id_col, *carry, w.alias("_w"))
    sizes = units.groupBy(*by).agg(F.sum("_w").alias("_n")).join(draws.select(*by, "_draws"), by)
    strata = sizes.collect()
    # Buckets of about ``bucket_rows`` units, but never more than
    # ``max_buckets`` per stratum: the bucket-size table reaches the driver and
    # every task, so it stays bounded while a huge stratum gets larger buckets.
    nb = {tuple(r[b] for b in by): max(1, min(max_buckets, -(-int(r["_n"]) // bucket_rows))) for r in strata}
    need = {tuple(r[b] for b in by): int(r["_draws"]) for r in strata}
    key_fields = [pool.schema[b] for b in by]
    nb_schema = T.StructType(key_fields + [T.StructField("_nb", T.IntegerType())])
    nb_df = spark.createDataFrame([(*k, v) for k, v in nb.items()], nb_schema)
    units = join_small(units, nb_df, on=by).withColumn("_b", F.pmod(F.xxhash64(F.col(id_col)), F.col("_nb")).cast("int")).drop("_nb")
    bucket_sizes: dict[tuple, np.ndarray] = {k: np.zeros(v, dtype=np.int64) for k, v in nb.items()}
    for r in units.groupBy(*by, "_b").agg(F.sum("_w").alias("_m")).collect():
        bucket_sizes[tuple(r[b] for b in by)][r["_b"]] = r["_m"]
    pair_schema = T.StructType(key_fields + [T.StructField("replicate", T.IntegerType()), T.StructField("attempt", T.IntegerType())])
    if attempts is None:
        pairs = [(*k, rep, 0) for k in nb for rep in range(replicates)]
        pairs_df = spark.createDataFrame(pairs, pair_schema)
    else:
        pairs_df = attempts.select(*by, F.col("replicate").cast("int"), F.col("attempt").cast("int"))
    count_schema = T.StructType(key_fields + [T.StructField("_b", T.IntegerType()), T.StructField("replicate", T.IntegerType()),
                                              T.StructField("attempt", T.IntegerType()), T.StructField("_k", T.LongType())])
    purpose_key = _key_seed(purpose)
    sizes_bc = spark.sparkContext.broadcast(bucket_sizes)

    def split(batches):
        bucket_sizes = sizes_bc.value
        for pdf in batches:
            out = []
            keys = zip(*[pdf[b] for b in by]) if by else iter([()] * len(pdf))
            for key, rep, att in zip(keys, pdf["replicate"], pdf["attempt"]):
                key = tuple(key)
                m = bucket_sizes.get(key)
                if m is None or need.get(key, 0) <= 0 or m.sum() == 0:
                    continue
                rng = np.random.default_rng([seed, purpose_key, _key_seed(*key), int(rep), int(att)])
                k = rng.multinomial(need[key], m / m.sum())
                for b in np.flatnonzero(k):
                    out.append((*key, int(b), int(rep), int(att), int(k[b])))
            yield pd.DataFrame(out, columns=[f.name for f in count_schema.fields])

    counts = pairs_df.mapInPandas(split, count_schema)
    out_schema = T.StructType(
        key_fields
        + [T.StructField("replicate", T.IntegerType()), T.StructField("attempt", T.IntegerType()), pool.schema[id_col]]
        + [pool.schema[c] for c in carry]
        + [T.StructField("weight", T.LongType())]
    )
    if arrays:
        kept = [f for f in out_schema.fields if f.name not in ("replicate", "attempt", "weight")]
        out_schema = T.StructType([*kept, T.StructField("weights", T.ArrayType(T.IntegerType()))])
    if values_of:
        out_schema = T.StructType([f for f in out_schema.fields if f.name in (*by, "replicate", "attempt", values_of)])
    names = [f.name for f in out_schema.fields]

    def draw(units_pdf: pd.DataFrame, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        if units_pdf.empty or counts_pdf.empty:
            return pd.DataFrame(columns=names)
        # Rows that share an id are put in order too, so that every run draws alike.
        units_pdf = units_pdf.sort_values([id_col, *carry, "_w"], kind="stable").reset_index(drop=True)
        upto = np.cumsum(units_pdf["_w"].to_numpy())
        key = tuple(units_pdf[b].iloc[0] for b in by)
        bucket = int(units_pdf["_b"].iloc[0])
        # The unit of each place, unless a bucket holds very many.
        unit = np.repeat(np.arange(len(upto)), units_pdf["_w"]) if upto[-1] <= 64 * bucket_rows else None
        rows, reps, atts, weights = [], [], [], []
        counted = np.zeros((len(units_pdf), replicates if arrays else 0), dtype=np.int32)
        for rep, att, k in zip(counts_pdf["replicate"], counts_pdf["attempt"], counts_pdf["_k"]):
            rng = np.random.default_rng([seed, purpose_key, _key_seed(*key), int(rep), int(att), bucket, 1])
            places = rng.integers(0, upto[-1], int(k))
            hits = np.bincount(np.searchsorted(upto, places, "right") if unit is None else unit[places], minlength=len(units_pdf))
            if arrays:
                counted[:, int(rep)] = hits
                continue
            nz = np.flatnonzero(hits)
            if values_of:
                nz = nz[~units_pdf[values_of].iloc[nz].duplicated().to_numpy()]
            rows.append(nz)
            weights.append(hits[nz])
            reps.append(np.full(len(nz), int(rep), dtype=np.int32))
            atts.append(np.full(len(nz), int(att), dtype=np.int32))
        if arrays:
            out = units_pdf[[*by, id_col, *carry]].assign(weights=list(counted))
            return out[counted.any(axis=1)]
        if not rows:
            return pd.DataFrame(columns=names)
        # One gather for all replicates of the bucket.
        out = units_pdf[[*by, id_col, *carry]].take(np.concatenate(rows)).reset_index(drop=True)
        out["replicate"] = np.concatenate(reps)
        out["attempt"] = np.concatenate(atts)
        out["weight"] = np.concatenate(weights).astype(np.int64)
        return out[names]

    return units.groupBy(*by, "_b").cogroup(counts.groupBy(*by, "_b")).applyInPandas(draw, out_schema)


def balance(
    df: DataFrame,
    plan: DataFrame,
    id_col: str,
    label: str,
    by: Sequence[str],
    majority: int,
    seed: int = 0,
    purpose: str = "balance",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply a balance plan, as row weights.

    Upsample keeps every majority row once and replaces the minority by
    ``n_majority`` draws with replacement from it; downsample keeps every
    minority row once and draws ``n_minority`` majority rows with replacement.
    Returns ``(by, id, label, carry..., weight)``; skipped strata and undrawn
    rows are absent.
    """
    minority = 1 - majority
    acts = plan.where(F.col("action") != "skip").select(
        *by,
        F.when(F.col("action") == "upsample", F.lit(minority)).otherwise(F.lit(majority)).alias("_drawn_class"),
        F.when(F.col("action") == "upsample", F.col("n_majority")).otherwise(F.col("n_minority")).alias("_draws"),
    )
    rows = join_small(df.select(*by, id_col, label, *carry), acts, on=list(by))
    kept = rows.where(F.col(label) != F.col("_drawn_class")).select(*by, id_col, label, *carry, F.lit(1).cast("long").alias("weight"))
    pool = rows.where(F.col(label) == F.col("_drawn_class")).select(*by, id_col, label, *carry)
    drawn = multinomial_draws(pool, id_col, by, acts, seed, purpose, carry=[label, *carry])
    return kept.unionByName(drawn.select(*by, id_col, label, *carry, "weight"))


def bootstrap(
    sample: DataFrame,
    id_col: str,
    by: Sequence[str],
    replicates: int = 100,
    seed: int = 0,
    purpose: str = "boot",
    weight: str | None = "weight",
    carry: Sequence[str] = (),
) -> DataFrame:
    """``replicates`` bootstrap replicates per stratum, each exactly n draws
    with replacement from the stratum's multiset of rows (a row of weight w
    counts w times; n is the total weight). Returns
    ``(by, replicate, id, carry..., weight)``."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    draws = sample.groupBy(*by).agg(F.sum(w).alias("_draws"))
    out = multinomial_draws(sample, id_col, by, draws, seed, purpose, replicates=replicates, carry=carry, weight=weight)
    return out.drop("attempt")


def bootstrap_two_class(
    sample: DataFrame,
    id_col: str,
    label: str,
    by: Sequence[str],
    replicates: int = 100,
    seed: int = 0,
    purpose: str = "boot2",
    max_attempts: int = 20,
    weight: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Bootstrap replicates that hold both classes: a replicate whose draws
    show one class only is drawn again with the next attempt number, up to
    ``max_attempts`` attempts in all; one still one-class after that is left
    out. Strata with a single class give no rows. Later attempts are drawn
    only for the failed (stratum, replicate) keys.

    Only the classes that each replicate holds are looked at first; the rows are drawn
    once, for the accepted attempts, when the result is read."""
    by = list(by)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    classes = sample.groupBy(*by).agg(F.count_distinct(label).alias("_k"), F.sum(w).alias("_draws"))
    two = classes.where(F.col("_k") >= 2)
    base = join_small(sample, two.select(*by), on=by)
    draws = two.select(*by, "_draws")
    draw = partial(multinomial_draws, base, id_col, by, draws, seed, purpose, carry=[label, *carry], weight=weight)
    schema = T.StructType([*(sample.schema[b] for b in by), T.StructField("replicate", T.IntegerType()), T.StructField("attempt", T.IntegerType())])
    accepted, todo = [], None
    for attempt in range(max_attempts):
        seen = draw(replicates=replicates, attempts=todo, values_of=label)
        status = seen.groupBy(*by, "replicate").agg((F.min(label) < F.max(label)).alias("_ok")).collect()
        accepted += [(*[r[b] for b in by], r["replicate"], attempt) for r in status if r["_ok"]]
        failed = [(*[r[b] for b in by], r["replicate"], attempt + 1) for r in status if not r["_ok"]]
        if not failed:
            break
        todo = sample.sparkSession.createDataFrame(failed, schema)
    out = draw(attempts=sample.sparkSession.createDataFrame(accepted, schema))
    return out.select(*by, "replicate", id_col, label, *carry, "weight")


def test_quotas(class_counts: dict, test_size: float) -> dict:
    """Per class, the number of test rows: ``ceil(test_size * n)`` in total,
    floor of each class's share, then the leftover places to the largest
    fractional remainders (ties to the lower label)."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    n_test = math.ceil(test_size * n - 1e-12)
    base = {c: (n_test * k) // n for c, k in class_counts.items()}
    left = n_test - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((n_test * class_counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def _split_hashes(ids: np.ndarray, splits: int, seed: int) -> Iterator[np.ndarray]:
    """Each split's hashes of the ids, one split at a time, in an array that the next
    one overwrites. Different ids never have equal ones."""
    keys = ids.astype(np.int64).view(np.uint64)
    h, spare = np.empty_like(keys), np.empty_like(keys)
    for split in range(splits):
        np.bitwise_xor(keys, stream_key(seed, _PURPOSE_SPLIT, split), out=h)
        mix64_into(h, spare)
        h ^= np.uint64(1 << 63)
        yield h.view(np.int64)


def _test_limits(df: DataFrame, id_col: str, label: str, splits: int, test_size: float, seed: int, width: float = 6.0) -> dict[int, np.ndarray]:
    """Per class, the greatest hash on the test side of every split.

    Hashes are uniform, so the limit lies near the class's test share. One pass
    counts the hashes below a narrow range around it and gathers those within,
    about the square root of the class size. Should a limit lie outside, the pass
    is repeated with a wider range, so quotas are always exact.
    """
    counts = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts, test_size)
    limits = {c: np.full(splits, -(1 << 63), np.int64) for c in counts}
    todo = [c for c in counts if quotas[c]]
    place = lambda share: int(min(max(share, 0.0), 1.0) * ((1 << 64) - 1025)) - (1 << 63)
    while todo:
        ranges = {}
        for c in todo:
            share = quotas[c] / counts[c]
            reach = width * math.sqrt(share * (1 - share) / counts[c]) + width / counts[c]
            low, high = share - reach, share + reach
            ranges[c] = (place(low) if low > 0 else -(1 << 63), place(high) if high < 1 else (1 << 63) - 1)

        def kernel(batches, ranges=ranges):
            below = {c: np.zeros(splits, np.int64) for c in ranges}
            for batch in batches:
                ids, labels = column(batch, id_col), column(batch, label)
                for c, (low, high) in ranges.items():
                    near = []
                    for split, h in enumerate(_split_hashes(ids[labels == c], splits, seed)):
                        below[c][split] += (h < low).sum()
                        near.append(h[(h >= low) & (h <= high)])
                    split = np.repeat(np.arange(splits), [len(h) for h in near])
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in (np.full(len(split), c), split, np.zeros(len(split), np.int64), np.concatenate(near))], names=["c", "split", "below", "h"])
            for c, n in below.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(splits, c)), pa.array(np.arange(splits)), pa.array(n), pa.nulls(splits, pa.int64())], names=["c", "split", "below", "h"])

        near = df.select(id_col, label).mapInArrow(kernel, "c long, split long, below long, h long")
        near = near.groupBy("c", "split").agg(F.sum("below").alias("below"), F.sort_array(F.collect_list("h")).alias("h"))
        want = F.create_map(*(F.lit(v).cast("long") for c in todo for v in (c, quotas[c])))[F.col("c")] - F.col("below")
        found = near.select("c", "split", F.when(want > 0, F.get("h", (want - 1).cast("int"))).alias("limit")).collect()
        for r in found:
            if r.limit is not None:
                limits[r.c][r.split] = r.limit
        todo = sorted({r.c for r in found if r.limit is None})
        width *= 8
    return limits


def stratified_splits(
    df: DataFrame,
    id_col: str,
    label: str,
    splits: int = 100,
    test_size: float = 0.1,
    seed: int = 0,
    carry: Sequence[str] = (),
    test_only: bool = False,
) -> DataFrame:
    """``splits`` independent train/test splits keeping class shares.

    In split s each class has its quota of test rows: the members with the
    smallest hash of (seed, s, id). Ids are integers, one per member. Returns
    ``(split, id, label, carry..., is_test)``, one row per split and member, or
    with ``test_only`` just the test rows; the others are then never made.
    """
    limits = _test_limits(df, id_col, label, splits, test_size, seed)
    rows = df.select(id_col, label, *carry)
    schema = T.StructType([T.StructField("split", T.IntegerType()), *rows.schema.fields, T.StructField("is_test", T.BooleanType())])

    def kernel(batches):
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            ids, labels = column(batch, id_col), column(batch, label)
            test = np.zeros((len(ids), splits), bool)
            for split, h in enumerate(_split_hashes(ids, splits, seed)):
                for c, per_split in limits.items():
                    test[:, split] |= (labels == c) & (h <= per_split[split])
            # A member's rows follow each other: equal values side by side take little room in files.
            member, split = np.nonzero(test if test_only else np.ones_like(test))
            part = batch.take(pa.array(member))
            yield pa.RecordBatch.from_arrays([pa.array(split.astype(np.int32)), *part.columns, pa.array(test[member, split])], names=schema.names)

    return rows.mapInArrow(kernel, schema)


def held_out_counts(
    df: DataFrame, id_col: str, label: str, features: Sequence[str], splits: int = 100, test_size: float = 0.1, seed: int = 0
) -> DataFrame:
    """The splits of ``stratified_splits`` counted: members equal in label and features
    are one row (now and then a few) with their number ``n`` and, in the array ``held``,
    how many of them each split has on its test side."""
    limits = _test_limits(df, id_col, label, splits, test_size, seed)
    keys = [label, *features]
    classes = np.array(sorted(limits))
    highest = np.array([limits[c] for c in classes]).reshape(-1, splits)
    rows = df.select(id_col, *keys)
    schema = T.StructType([*rows.schema.fields[1:], T.StructField("n", T.LongType()), T.StructField("held", T.ArrayType(T.IntegerType()))])

    def kernel(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            values, of = batch_matrix(batch, keys), np.searchsorted(classes, column(batch, label))
            first = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)])
            held = np.empty((len(first), splits), np.int32)
            for split, h in enumerate(_split_hashes(column(batch, id_col), splits, seed)):
                held[:, split] = np.add.reduceat(h <= highest[of, split], first, dtype=np.int32)
            part = batch.select(keys).take(pa.array(first))
            counts = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * splits), pa.array(held.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(np.r_[first, batch.num_rows])), counts], names=schema.names)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(kernel, schema)
