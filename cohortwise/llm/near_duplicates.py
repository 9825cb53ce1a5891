"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits, cut into three segments. If two fingerprints differ in
at most two bits, then for one segment and the next one round, the first agrees
in full and the second differs in at most one bit. The perfect Golay code turns
the second into keys: the codewords within four bits of it (one or six of them).
Two segments one bit apart always share such a codeword, so joining on (first
segment, codeword) finds every pair; the true distance then decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortwise.llm.blocks import read_documents
from cohortwise.llm.components import connected_components
from cohortwise.session import reliable_checkpoint

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 2
#: Buckets of more fingerprints are searched by their one-bit neighbours instead of pair by pair.
PAIRWISE = 64

_GENERATOR = 0b110001110101  # of the binary Golay code of length 23
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (first bit, bits)


def _fingerprint(text: bytes) -> int:
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    h = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(h), 1 << 16):
        ones += np.unpackbits(h[lo : lo + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str) -> Column:
    """The SimHash of each text as a signed long: a bit is set if it is set in
    over half the hashes of its three-word shingles, repeats included. Texts of
    fewer words are one shingle; without words, and for null, it is 0."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        values = (_fingerprint(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return run(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _syndromes() -> np.ndarray:
    """Remainder of each single bit of a 23-bit word by the generator."""
    out = []
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= _GENERATOR << (high - 11)
        out.append(value)
    return np.array(out)


def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the pattern of up to three bits that leads to the nearest
    codeword, and the five patterns of four bits that lead to others (or zeros
    where the nearest is under three bits away)."""
    single = _syndromes()
    nearest, others = np.zeros(2048, np.int64), [[] for _ in range(2048)]
    for weight in range(1, 5):
        for bits in combinations(range(23), weight):
            s = int(np.bitwise_xor.reduce(single[list(bits)]))
            pattern = sum(1 << b for b in bits)
            if weight < 4:
                nearest[s] = pattern
            else:
                others[s].append(pattern)
    return nearest, np.array([o or [0] * 5 for o in others])


def golay_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codeword numbers, which of them count): for each 23-bit word the nearest
    codeword and up to five more, all those within four bits."""
    if not _PATTERNS:
        _PATTERNS.extend(_error_patterns())
    nearest, others = _PATTERNS
    syndrome = np.zeros(len(words), np.int64)
    for bit, value in enumerate(_syndromes()):
        syndrome ^= np.where(words >> bit & 1, value, 0)
    flips = np.column_stack([nearest[syndrome], others[syndrome]])
    counts = np.column_stack([np.ones(len(words), bool), others[syndrome] > 0])
    return (words[:, None] ^ flips) >> 11, counts


_PATTERNS: list[np.ndarray] = []


def _keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [(prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in _SEGMENTS]
    keys, counts = [], []
    for i in range(3):
        code, on = golay_keys(parts[(i + 1) % 3])
        keys.append((i << 34) | (parts[i][:, None] << 12) | code)
        counts.append(on)
    return np.hstack(keys), np.hstack(counts)


def bucket_keys(prints: Column | str) -> Column:
    """The join keys of each fingerprint, 3 to 18 of them."""

    @F.arrow_udf("array<long>")
    def run(values: pa.Array) -> pa.Array:
        keys, on = _keys(values.to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(on.sum(axis=1))]).astype(np.int32)), pa.array(keys[on]))

    return run(prints)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) among distinct fingerprints (column ``fp``) that join all
    those within ``MOST_BITS`` bits, directly or through others just as near."""
    keyed = prints.select("fp", F.explode(bucket_keys("fp")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = reliable_checkpoint(keyed.join(sizes, "key"))
    few = shared.filter(F.col("n") <= PAIRWISE)
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key")
    pairs = pairs.filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)).select("a", "b")
    # Two fingerprints are within two bits if and only if some value is within one
    # bit of both. At most 65 fingerprints lie around a value, however full a bucket is.
    many = shared.filter(F.col("n") > PAIRWISE).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.expr(f"shiftleft(1L, {bit})") for bit in range(64)))
    around = many.select("fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("middle"))
    stars = around.groupBy("middle").agg(F.min("fp").alias("b"), F.collect_list("fp").alias("all")).filter(F.size("all") > 1)
    return pairs.union(stars.select(F.explode("all").alias("a"), "b").filter("a <> b")).distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fp, component_id) for every document. Equal fingerprints count
    once in the search, so a group of copies costs as much as one document. A
    document without an id gets the component of its fingerprint, if any."""
    prints = reliable_checkpoint(docs.select("doc_id", fingerprint("text").alias("fp")))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    name = lambda c: first.select(F.col("fp").alias(c), F.col("first").alias(f"{c}_id"))
    links = near_links(first.filter("first is not null").select("fp")).join(name("a"), "a").join(name("b"), "b")
    components = connected_components(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    groups = first.join(components, first["first"] == components["node"], "left").select("fp", F.coalesce("component", "first").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = group_near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first_of_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    rest = group_near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(rest, "doc_id", "left_anti").select(docs.columns)
