"""Judging a text's quality with a logistic regression on hashed word n-grams.

A text's features are its words and neighbouring word pairs, and the same of word
shapes, in which every run of letters, capitals or digits is one sign; so a word that
training never showed still has a known shape. Each n-gram is hashed to one of
``BUCKETS`` weights. A score is the sparse dot product of weights and n-gram counts,
over the root of the text's number of n-grams.

The weights come from follow-the-regularised-leader updates, one per labelled
document and each read once. ``SAMPLE`` bounds how many are read, as more of them
don't change the model noticeably; scoring covers every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.blocks import LOWER, find_words, mix, read_documents, text_blocks

BITS = 18
BUCKETS = 1 << BITS
#: Most labelled documents that the weights are learned from.
SAMPLE = 20_000
#: Learning rate and its delay, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
#: A text counts as good from this score on.
GOOD = 0.3

_K = np.uint64(0x9E3779B97F4A7C15)
_PAIR, _SHAPE, _AGAIN = (np.uint64(k) for k in (0x517CC1B727220A95, 0x2545F4914F6CDD1D, 0xD1342543DE82EF95))

#: Small letters and all beyond ASCII become "a", capitals "A", digits "0"; other signs stay.
KIND = np.arange(256, dtype=np.uint8)
KIND[97:123] = KIND[128:] = 97
KIND[65:91] = 65
KIND[48:58] = 48


def _shapes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every run of one kind of character cut to a single one."""
    kind = KIND[data]
    keep = np.ones(len(kind), bool)
    np.not_equal(kind[1:], kind[:-1], out=keep[1:])
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    return kind[keep], np.append(0, np.cumsum(keep))[offsets]


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, document row) of every n-gram of a block of texts."""
    _, _, word, row = find_words(LOWER[data], offsets)
    shape = find_words(*_shapes(data, offsets))[2] ^ _SHAPE
    near = np.flatnonzero(row[1:] == row[:-1])
    pair = np.where(word[near] == word[near + 1], _AGAIN, word[near] * _PAIR + word[near + 1])
    shapes = shape[near] * _PAIR + shape[near + 1]
    grams = np.concatenate([word, shape, pair, shapes])
    return (mix(grams * _K) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([row, row, row[near], row[near]])


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct buckets and their values."""
    for _, data, offsets in text_blocks(texts):
        bucket, row = ngrams(data, offsets)
        key, count = np.unique(row << BITS | bucket, return_counts=True)
        edges = np.searchsorted(key, np.arange(len(offsets)) << BITS)
        for a, b in zip(edges, edges[1:]):
            yield (key[a:b] & (BUCKETS - 1)).astype(np.int32), (count[a:b] / np.sqrt(max(count[a:b].sum(), 1))).astype(np.float32)


class Learner:
    """Follow the regularised leader: per weight, the sums of gradients (``z``) and
    of their squares (``n``). The last weight belongs to a constant feature."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        at, x = np.append(at, BUCKETS), np.append(x, 1.0)
        w = self.weights(at)
        gradient = (chance(w @ x) - label) * x
        after = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(after) - np.sqrt(self.n[at])) / ALPHA * w
        self.n[at] = after


def chance(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from documents (doc_id, text) and their labels (doc_id,
    label: 0 or 1). Rows without an id or a label are left out. Of more than
    ``sample`` labelled ids, those with the smallest hashes are read."""
    known = labels.select("doc_id", F.col("label").cast("int")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    place = F.xxhash64(F.lit("order"), "doc_id")
    chosen = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(place, "doc_id").limit(sample)

    @F.arrow_udf("struct<bucket:array<int>,value:array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [*_features(texts)]
        lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, part)]).astype(np.int32), np.concatenate(part)) for part in zip(*rows)]
        return pa.StructArray.from_arrays(lists, ["bucket", "value"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = Learner()
        for batch in batches:
            found = batch["f"]
            for label, at, x in zip(batch["label"].to_pylist(), found.field("bucket"), found.field("value")):
                one.learn(at.values.to_numpy(), x.values.to_numpy(), label)
        yield pa.RecordBatch.from_pydict({"weights": [one.weights().astype(np.float32).tobytes()]})

    read = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", place.alias("place"), "doc_id", features("text").alias("f"))
    # Updates depend on one another, so one task reads the bounded sample as a stream.
    rows = read.repartition(1).sortWithinPartitions("place", "doc_id").select("label", "f").mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(rows[0][0], np.float32) if rows else np.zeros(BUCKETS + 1, np.float32)


def quality_score(text: Column | str, weights: np.ndarray) -> Column:
    """The chance from 0 to 1 that a text is good. Null texts count as empty, and
    those have only the constant feature."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in text_blocks(texts):
            bucket, row = ngrams(data, offsets)
            size = len(offsets) - 1
            total = np.bincount(row, weights[bucket], size) / np.sqrt(np.maximum(np.bincount(row, minlength=size), 1))
            out.append(chance(total + weights[BUCKETS]))
        return pa.array(np.concatenate(out or [np.zeros(0)]))

    return run(text)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score. A fifth of the documents, by the checksum of
    the id, is held out from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"))
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = train(docs.filter(~F.col("held_out")), labels)
    scored = docs.select("doc_id", "held_out", quality_score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
