"""Quality rules: plain text statistics and a likelihood-ratio test.

Words and word pairs are hashed into ``BUCKETS`` features. Their shares among
trusted documents (the target) and among all documents (the raw corpus) give two
multinomials; a document's score is its log-likelihood ratio between them per
feature. One fixed threshold decides every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.blocks import IS_SPACE, find_words, mix, read_documents, text_blocks

#: Hash buckets of words and word pairs.
BUCKETS = 10_000
#: Least mean log ratio (natural log, target over raw) of a document to keep: a little less
#: likely among trusted documents than among all is still fine.
LEAST_RATIO = -0.06
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated three-word windows

IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"


def _features(h: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, document row) of every word and every pair of neighbours."""
    pair = row[1:] == row[:-1]
    both = mix(h[:-1][pair] * np.uint64(3) + h[1:][pair])
    return (np.concatenate([h, both]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[1:][pair]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        trusted = pc.fill_null(batch.column(1), False).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_blocks(batch.column(0)):
            _, _, h, row = find_words(data, offsets)
            bucket, row = _features(h, row)
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[trusted[first + row]], minlength=BUCKETS)
    at = np.flatnonzero(raw)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(at, pa.int32()), "raw": raw[at], "target": target[at]})


def learn_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share among documents whose id is in
    ``trusted`` to its share among all. All rows count. Without a trusted
    document every ratio is 0, so nothing is dropped on its account."""
    # Ids of trusted documents grow with the corpus, so they are never broadcast.
    ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct().hint("merge")
    marked = docs.select("doc_id", "text").join(ids, "doc_id", "left")
    sums = marked.select("text", "trusted").mapInArrow(_count, "bucket int, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    counts = np.zeros((2, BUCKETS))
    counts[0, sums["bucket"]], counts[1, sums["bucket"]] = sums["raw"], sums["target"]
    if not counts[1].any():
        return np.zeros(BUCKETS)
    shares = (counts + 1) / (counts.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(shares[1] / shares[0])


def _repeated(h: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which words lie in a three-word window that its document holds twice."""
    inside = np.zeros(len(h), dtype=bool)
    if len(h) < 3:
        return inside
    at = np.flatnonzero(row[2:] == row[:-2])
    key = mix(mix(mix(h[at] + row[at].astype(np.uint64)) + h[at + 1]) + h[at + 2])
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    for step in range(3):
        inside[at[twice] + step] = True
    return inside


def _measure(texts: pa.Array, ratios: np.ndarray) -> pa.StructArray:
    n = len(texts)
    out = np.zeros((5, n), np.int64)
    ratio = np.zeros(n)
    for first, data, offsets in text_blocks(texts):
        size = len(offsets) - 1
        rows = slice(first, first + size)
        _, _, h, row = find_words(data, offsets)
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            letters = ((data & 0xC0) != 0x80) & ~IS_SPACE[data]
            out[1, first + full] = np.add.reduceat(letters, offsets[full], dtype=np.int64)
            out[2, first + full] = np.add.reduceat(IS_SYMBOL[data], offsets[full], dtype=np.int64)
        for i in full:
            lines = [line for line in data[offsets[i] : offsets[i + 1]].tobytes().split(b"\n") if line.strip()]
            out[3, first + i] = len(lines) - len(set(lines))
        out[0, rows] = np.bincount(row, minlength=size)
        out[4, rows] = np.bincount(row[_repeated(h, row)], minlength=size)
        bucket, row = _features(h, row)
        ratio[rows] = np.bincount(row, ratios[bucket], minlength=size) / np.maximum(np.bincount(row, minlength=size), 1)
    return pa.StructArray.from_arrays([*map(pa.array, out), pa.array(ratio)], names=[c.split()[0] for c in MEASURES.split(", ")])


def measure(text: Column | str, ratios: np.ndarray) -> Column:
    """A struct of text statistics: words, code points in words, symbols,
    repeated lines, words in repeated three-word windows, and the mean log ratio.
    Null texts have no words."""

    @F.arrow_udf(MEASURES)
    def run(texts: pa.Array) -> pa.Array:
        return _measure(texts, ratios)

    return run(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document; documents labelled as good are
    the trusted target."""
    docs = read_documents(spark, data_dir)
    good = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter("quality = 1")
    found = docs.select("doc_id", measure("text", learn_ratios(docs, good)).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("ratio") >= LEAST_RATIO)).alias("kept"), "ratio",
    )
