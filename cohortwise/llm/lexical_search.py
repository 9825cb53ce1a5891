"""Ranked lexical search the other way round: documents run through an index of queries.

The queries are the items of a table. An inverted index over their terms is small, so
every task gets it; each document's term counts are then streamed through it once.
A task keeps a heap of the best documents for each item, and the heaps are merged at
the end. One pass before that counts how many documents hold each term.

Items are taken in blocks of at most ``ITEM_BYTES``, which bounds the index; each
block takes two passes over the documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.llm.blocks import LOWER, find_words, read_documents, text_blocks

#: Documents ranked for each item.
TOP = 10
#: Items are searched for in blocks of about this many bytes.
ITEM_BYTES = 4 << 20
#: Scores of documents by items that a task holds at once.
CELLS = 1 << 22

#: Letters, digits and all beyond ASCII, A-Z in lower case; every other byte parts terms.
TERM = LOWER.copy()
TERM[[b for b in range(128) if not chr(b).isalnum()]] = 32

FOUND = "item_id long, doc_id long, score long"


class ItemIndex:
    """The documents' view of a block of items: for each term the items that hold
    it (``item``) and how often (``times``), from ``first`` on."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = sorted({item_id for item_id, _ in items})
        place = {item_id: k for k, item_id in enumerate(self.ids)}
        hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        owner = np.array([place[item_id] for item_id, _ in items], np.int64)
        for start, data, offsets in text_blocks(pa.array([text for _, text in items], pa.string())):
            _, _, h, row = find_words(TERM[data], offsets)
            hashes.append(h)
            rows.append(owner[start + row])
        self.terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
        held, self.times = np.unique(term * len(self.ids) + np.concatenate(rows), return_counts=True)
        holder, self.item = np.divmod(held, max(len(self.ids), 1))
        self.first = np.searchsorted(holder, np.arange(len(self.terms) + 1))

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of a block of documents: (document row, term, occurrences) for the terms
        that items hold, and the number of all terms of each document."""
        _, _, h, row = find_words(TERM[data], offsets)
        sizes = np.bincount(row, minlength=len(offsets) - 1)
        at = np.minimum(np.searchsorted(self.terms, h), len(self.terms) - 1)
        known = self.terms[at] == h
        key, n = np.unique(row[known] * len(self.terms) + at[known], return_counts=True)
        return *np.divmod(key, len(self.terms)), n, sizes

    def scores(self, row: np.ndarray, term: np.ndarray, worth: np.ndarray, documents: int) -> np.ndarray:
        """Each document's score for each item, given what its terms are worth."""
        size = (self.first[1:] - self.first[:-1])[term]
        posting = np.repeat(self.first[term] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        out = np.zeros((documents, len(self.ids)), np.int64)
        np.add.at(out, (np.repeat(row, size), self.item[posting]), np.repeat(worth, size) * self.times[posting])
        return out


def term_counts(docs: DataFrame, index: ItemIndex) -> tuple[np.ndarray, int, int]:
    """How many documents hold each term of the index, how many hold any term at
    all, and the number of all their terms."""
    size = len(index.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                _, term, _, sizes = index.counts(data, offsets)
                total[:size] += np.bincount(term, minlength=size)
                total[size:] += np.count_nonzero(sizes), sizes.sum()
        yield pa.RecordBatch.from_pydict({"place": np.arange(size + 2), "n": total})

    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(size + 2, np.int64)
    for place, n in rows:
        total[place] = n
    return total[:size], int(total[size]), int(total[size + 1])


def _best(docs: DataFrame, index: ItemIndex, top: int) -> DataFrame:
    """Each task's best documents for each item."""
    held, documents, length = term_counts(docs, index)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.ids]
        least = np.ones(len(heaps), np.int64)  # what a document must reach to enter a heap
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in text_blocks(batch["text"]):
                row, term, n, sizes = index.counts(data, offsets)
                size = 25 + 75 * sizes * documents // max(length, 1)
                worth = weight[term] * (10**9 * n // (1000 * n + 8 * size[row]))
                step = max(1, CELLS // len(heaps))
                for lo in range(0, len(sizes), step):
                    a, b = np.searchsorted(row, (lo, lo + step))
                    scores = index.scores(row[a:b] - lo, term[a:b], worth[a:b], min(step, len(sizes) - lo))
                    for doc, item in np.argwhere(scores >= least):
                        entry = int(scores[doc, item]), -int(ids[first + lo + doc])
                        if len(heaps[item]) < top:
                            heapq.heappush(heaps[item], entry)
                        else:
                            heapq.heappushpop(heaps[item], entry)
                            least[item] = heaps[item][0][0]
        found = [(item_id, -doc, score) for item_id, heap in zip(index.ids, heaps) for score, doc in heap]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rank, FOUND)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text): item_id,
    rank from 1, doc_id and score, equal scores by ascending doc_id.

    Terms that few documents hold weigh more, and so do terms of short documents.
    Rows of items that are equal count once; different texts under one id are
    searched for together. Documents or items without an id or a text take no part,
    and documents that share no term with an item aren't ranked for it.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    items = items.select("item_id", "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    place = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = []
    for block in range(blocks):
        index = ItemIndex([tuple(row) for row in items.filter(place == block).collect()])
        if len(index.terms):
            found.append(_best(docs, index, top))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return search(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


_TERMS_SQL = (
    r"unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
    r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"
)
BENCHMARK_SEARCH_SQL = f"""
WITH word AS (SELECT doc_id, {_TERMS_SQL} FROM documents),
held AS (SELECT doc_id, term, count(*) AS tf FROM word GROUP BY ALL),
total AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM word),
size AS (SELECT doc_id, 25 + 75 * count(*) * any_value(n_docs) // any_value(n_terms) AS m FROM word, total GROUP BY doc_id),
weight AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM held, total GROUP BY term),
asked AS (SELECT item_id, {_TERMS_SQL} FROM (SELECT DISTINCT item_id, text FROM benchmark)),
score AS (
  SELECT item_id, doc_id, CAST(sum(w * (1000000000 * tf // (1000 * tf + 8 * m))) AS BIGINT) AS score
  FROM asked JOIN weight USING (term) JOIN held USING (term) JOIN size USING (doc_id) GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM score WHERE score > 0 QUALIFY rank <= 10
"""
