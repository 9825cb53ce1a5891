"""Scoring texts with a weighted backoff automaton.

The automaton's states are a root and the training words. From a word's state, arcs
lead on for all pairs that training shows ``LEAST_SEEN`` times or more; its failure
arc leads to the root, which has an arc for every training word and a failure arc
for all new ones together. Discounted counts give the weights. A text is read once
from left to right, carrying the state and adding up log probabilities.

The automaton grows with the corpus and is never gathered in one place. Documents
are dealt into segments of bounded size. Two questions go round all segments, each
answered with totals over the corpus:

1. How often does training show each word and each pair of the segment?
2. How many arcs leave each word's state, and how often does training show them and
   the words they lead to? This gives the weight of the failure arc.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.blocks import LOWER, find_words, mix, read_documents, text_blocks

#: About how many bytes of text one segment holds.
SEGMENT_BYTES = 8 << 20
#: How often training must show a pair to give it an arc.
LEAST_SEEN = 2
#: Taken off each count for what training has not shown.
DISCOUNT = 0.5
#: Stands for the end of a document among word hashes.
END = np.uint64(1)

ASKED = "question int, target int, segment int, hashes binary, counts binary"
ANSWERED = "question int, target int, segment int, totals binary, tokens long, kinds long"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_ONE, _K = np.uint64(1), np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(token hashes, document rows) of a text column, block by block and in
    reading order; each document closes with ``END``."""
    for first, data, offsets in text_blocks(texts):
        _, _, h, row = find_words(LOWER[data], offsets)
        ends = np.cumsum(np.bincount(row, minlength=len(offsets) - 1))
        yield np.insert(h, ends, END), first + np.insert(row, ends, np.arange(len(offsets) - 1))


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte plane by byte plane and compressed, as the highest planes
    of small numbers hold only zeros."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _numbers(planes: pa.Scalar, kind: type) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(planes.as_buffer()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(data.T).view(kind)[:, 0]


def _edges(hashes: np.ndarray, targets: int) -> np.ndarray:
    """Where the ranges of ``targets`` equal parts begin and end among sorted hashes."""
    inner = np.searchsorted(hashes, np.arange(1, targets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // targets))
    return np.concatenate([[0], inner, [len(hashes)]])


def _question(number: int, segment: int, hashes: np.ndarray, counts: np.ndarray, targets: int) -> pa.Table:
    """Distinct sorted hashes with rows of counts, dealt to ``targets`` by range.
    Every target is asked, as each answers with its share of the totals."""
    edges = _edges(hashes, targets)
    parts = [slice(a, b) for a, b in zip(edges, edges[1:])]
    same = lambda value: pa.array([value] * targets, pa.int32())
    return pa.table({
        "question": same(number), "target": pa.array(range(targets), pa.int32()), "segment": same(segment),
        "hashes": pa.array([_planes(np.diff(hashes[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
        "counts": pa.array([_planes(counts[:, part].ravel()) for part in parts], pa.binary()),
    })


def _answer(asked: pa.Table) -> pa.Table:
    """One target's totals of each count over all segments, and whether the asking
    segment is the first to hold the hash; with them, how many tokens and kinds of
    words the target's range has in training."""
    asked = asked.sort_by("segment")
    lists = [np.cumsum(_numbers(planes, np.uint64), dtype=np.uint64) for planes in asked["hashes"]]
    counts = np.concatenate([_numbers(c, np.int64).reshape(-1, len(h)) for c, h in zip(asked["counts"], lists) if len(h)] or [np.zeros((1, 0), np.int64)], axis=1)
    joint = np.concatenate(lists)
    order = np.argsort(joint, kind="stable")
    ranked = joint[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
    begins, place = np.flatnonzero(new), np.cumsum(new) - 1
    sums = np.add.reduceat(counts[:, order], begins, axis=1) if len(begins) else counts
    totals = np.empty((len(counts) + 1, len(joint)), np.int64)
    totals[:-1, order], totals[-1, order] = sums[:, place], new
    word = sums[0][ranked[begins] & _ONE == 0]
    ends = np.cumsum([len(part) for part in lists])[:-1]
    same = lambda value: pa.array([int(value)] * len(lists), pa.int64())
    return pa.table({
        "question": asked["question"], "target": asked["target"], "segment": asked["segment"],
        "totals": pa.array([_planes(part.ravel()) for part in np.split(totals, ends, axis=1)], pa.binary()),
        "tokens": same(word.sum()), "kinds": same(np.count_nonzero(word)),
    })


def _totals(answers: pa.Table, question: int, hashes: np.ndarray, targets: int) -> np.ndarray:
    """The answers in the order of the sorted hashes, one row for each count."""
    rows = {t: totals for q, t, totals in zip(answers["question"].to_pylist(), answers["target"].to_pylist(), answers["totals"]) if q == question}
    sizes = np.diff(_edges(hashes, targets))
    return np.concatenate([_numbers(rows[k], np.int64).reshape(-1, size) for k, size in enumerate(sizes) if size], axis=1)


class Segment:
    """A segment's tokens in reading order, and its distinct words and pairs.

    Hashes of words are even, those of pairs odd. ``word`` and ``pair`` give each
    token's place among the distinct hashes; a document's first token ends no pair.
    """

    def __init__(self, texts: pa.Table) -> None:
        parts = [*_tokens(texts["text"])]
        h, self.row = (np.concatenate(part) for part in zip(*parts))
        self.later = np.flatnonzero(self.row[1:] == self.row[:-1]) + 1
        pairs = mix(h[self.later - 1] * _K + h[self.later]) | _ONE
        self.hashes, place = np.unique(np.concatenate([h & ~_ONE, pairs]), return_inverse=True)
        self.word, self.pair = place[: len(h)], place[len(h) :]

    def seen(self, learn: np.ndarray) -> np.ndarray:
        """How often the documents ``learn`` show each word and pair."""
        weights = np.concatenate([learn[self.row], learn[self.row[self.later]]])
        return np.bincount(np.concatenate([self.word, self.pair]), weights, len(self.hashes)).astype(np.int64)

    def states(self, total: np.ndarray) -> np.ndarray:
        """Words that training shows often enough for an arc to leave them."""
        return np.flatnonzero((self.hashes & _ONE == 0) & (total >= LEAST_SEEN))

    def leaving(self, total: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each word's state, the number of its arcs that no earlier segment
        holds, their counts and those of the words they lead to."""
        pair, at = np.unique(self.pair, return_index=True)
        own = (total[pair] >= LEAST_SEEN) & (first[pair] > 0)
        pair, at = pair[own], self.later[at[own]]
        sums = np.zeros((3, len(self.hashes)), np.int64)
        for out, n in zip(sums, (np.ones(len(pair), np.int64), total[pair], total[self.word[at]])):
            np.add.at(out, self.word[at - 1], n)
        return sums


def _read(texts: pa.Table, answers: pa.Table, targets: int) -> pa.Table:
    """Both scores of a segment's documents."""
    one, size = Segment(texts), texts.num_rows
    total = _totals(answers, 1, one.hashes, targets)[0]
    whole = answers.filter(pc.equal(answers["question"], 1))
    tokens, kinds = (pc.sum(whole[column]).as_py() for column in ("tokens", "kinds"))

    failure, states = np.zeros(len(total)), one.states(total)
    if len(states):
        arcs, n, reached, _ = _totals(answers, 2, one.hashes[states], targets)
        left = 1 - (n - DISCOUNT * arcs) / total[states]
        free = 1 - (reached - DISCOUNT * arcs) / tokens
        failure[states] = np.log10(np.maximum(left, 1e-9) / np.maximum(free, 1e-9))

    count = total[one.word]
    new = np.log10(DISCOUNT * max(kinds, 1) / max(tokens, 1))
    step = np.where(count > 0, np.log10(np.maximum(count - DISCOUNT, DISCOUNT) / max(tokens, 1)), new)
    state, n = one.word[one.later - 1], total[one.pair]
    arc = np.log10(np.maximum(n - DISCOUNT, DISCOUNT) / np.maximum(total[state], 1))
    step[one.later] = np.where(n >= LEAST_SEEN, arc, failure[state] + step[one.later])
    sums = lambda weights=None: np.bincount(one.row, weights, size)
    return pa.table({
        "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": sums(), "n_known": sums(count > 0).astype(np.int64),
        "train_tokens": np.full(size, tokens, np.int64), "base_score": sums(np.log10((count + 1) / (tokens + kinds + 1))), "score": sums(step),
    })


def score_texts(docs: DataFrame, held_out: Column, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Score every document (doc_id, text) by a model of those not held out.

    Tokens are the words, A-Z in lower case, and one end per document; null texts
    have only the end. ``base_score`` is the log10 probability by add-one word
    counts, ``score`` that of the automaton. Without training documents every word
    is new.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = -(-size // segment_bytes) + 1
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(segments)).cast("int")
    dealt = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"), place.alias("segment"))

    def ask_counts(texts: pa.Table) -> pa.Table:
        one = Segment(texts)
        return _question(1, texts["segment"][0].as_py(), one.hashes, one.seen(~texts["held_out"].to_numpy())[None], segments)

    def ask_arcs(texts: pa.Table, answers: pa.Table) -> pa.Table:
        one = Segment(texts)
        total, first = _totals(answers, 1, one.hashes, segments)
        states = one.states(total)
        return _question(2, texts["segment"][0].as_py(), one.hashes[states], one.leaving(total, first)[:, states], segments)

    def read(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return _read(texts, answers, segments)

    by_segment = dealt.groupBy("segment")
    counts = by_segment.applyInArrow(ask_counts, ASKED).groupBy("target").applyInArrow(_answer, ANSWERED)
    arcs = by_segment.cogroup(counts.groupBy("segment")).applyInArrow(ask_arcs, ASKED).groupBy("target").applyInArrow(_answer, ANSWERED)
    return by_segment.cogroup(counts.union(arcs).groupBy("segment")).applyInArrow(read, RESULT)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by the checksum of the id, is
    held out from training."""
    return score_texts(read_documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
