"""How two tokenizers cut the same texts, and which of their tokens belong together.

Each text is encoded by a byte-level BPE vocabulary (A) and a SentencePiece one (B).
Where a token of both ends at the same byte, the two are linked, and the links cut a
text into groups of tokens that cover the same bytes. The more often the whole corpus
links a pair of tokens, the better one can stand in for the other.

1. The texts are encoded once and kept as token ids.
2. The distinct pairs get a minimal perfect hash, so that a plain vector can count
   them: every task counts its links in one, and the vectors are added up in a tree.
3. The documents are aligned again and look up the counts of their pairs. The pair
   kept at each place of the hash is compared first.

A vector has at most ``MOST_PAIRS`` places. Where the corpus has more pairs, they are
dealt into several parts by their B token, which are counted one after the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortwise.llm.blocks import mix, read_documents
from cohortwise.session import scratch_path

#: Pairs counted at once; a task then needs some 30 bytes for each.
MOST_PAIRS = 1 << 22
#: Places of the count vectors that are added up together, and vectors at the lowest level of the tree.
SLICE = 1 << 16
BRANCHES = 16
#: Tokens aligned at once.
TOKENS = 1 << 20

#: How byte-level BPE parts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ENCODED = "row long, doc_id long, a binary, b binary"
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones
    for themselves, the others counted on from code point 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass
class Vocabularies:
    """Both vocabularies. Tasks get them by value, not as files."""

    ranks: dict[bytes, int]
    pieces: bytes  # a serialized SentencePiece model

    @classmethod
    def load(cls, folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> Vocabularies:
        """Read both from ``folder`` (``TOKENIZER_DIR`` unless given)."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, a), encoding="utf-8") as f:
            file = json.load(f)
        special = {token["content"] for token in file["added_tokens"]}
        letters, vocabulary = _byte_letters(), file["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{a}: ids don't follow the order of merges")
        with open(os.path.join(folder, b), "rb") as f:
            return cls({bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in special}, f.read())

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pieces": self.pieces}

    @cached_property
    def a(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        out = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            out[i] = token
        return out

    @cached_property
    def b_bytes(self) -> list[bytes]:
        texts = (self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))
        return [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Ids by A and by B as 32-bit integers; none if either loses a byte."""
        if not text:
            return b"", b""
        a, b, whole = self.a.encode_ordinary(" " + text), self.b.encode(text), b" " + text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return b"", b""
        return np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()


def encode_both(docs: DataFrame, words: Vocabularies) -> DataFrame:
    """The ids of every document (doc_id, text), with a number for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [words.encode(text.as_py()) for text in batch["text"]]
            a, b = ([zstandard.compress(ids, 1) for ids in part] for part in zip(*pairs)) if pairs else ([], [])
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["row", "doc_id", "a", "b"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


class Aligned:
    """Some documents' tokens end to end, and where tokens of A and B end together:
    the ``i``-th of A with the ``j``-th of B."""

    def __init__(self, a: list[bytes], b: list[bytes], a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        self.a, self.b = (np.frombuffer(b"".join(part), np.int32) for part in (a, b))
        self.n_a, self.n_b = (np.array([len(ids) // 4 for ids in part], np.int64) for part in (a, b))
        a_ends, b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        ends = np.zeros((2, (a_ends[-1] if len(a_ends) else 0) + 1), bool)
        ends[0, a_ends], ends[1, b_ends] = True, True
        self.i, self.j = np.flatnonzero(ends[1, a_ends]), np.flatnonzero(ends[0, b_ends])
        self.row = np.searchsorted(np.cumsum(self.n_a), self.i, "right")

    def pairs(self) -> np.ndarray:
        return self.a[self.i].astype(np.int64) << 32 | self.b[self.j]

    def digests(self) -> list[str]:
        """A hash of each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        before_a, before_b = np.append(0, self.i[:-1] + 1), np.append(0, self.j[:-1] + 1)
        written = np.zeros(len(self.a) + len(self.b), "S12")
        for ids, last, shift, mark in ((self.a, self.i, before_b, b"|"), (self.b, self.j, self.i + 1, b";")):
            if len(ids):
                numbers = np.char.add(np.arange(ids.max() + 1).astype("S11"), b",")
                ends = np.char.add(np.arange(ids.max() + 1).astype("S11"), mark)
                texts = numbers[ids]
                texts[last] = ends[ids[last]]
                written[np.arange(len(ids)) + np.repeat(shift, np.diff(last, prepend=-1))] = texts
        edges = np.append(0, np.cumsum(self.n_a + self.n_b))
        return [sha256(written[lo:hi].tobytes().translate(None, b"\0")[:-1]).hexdigest() if hi > lo else "" for lo, hi in zip(edges, edges[1:])]


class PerfectHash:
    """Gives each of ``n`` distinct keys a place from 0 to n - 1.

    Keys are thrown at twice as many bits as there are keys. Those that hit a bit
    alone keep it, the others are thrown again at the next level. A key's place is
    the number of kept bits before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.starts, kept = [0], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = self._throw(keys, len(kept), size)
            hits = np.bincount(at, minlength=size)
            kept.append(np.packbits(hits == 1, bitorder="little").view(np.uint64))
            self.starts.append(self.starts[-1] + size)
            keys = keys[hits[at] > 1]
        self.bits = np.concatenate([*kept, np.zeros(1, np.uint64)])
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)

    @staticmethod
    def _throw(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; any place for keys that were not given."""
        out, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (start, stop) in enumerate(zip(self.starts, self.starts[1:])):
            at = self._throw(keys[left], level, stop - start) + start
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = word >> bit & np.uint64(1) > 0
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (self.before[at >> 6] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return out


def _parts(batches: Iterator[pa.RecordBatch], words: Vocabularies) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Encoded documents, some ``TOKENS`` at a time, aligned."""
    a_sizes, b_sizes = (np.array([*map(len, part)]) for part in (words.a_bytes, words.b_bytes))
    for batch in batches:
        a, b, lo, size = [], [], 0, 0
        for k, (x, y) in enumerate(zip(batch["a"], batch["b"]), 1):
            a.append(zstandard.decompress(x.as_buffer()))
            b.append(zstandard.decompress(y.as_buffer()))
            size += len(a[-1]) // 4
            if size > TOKENS or k == batch.num_rows:
                yield batch.slice(lo, k - lo), Aligned(a, b, a_sizes, b_sizes)
                a, b, lo, size = [], [], k, 0


def distinct_pairs(encoded: DataFrame, words: Vocabularies) -> DataFrame:
    """Every pair of token ids that some document links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.int64)
        for _, one in _parts(batches, words):
            known = np.union1d(known, one.pairs())
            if len(known) > MOST_PAIRS:
                yield pa.RecordBatch.from_pydict({"pair": known})
                known = known[:0]
        yield pa.RecordBatch.from_pydict({"pair": known})

    return encoded.mapInArrow(run, "pair long").distinct()


def count_pairs(encoded: DataFrame, words: Vocabularies, place: PerfectHash, pairs: np.ndarray) -> np.ndarray:
    """How many links hold each of ``pairs``, which stand at their places."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pairs), np.int64)
        for _, one in _parts(batches, words):
            found = one.pairs()
            at = place(found)
            total += np.bincount(at[pairs[at] == found], minlength=len(pairs))
        slices = range(0, len(pairs), SLICE)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array([lo // SLICE for lo in slices], pa.int32()),
            "branch": pa.array([TaskContext.get().partitionId() % BRANCHES] * len(slices), pa.int32()),
            "counts": [zstandard.compress(total[lo : lo + SLICE].tobytes(), 1) for lo in slices],
        })

    def add(part: pa.Table) -> pa.Table:
        total = reduce(np.add, (np.frombuffer(zstandard.decompress(c.as_buffer()), np.int64) for c in part["counts"]))
        return part.slice(0, 1).set_column(2, "counts", pa.array([zstandard.compress(total.tobytes(), 1)], pa.binary()))

    sums = encoded.mapInArrow(count, "slice int, branch int, counts binary")
    for level in (("slice", "branch"), ("slice",)):
        sums = sums.groupBy(*level).applyInArrow(add, "slice int, branch int, counts binary")
    rows = sorted((r["slice"], r["counts"]) for r in sums.collect())
    return np.frombuffer(b"".join(zstandard.decompress(c) for _, c in rows), np.int64)


def _look_up(encoded: DataFrame, words: Vocabularies, pairs: np.ndarray, digests: bool) -> DataFrame:
    """Every document's alignment with the counts of ``pairs``."""
    place = PerfectHash(pairs)
    kept = np.empty_like(pairs)
    kept[place(pairs)] = pairs
    counts = count_pairs(encoded, words, place, kept)
    partner = kept & 0xFFFFFFFF
    highest = np.zeros(int(partner.max()) + 1, np.int64)
    np.maximum.at(highest, partner, counts)
    best = counts == highest[partner]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, one in _parts(batches, words):
            found, size = one.pairs(), rows.num_rows
            at = place(found)
            known = kept[at] == found
            per_row = lambda values: np.bincount(one.row[known], values[at[known]], size).astype(np.int64)
            links = np.bincount(one.row, minlength=size)
            yield pa.RecordBatch.from_pydict({
                "row": rows["row"], "doc_id": rows["doc_id"], "n_a": one.n_a, "n_b": one.n_b, "n_groups": links, "n_links": links,
                "n_best": per_row(best), "count_sum": per_row(counts), "groups_sha256": one.digests() if digests else [""] * size,
            })

    return encoded.mapInArrow(run, ALIGNED)


def align_documents(docs: DataFrame, words: Vocabularies, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """For each document (doc_id, text): its tokens by A and by B, groups, links, how
    many links hold the most frequent partner of their B token, the sum of their
    pairs' counts, and a hash of the groups.

    Null and empty texts, and those that a tokenizer can't give back byte for byte,
    have no tokens. Rows with equal ids are documents of their own.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "token-alignment")
    encode_both(docs, words).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    distinct_pairs(encoded, words).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    parts = -(-pairs.count() // most_pairs)
    if not parts:
        return encoded.selectExpr("doc_id", *(f"0L AS {name}" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), "'' AS groups_sha256")
    part = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(0xFFFFFFFF)), F.lit(parts))
    chosen = (pairs.filter(part == k).toArrow()["pair"].to_numpy() for k in range(parts))
    found = [_look_up(encoded, words, keys, digests=k == 0) for k, keys in enumerate(keys for keys in chosen if len(keys))]
    if len(found) > 1:
        same = [F.first(c).alias(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
        sums = [F.sum(c).alias(c) for c in ("n_best", "count_sum")]
        found = [reduce(DataFrame.union, found).groupBy("row").agg(*same, *sums, F.max("groups_sha256").alias("groups_sha256"))]
    return found[0].drop("row")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public tokenizers cut every document."""
    return align_documents(read_documents(spark, data_dir), Vocabularies.load())
