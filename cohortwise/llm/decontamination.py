"""Benchmark decontamination by shared character q-grams.

A passage of ``WINDOW`` bytes within ``EDITS`` edits of a benchmark item keeps at
least ``WINDOW + 1 - Q - Q * EDITS`` of its q-grams, all near one diagonal
(position in the document less position in the item). So each document's q-gram
hits are counted in overlapping diagonal bands; bands below that bound are
dropped, and the rest are settled by aligning the passage inside its band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.blocks import LOWER, read_documents, text_blocks

Q = 12
WINDOW = 80
EDITS = 5
#: Items are matched in blocks of about this many bytes.
ITEM_BYTES = 8 << 20

_TABLE_BITS = 24
MATCHES = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def gram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` = 12 bytes at each position."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.empty(len(data) - 7, np.uint64)
    for shift in range(8):
        size = (len(data) - shift) // 8
        eight[shift::8] = data[shift : shift + 8 * size].view("<u8")
    last = eight[4 : n + 4] >> np.uint64(32)  # the four bytes that the first eight leave over
    code = (eight[:n] ^ last * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0x9E3779B97F4A7C15)
    return (code ^ code >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


def edit_distance(a: bytes, b: bytes, most: int) -> int:
    """Fewest edits that turn ``a`` into some part of ``b``; ``most`` + 1 if more.
    Only cells that such a path can reach are filled."""
    if a in b:
        return 0
    slack = len(b) - len(a) + most
    row = {j: 0 for j in range(max(0, slack) + 1)}
    for i, x in enumerate(a, 1):
        new: dict[int, int] = {}
        for j in range(max(0, i - most), min(len(b), i + slack) + 1):
            cost = min(row.get(j, most) + 1, new.get(j - 1, most) + 1, row.get(j - 1, most + 1) + (j == 0 or b[j - 1] != x))
            if cost <= most:
                new[j] = cost
        if not new:
            return most + 1
        row = new
    return min(row.values())


@dataclass
class ItemIndex:
    """The q-grams of a block of benchmark items."""

    ids: list[int]
    texts: list[bytes]
    codes: np.ndarray  # sorted, one per q-gram of an item
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        texts = [LOWER[np.frombuffer(t.encode(), np.uint8)].tobytes() for _, t in items]
        codes = [gram_codes(np.frombuffer(t, np.uint8)) for t in texts]
        item = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
        offset = np.concatenate([np.arange(len(c)) for c in codes] or [np.zeros(0, np.int64)])
        flat = np.concatenate(codes or [np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        return cls([i for i, _ in items], texts, flat[order], item[order], offset[order])

    def table(self) -> np.ndarray:
        found = np.zeros(1 << _TABLE_BITS, bool)
        found[self.codes >> np.uint64(64 - _TABLE_BITS)] = True
        return found

    def hits(self, data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, item, offset) of every q-gram that data and items share."""
        out = []
        step = 1 << 19
        for lo in range(0, max(0, len(data) - Q + 1), step):
            code = gram_codes(LOWER[data[lo : lo + step + Q - 1]])
            at = np.flatnonzero(table[code >> np.uint64(64 - _TABLE_BITS)])
            first = np.searchsorted(self.codes, code[at], "left")
            n = np.searchsorted(self.codes, code[at], "right") - first
            place = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
            out.append((np.repeat(at + lo, n), self.item[place], self.offset[place]))
        if not out:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*out))


def _passages(offset: np.ndarray, size: int, window: int, least: int) -> np.ndarray:
    """Where passages of ``window`` bytes begin in an item of ``size`` bytes that
    hold ``least`` or more of the q-grams at ``offset``, fullest first."""
    found = np.zeros(size + 1, np.int64)
    found[offset + 1] = 1
    total = np.cumsum(found)
    held = total[window - Q + 1 : size - Q + 2] - total[: size - window + 1]
    at = np.flatnonzero(held >= least)
    return at[np.argsort(-held[at], kind="stable")]


def _search(texts: pa.Array, index: ItemIndex, table: np.ndarray) -> list[list[tuple[int, int, int, int]]]:
    out: list[list[tuple[int, int, int, int]]] = [[] for _ in range(len(texts))]
    width = 2 * (EDITS + 1)
    for first, data, offsets in text_blocks(texts):
        position, item, offset = index.hits(data, table)
        row = np.searchsorted(offsets, position, "right") - 1
        inside = position + Q <= offsets[row + 1]
        position, item, offset, row = (x[inside] for x in (position, item, offset, row))
        sizes = np.array([len(t) for t in index.texts], np.int64)
        window = np.minimum(sizes, WINDOW)
        edits = window * EDITS // WINDOW
        least = np.maximum(window + 1 - Q - Q * edits, 1)
        done = set()
        for half in (0, EDITS + 1):  # two sets of bands, each half a band apart
            band = (position - offset + half) // width
            key = np.stack([row, item, band]) if len(row) else np.zeros((3, 0), np.int64)
            order = np.lexsort(key[::-1])
            key = key[:, order]
            edge = np.flatnonzero(np.any(key[:, 1:] != key[:, :-1], axis=0)) + 1
            for a, b in zip([0, *edge], [*edge, len(order)]):
                if b - a < (least[key[1, a]] if b > a else 1):
                    continue
                r, i = int(key[0, a]), int(key[1, a])
                if (r, i) in done:
                    continue
                mine = order[a:b]
                found = _align(data, offsets, r, index.texts[i], position[mine], offset[mine], int(window[i]), int(edits[i]), int(least[i]))
                if found:
                    done.add((r, i))
                    text = data[offsets[r] : offsets[r + 1]]
                    start, end = (int(((text[:p] & 0xC0) != 0x80).sum()) for p in found[:2])
                    out[first + r].append((index.ids[i], start, end, found[2]))
    return out


def _align(data: np.ndarray, offsets: np.ndarray, r: int, item: bytes, position: np.ndarray, offset: np.ndarray, window: int, edits: int, least: int) -> tuple[int, int, int] | None:
    """The first passage of the item that the document holds within the budget."""
    for at in _passages(offset, len(item), window, least):
        near = (offset >= at) & (offset <= at + window - Q)
        diagonal = position[near] - offset[near]
        lo = max(int(offsets[r]), int(diagonal.min()) + at - edits)
        hi = min(int(offsets[r + 1]), int(diagonal.max()) + at + window + edits)
        distance = edit_distance(item[at : at + window], LOWER[data[lo:hi]].tobytes(), edits)
        if distance <= edits:
            return lo - int(offsets[r]), hi - int(offsets[r]), distance
    return None


def find_items(text: Column | str, index: ItemIndex) -> Column:
    """Benchmark items in each text: an array of (item_id, start, end, edits),
    one entry per item, with the rough place (code points) of one shared
    passage. Letter case A-Z is ignored. Null texts hold nothing."""
    tables = []

    @F.arrow_udf(MATCHES)
    def run(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(index.table())
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
        return pa.array([[dict(zip(("item_id", "start", "end", "edits"), m)) for m in found] for found in _search(texts, index, tables[0])], kind)

    return run(text)


def item_blocks(items: DataFrame, block_bytes: int = ITEM_BYTES) -> list[ItemIndex]:
    """Indexes over all items (item_id, text), each of bounded size. Null texts
    and texts under ``Q`` bytes can't be matched and are left out."""
    usable = items.select("item_id", "text").filter(F.octet_length("text") >= Q)
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return [ItemIndex.build([(r.item_id, r.text) for r in usable.filter(part == b).orderBy("item_id", "text").collect()]) for b in range(blocks)]


def matches(text: Column | str, indexes: list[ItemIndex]) -> Column:
    return F.concat(*(find_items(text, index) for index in indexes))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each benchmark item that a document holds a passage of."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = read_documents(spark, data_dir).select("doc_id", F.explode(matches("text", item_blocks(items))).alias("m"))
    return found.select("doc_id", "m.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every document that holds a benchmark passage."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return docs.filter(F.size(matches("text", item_blocks(items))) == 0)
