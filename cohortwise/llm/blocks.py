"""Arrow text columns as NumPy byte blocks of bounded size.

Spark hands a task Arrow batches of documents. These helpers cut a batch into
blocks of a few megabytes, find its words without making a Python object for
each, and give every word a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 2 << 20

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: The white space that separates words: space and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_K = 0x9E3779B97F4A7C15


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, offsets) blocks.

    A block holds whole documents, at most ``max_bytes`` of them unless a single
    document is longer. Nulls count as empty texts. ``offsets`` has one entry
    more than the block has documents.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every output bit depends on every input bit."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _K, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def find_words(data: np.ndarray, offsets: np.ndarray, window: int = BLOCK_BYTES) -> tuple[np.ndarray, ...]:
    """All words of a block: (start, end, 64-bit hash, document row) arrays.

    Words are maximal runs without white space inside one document. The bytes
    are read window by window, cut at white space or a document's start, so one
    giant document needs no more working memory than the window.
    """
    n = len(data)
    parts = []
    lo = 0
    while lo < n:
        hi = min(lo + window, n)
        if hi < n:
            gap = np.flatnonzero(IS_SPACE[data[lo:hi]])
            cut = max(lo + int(gap[-1]) + 1 if len(gap) else lo, int(offsets[np.searchsorted(offsets, hi, "right") - 1]))
            while cut <= lo:  # one word fills the window: read on to its end
                gap = np.flatnonzero(IS_SPACE[data[hi : hi + window]])
                doc_end = int(offsets[np.searchsorted(offsets, lo, "right")])
                nearest = hi + int(gap[0]) + 1 if len(gap) else hi + window
                hi = min(nearest, doc_end)
                if len(gap) or hi == doc_end:
                    cut = hi
            hi = cut
        parts.append(_words_of(data[lo:hi], offsets, lo))
        lo = hi
    if not parts:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    start, end, h = (np.concatenate(p) for p in zip(*parts))
    return start, end, h, np.searchsorted(offsets, start, side="right") - 1


def _words_of(data: np.ndarray, offsets: np.ndarray, base: int) -> tuple[np.ndarray, ...]:
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    cuts = offsets[np.searchsorted(offsets, base) : np.searchsorted(offsets, base + len(data))] - base
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    begins[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    ends = inside[:-1] & ~inside[1:]
    before = cuts[cuts > 0] - 1
    ends[before] = inside[before]
    end = np.flatnonzero(ends) + 1
    if not len(start):
        return start, end, np.zeros(0, np.uint64)
    length = end - start
    total = int(length.sum())
    first = np.cumsum(length) - length
    place = np.arange(total) - np.repeat(first, length)
    letters = data[inside[:-1]].astype(np.uint64) + np.uint64(1)
    letters *= _powers(int(length.max()))[place]
    return start + base, end + base, mix(np.add.reduceat(letters, first))
