"""Secret scan with a trigram index.

Each rule's pattern is turned into a Boolean query over trigrams that any match
must contain. A block of documents is indexed by the trigrams the queries use,
postings are intersected and united, and only the documents left are searched
with the pattern itself. Rules without a mandatory trigram search every
document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import product
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.blocks import LOWER, read_documents, text_blocks

#: (kind, pattern, group whose length counts, least length), in reporting order.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 0),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36}", 0, 0),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    ("google", r"AIza[0-9A-Za-z_-]{35}", 0, 0),
)
BASE_KINDS = ("assign", "access", "hex")
#: Strings that one part of a pattern may stand for before it counts as free.
MOST_STRINGS = 32

#: Trigram query: alternatives, each a set of trigrams that occur together. None: no constraint.
Query = frozenset[frozenset[str]] | None


def _either(a: Query, b: Query) -> Query:
    return None if a is None or b is None else a | b


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return a if b is None else b
    return frozenset(x | y for x, y in product(a, b))


def _needs(strings: set[str] | None) -> Query:
    """The trigrams of a part that reads as one of ``strings``."""
    if not strings or min(map(len, strings)) < 3:
        return None
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _read(parts: list) -> tuple[set[str] | None, Query]:
    """(all strings the parts can match, if few; their trigram query)."""
    run: set[str] = {""}
    query: Query = None
    whole = True
    for op, arg in parts:
        name = str(op)
        strings, inner = None, None
        if name == "LITERAL":
            strings = {chr(arg).lower()}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
            strings = {chr(c).lower() for _, c in arg}
        elif name == "SUBPATTERN":
            strings, inner = _read(arg[3])
        elif name == "BRANCH":
            read = [_read(branch) for branch in arg[1]]
            strings = None if any(s is None for s, _ in read) else set().union(*(s for s, _ in read))
            inner = read[0][1]
            for _, q in read[1:]:
                inner = _either(inner, q)
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            low, high, repeated = arg
            strings, inner = _read(repeated)
            if strings is not None and int(high) <= 1:
                strings = strings | {""} if low == 0 else strings
            elif strings is not None:
                strings, inner = None, _needs(strings)
            inner = inner if low else None
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
        else:
            query, whole = _both(_both(query, _needs(run)), inner if strings is None else _needs(strings)), False
            run = {""}
    return (run if whole else None), _both(query, _needs(run))


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every match of ``pattern`` contains."""
    return _read(list(regex_parser.parse(pattern)))[1]


def _postings(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray, trigrams: dict[int, str]) -> dict[str, np.ndarray]:
    """Rows of the block's documents that contain each wanted trigram."""
    found: dict[int, list[np.ndarray]] = {}
    for lo in range(0, max(0, len(data) - 2), 1 << 19):
        b = LOWER[data[lo : lo + (1 << 19) + 2]].astype(np.uint32)
        code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        at = np.flatnonzero(wanted[code])
        row = np.searchsorted(offsets, at + lo, side="right") - 1
        same = at + lo + 3 <= offsets[row + 1]
        at, row = at[same], row[same]
        for value in np.unique(code[at]):
            found.setdefault(int(value), []).append(row[code[at] == value])
    return {trigrams[value]: np.unique(np.concatenate(rows)) for value, rows in found.items()}


def make_scanner(rules=RULES) -> Callable[[pa.Array], list[list[tuple[int, int, int]]]]:
    """A function from texts to each text's spans (start, rule number, end)."""
    compiled = [(re.compile(p, re.ASCII), group, least, trigram_query(p)) for _, p, group, least in rules]
    grams = {g for *_, q in compiled if q for alternative in q for g in alternative if g.isascii()}
    trigrams = {ord(g[0]) << 16 | ord(g[1]) << 8 | ord(g[2]): g for g in grams}
    wanted = np.zeros(1 << 24, dtype=bool)
    wanted[list(trigrams)] = True
    none = np.zeros(0, np.int64)

    def scan(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for row, data, offsets in text_blocks(texts):
            postings = _postings(data, offsets, wanted, trigrams)
            block = texts.slice(row, len(offsets) - 1)
            for number, (pattern, group, least, query) in enumerate(compiled):
                rows = np.arange(len(block))
                if query is not None:
                    hits = []
                    for alternative in query:
                        lists = sorted((postings.get(g, none) for g in alternative if g.isascii()), key=len)
                        both = lists[0] if lists else rows
                        for other in lists[1:]:
                            both = np.intersect1d(both, other, assume_unique=True)
                        hits.append(both)
                    rows = np.unique(np.concatenate(hits))
                for i in rows:
                    for m in pattern.finditer(block[int(i)].as_py() or ""):
                        if len(m[group]) >= least:
                            spans[row + int(i)].append((m.start(), number, m.end()))
        return [sorted(s) for s in spans]

    return scan


def find_secrets(text: Column | str, rules=RULES) -> Column:
    """An array of (kind, start, end) structs per text: code points, end
    exclusive, by start and then rule order. Null texts count as empty; a match
    below its rule's least length is dropped, as is nothing else."""

    scanners = []  # made once in each Python worker's copy of the function

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        if not scanners:
            scanners.append(make_scanner(rules))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": rules[k][0], "start": a, "end": b} for a, k, b in s] for s in scanners[0](texts)], kind)

    return scan(text)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined in the order they have."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of
    their spans, and all spans found."""
    found = read_documents(spark, data_dir).select("doc_id", find_secrets("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
