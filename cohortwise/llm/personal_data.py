"""Personal data: fixed patterns, completed by a semi-Markov random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Where such
items stand side by side, a pattern may swallow its neighbour and fail. A
semi-Markov conditional random field therefore reads each group of neighbouring
number-like words again: it scores whole spans of up to ``MOST_WORDS`` words by
their features, and dynamic programming chooses boundaries and types together.
It learns from groups that the patterns explain in full.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.blocks import read_documents

KINDS = ("email", "ip", "card", "phone")
#: Longest entity, in words.
MOST_WORDS = 5
#: About how many word groups the random field learns from.
TRAINING_GROUPS = 1000

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _octets(span: str) -> bool:
    return all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in span.split(".")))


def _is_card(span: str) -> bool:
    digits = _NO_DIGIT.sub("", span)
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(span: str) -> bool:
    return 9 <= len(_NO_DIGIT.sub("", span)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each @ is read outwards, so a long run of
    letters is passed over once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every valid pattern match, in that order."""
    found = [(0, a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for kind, pattern, valid in ((1, _IP, _octets), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def _groups(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or @, one space apart; each word
    without the punctuation around it."""
    group: list[tuple[int, int]] = []
    end = -1
    for m in _WORD.finditer(text):
        word = m[0]
        if "@" in word or _DIGIT.search(word):
            if group and (m.start() != end + 1 or text[end] != " "):
                yield group
                group = []
            core = word.strip(".,;:!?\"'#$%&*|<>=")
            start = m.start() + word.find(core)
            group.append((start, start + len(core)))
            end = m.end()
        elif group:
            yield group
            group = []
    if group:
        yield group


#: Span features, as the columns of the weight table.
FEATURES = ("any", "plus", "at", "quad", "checksum", "letter", "bracket", "dash", *(f"digits{i}" for i in range(8)), *(f"words{i}" for i in range(1, MOST_WORDS + 1)))


def _describe(span: str, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(feature vector, which of no entity and KINDS the span could be)."""
    digits = _NO_DIGIT.sub("", span)
    quad = bool(_IP.fullmatch(span)) and _octets(span)
    checksum = _is_card(span)
    mail = next(_emails(span), None) == (0, len(span))
    dialled = all(c in "+0123456789().- " for c in span) and _is_phone(span)
    on = [1, span[:1] == "+", mail, quad, checksum, any(c.isalpha() for c in span), "(" in span, "-" in span]
    size = int(np.searchsorted((1, 4, 7, 9, 13, 16, 20), len(digits), side="right"))
    vector = np.array([*on, *(i == size for i in range(8)), *(i == words for i in range(1, MOST_WORDS + 1))], float)
    return vector, np.array([words == 1, mail, quad, checksum and bool(_CARD.fullmatch(span)), dialled])


def _lattice(text: str, group: list[tuple[int, int]]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    return [(i, j, *_describe(text[group[i][0] : group[j - 1][1]], j - i)) for i in range(len(group)) for j in range(i + 1, min(i + MOST_WORDS, len(group)) + 1)]


def _scores(lattice: list, weights: np.ndarray) -> list[np.ndarray]:
    return [np.where(may, weights @ vector, -np.inf) for _, _, vector, may in lattice]


def _best(n: int, lattice: list, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best segmentation: (first word, end word, type) without type 0."""
    best, back = np.full(n + 1, -np.inf), [(0, 0)] * (n + 1)
    best[0] = 0
    for (i, j, *_), score in zip(lattice, _scores(lattice, weights)):  # by i, so best[i] is final
        kind = int(score.argmax())
        if best[i] + score[kind] > best[j]:
            best[j], back[j] = best[i] + score[kind], (i, kind)
    path, j = [], n
    while j:
        i, kind = back[j]
        path += [(i, j, kind)] * (kind > 0)
        j = i
    return path[::-1]


def fit(examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 30, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights (types x features) of highest penalised likelihood for examples of
    one word group each: its text and its true spans (kind, start, end)."""
    weights = np.zeros((len(KINDS) + 1, len(FEATURES)))
    prepared = []
    for text, spans in examples:
        group = next(_groups(text), None)
        if group:
            lattice = _lattice(text, group)
            true = {(a, b): kind + 1 for kind, a, b in spans}
            chosen = {(i, j): true[(group[i][0], group[j - 1][1])] for i, j, *_ in lattice if (group[i][0], group[j - 1][1]) in true}
            covered = {w for i, j in chosen for w in range(i, j)}
            chosen |= {(i, i + 1): 0 for i in range(len(group)) if i not in covered}
            prepared.append((len(group), lattice, chosen))
    for _ in range(rounds if prepared else 0):
        slope = -decay * weights
        for n, lattice, chosen in prepared:
            score = _scores(lattice, weights)
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0
            for (i, j, *_), s in zip(lattice, score):
                ahead[j] = np.logaddexp(ahead[j], ahead[i] + np.logaddexp.reduce(s))
            for (i, j, *_), s in zip(reversed(lattice), reversed(score)):
                behind[i] = np.logaddexp(behind[i], behind[j] + np.logaddexp.reduce(s))
            for (i, j, vector, _), s in zip(lattice, score):
                expected = np.exp(ahead[i] + s + behind[j] - ahead[n])
                if (i, j) in chosen:
                    expected[chosen[i, j]] -= 1
                slope -= np.outer(expected, vector) / len(prepared)
        weights += rate * slope
    return weights


class _Cover:
    """Spans (kind, start, end) by start, with how far they reach up to each, so
    that a question about a place in a long text takes one search."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.spans = sorted(spans, key=lambda s: s[1])
        self.starts = [s[1] for s in self.spans]
        self.ends = list(accumulate((s[2] for s in self.spans), max))

    def holds(self, start: int, end: int) -> bool:
        """Whether one span holds all of start to end."""
        before = bisect_right(self.starts, start)
        return before > 0 and self.ends[before - 1] >= end

    def meets(self, start: int, end: int) -> bool:
        """Whether a span overlaps start to end."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def inside(self, start: int, end: int) -> list[tuple[int, int, int]]:
        """The spans within start to end."""
        return [s for s in self.spans[bisect_left(self.starts, start) : bisect_left(self.starts, end)] if s[2] <= end]


def _examples(text: str) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Word groups that teach something certain: every word belongs to a pattern
    match, or no word holds more than six digits or an @."""
    cover = _Cover(pattern_spans(text))
    for group in _groups(text):
        if len(group) > 3 * MOST_WORDS:
            continue
        a, b = group[0][0], group[-1][1]
        own = sorted((k, s - a, e - a) for k, s, e in cover.inside(a, b))
        covered = all(any(s <= x - a and y - a <= e for _, s, e in own) for x, y in group)
        plain = not own and all(len(_NO_DIGIT.sub("", text[x:y])) < 7 and "@" not in text[x:y] for x, y in group)
        if covered or plain:
            yield text[a:b], own


def learn(docs: DataFrame, groups: int = TRAINING_GROUPS) -> np.ndarray:
    """Fit the random field on a bounded sample: about ``groups`` word groups,
    picked by the checksum of their text, with repeats taken once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(t, str(spans)) for text in batch.column(0) if (s := text.as_py()) and ("@" in s or _DIGIT.search(s)) for t, spans in _examples(s)]
            yield pa.RecordBatch.from_pydict({"words": pa.array([r[0] for r in rows], pa.string()), "spans": pa.array([r[1] for r in rows], pa.string())})

    shapes = docs.select("text").mapInArrow(run, "words string, spans string")
    # Equal shapes (letters and digits alike) would repeat the same features.
    shape = F.regexp_replace(F.regexp_replace("words", "[a-zA-Z]+", "a"), "[0-9]", "9")
    rows = shapes.groupBy(shape.alias("shape")).agg(F.min(F.struct("words", "spans")).alias("one")).orderBy(F.crc32("shape"), "shape").limit(groups).select("one.*").collect()
    return fit([(r.words, [tuple(map(int, x.split(","))) for x in re.findall(r"\(([^)]*)\)", r.spans)]) for r in rows])


def all_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Pattern matches and the random field's further finds, which never overlap
    a pattern match, as (kind number, start, end)."""
    base = pattern_spans(text)
    cover, more = _Cover(base), []
    for group in _groups(text):
        if all(cover.holds(x, y) for x, y in group):
            continue
        for i, j, kind in _best(len(group), _lattice(text, group), weights):
            start, end = group[i][0], group[j - 1][1]
            if not cover.meets(start, end):
                more.append((kind - 1, start, end))
    return sorted(base + more)


def find_personal_data(text: Column | str, weights: np.ndarray) -> Column:
    """An array of (kind, start, end) structs per text, by kind and start: code
    points, end exclusive. ``base`` marks pattern matches. Null texts count as
    empty."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,base:boolean>>")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            t = value.as_py() or ""
            if "@" not in t and not _DIGIT.search(t):
                out.append([])
                continue
            base = set(pattern_spans(t))
            out.append([{"kind": KINDS[k], "start": a, "end": b, "base": (k, a, b) in base} for k, a, b in all_spans(t, weights)])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])))

    return run(text)


def mask(text: Column | str, weights: np.ndarray) -> Column:
    """The text with each found span replaced by its kind in angle brackets;
    overlapping spans become one. Other text, and nulls, stay as they are."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            t = value.as_py()
            if t and ("@" in t or _DIGIT.search(t)):
                parts, done = [], 0
                for start, end, kind in sorted((a, b, k) for k, a, b in all_spans(t, weights)):
                    if start >= done:
                        parts += [t[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                t = "".join([*parts, t[done:]])
            out.append(t)
        return pa.array(out, pa.string())

    return run(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches per kind, a digest of
    their spans, and all spans found."""
    docs = read_documents(spark, data_dir)
    found = docs.select("doc_id", find_personal_data("text", learn(docs)).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def mask_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in every document's text; all documents stay."""
    return docs.withColumn("text", mask("text", learn(docs)))
