"""SentencePiece encoding and decoding for byte-pair models.

A text's encoding is the one path through all its possible pieces in which every
two neighbours stay apart when merged on their own. That makes encoding a search
in the max-plus algebra, with weight 0 for a pair that may stand side by side and
minus infinity for one that may not. A giant document is cut into chunks; each
chunk gives the matrix of weights from the pieces across its first boundary to
those across its last. Products of these small matrices settle the piece at every
boundary, and each chunk is then traced back on its own.

Between most characters no piece of the vocabulary can reach across. The short
stretches in between are merged as the model defines it, once, and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.blocks import read_documents

GAP = "▁"  # stands for a space
#: Documents longer than this many characters are cut into chunks of this length.
CHUNK = 1 << 16
#: Stretches and pairs that a task remembers before it starts afresh.
REMEMBERED = 500_000

_LETTERS = "A-Za-z\u00c0-\u1fff\u2c00-\u2dff\u3040-\U0010ffff"
_BY_CLASS = re.compile(f"{GAP}*(?:[{_LETTERS}]+|[^{_LETTERS}{GAP}]+)|{GAP}+")
_BY_SPACE = re.compile(f"{GAP}*[^{GAP}]+|{GAP}+")


@dataclass
class PieceModel:
    """A vocabulary: the id and score of each piece by its text."""

    codes: dict[str, bytes]  # id as four bytes
    scores: dict[str, float]
    byte_codes: list[bytes]
    texts: list[bytes]  # by id
    longest: int = 0
    stretch: re.Pattern = _BY_SPACE
    sizes: dict[str, list[int]] = field(default_factory=dict)  # of pieces, by their last two characters
    _edges: tuple[dict, dict] = field(default_factory=lambda: ({}, {}))
    _pairs: dict[tuple[str, str], bool] = field(default_factory=dict)
    _known: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.codes))
        for piece in self.codes:
            if len(piece) > 1 and len(piece) not in self.sizes.setdefault(piece[-2:], []):
                self.sizes[piece[-2:]].append(len(piece))
        letter = re.compile(f"[{_LETTERS}]")
        cores = [p.lstrip(GAP) for p in self.codes]
        if any(GAP in core for core in cores):
            raise ValueError("pieces that go on after a space are not supported")
        if all(len({bool(letter.match(c)) for c in core}) < 2 for core in cores):
            self.stretch = _BY_CLASS

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_pairs": {}, "_known": {}, "_edges": ({}, {})}

    def merge(self, text: str, least: int = 1) -> list[str]:
        """Byte-pair merging as defined: join the best-scored neighbours, the
        leftmost of equals, until nothing joins or ``least`` parts are left."""
        parts, score = list(text), self.scores.get
        joint = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while len(parts) > least:
            best = max(joint)
            if best == -np.inf:
                break
            at = joint.index(best)
            parts[at] += parts.pop(at + 1)
            del joint[at]
            if at:
                joint[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(joint):
                joint[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def _growth(self, piece: str, side: int) -> list[tuple[str, float]]:
        """How the part at a piece's left (0) or right (1) edge grows while its
        text is merged: each part with the score at which it forms."""
        known = self._edges[side].get(piece)
        if known is None:
            halves = self.merge(piece, 2) if len(piece) > 1 else []
            known = [*(self._growth(halves[side], side) if halves else ()), (piece, self.scores.get(piece, 0.0) if halves else np.inf)]
            self._edges[side][piece] = known
        return known

    def apart(self, left: str, right: str) -> bool:
        """Whether two pieces may stand side by side (weight 0): merging their
        joint text never joins a part of one to a part of the other."""
        if not left:
            return True
        known = self._pairs.get((left, right))
        if known is not None:
            return known
        if left[-1] == right[0] == GAP:  # runs of spaces tie for their score
            known = self.merge(left + right) == [left, right]
        else:
            a, b, i, j, known = self._growth(left, 1), self._growth(right, 0), 0, 0, True
            while known:
                next_a = a[i + 1][1] if i + 1 < len(a) else -np.inf
                next_b = b[j + 1][1] if j + 1 < len(b) else -np.inf
                across = self.scores.get(a[i][0] + b[j][0], -np.inf)
                if across > next_a and across >= next_b and across > -np.inf:
                    known = False
                elif next_a == next_b == -np.inf:
                    break
                elif next_a >= next_b:
                    i += 1
                else:
                    j += 1
        if len(self._pairs) > REMEMBERED:
            self._pairs.clear()
        self._pairs[left, right] = known
        return known

    def follow(self, text: str, lo: int, hi: int, before: str) -> dict[int, str]:
        """Left to right from ``lo``, where piece ``before`` ends: the last piece
        of the path to each position that a path reaches."""
        last = {lo: before}
        for i in range(lo + 1, hi + 1):
            for size in self.sizes.get(text[i - 2 : i], ()) if i > 1 else ():
                j = i - size
                if j in last and text[j:i] in self.codes and self.apart(last[j], text[j:i]):
                    last[i] = text[j:i]
                    break
            else:
                if i - 1 in last and self.apart(last[i - 1], text[i - 1]):
                    last[i] = text[i - 1]
        return last

    def numbers(self, pieces: list[str]) -> bytes:
        """The ids of pieces as 32-bit integers; unknown characters as bytes."""
        try:
            return b"".join([self.codes[piece] for piece in pieces])
        except KeyError:
            coded = (self.codes.get(p) or b"".join(self.byte_codes[b] for b in p.encode("utf-8", "replace")) for p in pieces)
            return b"".join(coded)

    def back(self, last: dict[int, str], lo: int, hi: int) -> bytes:
        """Trace the path to ``hi`` back to ``lo``."""
        found = []
        while hi > lo:
            found.append(last[hi])
            hi -= len(last[hi])
        return self.numbers(found[::-1])

    def of_stretch(self, text: str) -> bytes:
        known = self._known.get(text)
        if known is None:
            if len(text) > 64:  # merging takes the square of the length
                return self.back(self.follow(text, 0, len(text), ""), 0, len(text))
            if len(self._known) > REMEMBERED:
                self._known.clear()
            known = self._known[text] = self.numbers(self.merge(text))
        return known

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.of_stretch, self.stretch.findall(text)))

    def across(self, text: str, at: int) -> list[tuple[int, int]]:
        """Every piece (start, end) that covers the character before ``at``."""
        return [
            (i, j)
            for i in range(max(0, at - self.longest), at)
            for j in range(at, min(len(text), i + self.longest) + 1)
            if j == i + 1 or text[i:j] in self.codes
        ]


def load_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> PieceModel:
    """Read a SentencePiece byte-pair model from ``folder`` (``TOKENIZER_DIR``
    unless given). Tasks get its vocabulary, not the file."""
    from sentencepiece import SentencePieceProcessor

    raw = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    n = raw.get_piece_size()
    plain = [i for i in range(n) if not (raw.is_control(i) or raw.is_unknown(i) or raw.is_byte(i) or raw.is_unused(i))]
    texts = [b""] * n
    for i in plain:
        texts[i] = raw.id_to_piece(i).replace(GAP, " ").encode()
    byte_ids = [raw.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    code = lambda i: np.int32(i).tobytes()
    return PieceModel({raw.id_to_piece(i): code(i) for i in plain}, {raw.id_to_piece(i): raw.get_score(i) for i in plain}, [*map(code, byte_ids)], texts)


def _lists(encoded: list[bytes | None]) -> pa.ListArray:
    sizes = np.array([len(e or b"") // 4 for e in encoded], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    missing = np.array([*(e is None for e in encoded), False])
    return pa.ListArray.from_arrays(pa.array(offsets, mask=missing) if missing.any() else pa.array(offsets), pa.array(np.frombuffer(b"".join(e or b"" for e in encoded), np.int32)))


def encode_text(text: Column | str, model: PieceModel) -> Column:
    """Piece ids of each text as one chunk."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        values = (v.as_py() for v in texts)
        return _lists([v if v is None else model.encode(GAP + v.replace(" ", GAP)) if v else b"" for v in values])

    # Spark repeats a deterministic function wherever its column is used.
    return run.asNondeterministic()(text)


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """The text of each list of piece ids; null for null. Bytes that are no UTF-8
    become replacement characters."""
    vocabulary = np.frombuffer(b"".join(model.texts), np.uint8)
    sizes = np.array([*map(len, model.texts)], np.int64)
    starts = np.cumsum(sizes) - sizes

    def texts_of(lists: pa.ListArray) -> pa.Array:
        """Gathers the bytes of all pieces at once."""
        ids = lists.flatten().to_numpy()
        size = sizes[ids]
        ends = np.cumsum(size)
        data = vocabulary[np.repeat(starts[ids] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        last = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
        edges = np.append(0, ends)[np.append(0, last)]
        # The space put before each text goes.
        first = edges[:-1][np.diff(edges) > 0]
        keep = np.ones(len(data), bool)
        keep[first] = data[first] != 32
        edges = np.append(0, np.cumsum(keep))[edges]
        buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data[keep])]
        out = pa.Array.from_buffers(pa.binary(), len(lists), buffers)
        try:
            return out.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([v.decode("utf-8", "replace") for v in out.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        places = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()) // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(places)) + 1), len(lists)]
        out = pa.concat_arrays([texts_of(lists.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])
        return pc.if_else(lists.is_valid(), out, None)

    return run(ids)


# Giant documents ------------------------------------------------------------


def _frame(model: PieceModel, text: str, lo: int, hi: int) -> tuple[list, list, int, int]:
    """(pieces across ``lo``, pieces across ``hi``, first and last position
    between them that no piece reaches across, or -1 and -1)."""
    cuts = [m.start() for m in model.stretch.finditer(text) if lo <= m.start() < hi and m.start()]
    # The text before ``lo`` may begin inside a stretch, which moves no later cut.
    first, last = (cuts[0], cuts[-1]) if cuts else (-1, -1)
    return (model.across(text, lo) if lo else [(0, 0)]), model.across(text, hi), first, last


def _reached(model: PieceModel, text: str, last: dict[int, str], ends: list[tuple[int, int]]) -> list[float]:
    return [0.0 if i in last and model.apart(last[i], text[i:j]) else -np.inf for i, j in ends]


def transfer(model: PieceModel, text: str, lo: int, hi: int, final: bool) -> np.ndarray:
    """The chunk's matrix: weight of the best path from each piece across ``lo``
    to each piece across ``hi``. A final chunk's last piece ends with the text."""
    begins, ends, first, last = _frame(model, text, lo, hi)
    out = np.full((len(begins), len(ends)), -np.inf)
    after = model.follow(text, last, hi, "") if first >= 0 else {}
    tail = np.array(_reached(model, text, after, ends)) if first >= 0 else None
    for row, (i, j) in enumerate(begins):
        if first >= 0:
            if j <= first and first in model.follow(text, j, first, text[i:j]):
                out[row] = tail
        else:
            out[row] = _reached(model, text, model.follow(text, j, hi, text[i:j]), ends)
            out[row, [k for k, end in enumerate(ends) if end == (i, j)]] = 0.0
    if final:
        out[:, [j != hi for _, j in ends]] = -np.inf
    return out


def trace(model: PieceModel, text: str, lo: int, hi: int, enter: int, leave: int) -> bytes:
    """Ids of the chunk's pieces after the one across ``lo``, up to and with the
    one across ``hi``, given which pieces those are."""
    begins, ends, first, last = _frame(model, text, lo, hi)
    (i, j), (a, b) = begins[enter], ends[leave]
    if (i, j) == (a, b):
        return b""
    if first < 0:
        return model.back(model.follow(text, j, a, text[i:j]), j, a) + model.numbers([text[a:b]])
    head = model.back(model.follow(text, j, first, text[i:j]), j, first)
    return head + model.encode(text[first:last]) + model.back(model.follow(text, last, a, ""), last, a) + model.numbers([text[a:b]])


def settle(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """The pieces (enter, leave) of every chunk on the best path: max-plus
    products from the left and from the right meet at each boundary."""
    left = [np.zeros(1)]
    for m in matrices:
        left.append((left[-1][:, None] + m).max(axis=0))
    right = np.zeros(matrices[-1].shape[1])
    at = [int((left[-1] + right).argmax())]
    for m, before in zip(matrices[::-1], left[-2::-1]):
        right = m[:, at[-1]]
        at.append(int((before + right).argmax()))
    at.reverse()
    return list(zip(at, at[1:]))


def encode_giants(texts: DataFrame, model: PieceModel, chunk: int = CHUNK) -> DataFrame:
    """(key, ids) for distinct (key, text) rows, each cut into chunks that are
    spread over the cluster."""
    edge = 2 * model.longest
    full = texts.select("key", F.concat(F.lit(GAP), F.translate("text", " ", GAP)).alias("t"))
    at = F.posexplode(F.sequence(F.lit(0), F.floor((F.length("t") - 1) / chunk)))
    parts = full.select("key", "t", F.length("t").alias("n"), at.alias("k", "same")).select(
        "key", "k", (F.col("n") <= (F.col("k") + 1) * chunk).alias("final"),
        F.least(F.lit(edge), F.col("k") * chunk).alias("lo"),
        F.least(F.lit(chunk), F.col("n") - F.col("k") * chunk).cast("int").alias("size"),
        F.expr(f"substring(t, greatest(k * {chunk} - {edge}, 0) + 1, {chunk + edge} + least({edge}, k * {chunk}))").alias("t"),
    ).repartition("key", "k")

    def matrices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            m = [transfer(model, t, lo, lo + size, final) for t, lo, size, final in zip(f["t"], f["lo"], f["size"], f["final"])]
            yield pd.DataFrame({"key": f["key"], "k": f["k"], "width": [x.shape[1] for x in m], "weights": [x.ravel() for x in m]})

    def choose(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values("k")
        path = settle([np.asarray(w).reshape(-1, width) for w, width in zip(f["weights"], f["width"])])
        return pd.DataFrame({"key": f["key"], "k": f["k"], "enter": [p[0] for p in path], "leave": [p[1] for p in path]})

    def traced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = zip(f["t"], f["lo"], f["size"], f["enter"], f["leave"])
            yield pd.DataFrame({"key": f["key"], "k": f["k"], "ids": [np.frombuffer(trace(model, t, lo, lo + size, a, b), np.int32) for t, lo, size, a, b in rows]})

    chosen = parts.mapInPandas(matrices, "key string, k int, width int, weights array<double>").groupBy("key").applyInPandas(choose, "key string, k int, enter int, leave int")
    ids = parts.join(chosen, ["key", "k"]).mapInPandas(traced, "key string, k int, ids array<int>")
    return ids.groupBy("key").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("k", "ids"))), lambda c: c["ids"])).alias("ids"))


def encode_documents(docs: DataFrame, model: PieceModel, chunk: int = CHUNK) -> DataFrame:
    """``docs`` with a column ``ids`` of piece ids (replacing one of that name).
    Null texts get null, empty ones an empty list."""
    docs = docs.drop("ids")
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.filter(~giant).withColumn("ids", encode_text("text", model))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")  # its names can't clash with the key
    long = docs.filter(giant).select(F.sha2("text", 256).alias("key"), row)
    encoded = encode_giants(long.select("key", "row.text").dropDuplicates(["key"]), model, chunk)
    return short.unionByName(long.join(encoded, "key").select("row.*", "ids"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and whether decoding them gives its text back
    (it doesn't where a text itself holds the sign that stands for a space)."""
    model = load_model()
    coded = encode_documents(read_documents(spark, data_dir).select("doc_id", "text"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", decode_ids("ids", model).eqNullSafe(F.col("text")).alias("round_trip"))


def encode_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with the piece ids of its text."""
    return encode_documents(docs, load_model())
