"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits. One binary classifier per bit says
from a text's hashed byte trigrams on which side of the bit it falls; the
language whose codeword fits the answers at the lowest weighted loss wins. Texts
whose two best codewords fit about equally well are flagged as ambiguous.

Learning is one pass over all labelled training rows: the classifiers are log
odds of trigram counts, so only (language, bucket) sums leave the tasks. Their
number is bounded by the languages times ``BUCKETS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.blocks import LOWER, read_documents, text_blocks

#: Hash buckets of the byte trigrams.
BUCKETS = 1 << 14
#: No single trigram speaks louder than this (log odds), so a quoted line can't outvote a text.
MOST_ODDS = 2.0
#: Bytes handled at once inside a block.
STEP = 1 << 18
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, ambiguous boolean"


@dataclass
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # buckets + 1 x bits: log odds, last row zero
    trust: np.ndarray  # weight of each bit's loss, sum 1


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(position, buckets) steps over a block: the bucket of the trigram at each
    byte, ``BUCKETS`` where the document ends before the trigram does."""
    ends = np.unique(np.concatenate([offsets[1:] - 1, offsets[1:] - 2]))
    for lo in range(0, len(data), STEP):
        hi = min(lo + STEP, len(data))
        b = LOWER[np.pad(data[lo : hi + 2], (0, max(0, hi + 2 - len(data))))].astype(np.uint32)
        code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(18)
        cut = ends[np.searchsorted(ends, lo) : np.searchsorted(ends, hi)]
        code[cut - lo] = BUCKETS
        yield lo, code


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        text, lang = batch.column(0), batch.column(1)
        for value in pc.unique(lang).to_pylist():
            sums = total.setdefault(value, np.zeros(BUCKETS + 1, np.int64))
            for _, data, offsets in text_blocks(text.filter(pc.equal(lang, value))):
                for _, code in _grams(data, offsets):
                    sums += np.bincount(code, minlength=BUCKETS + 1)
    for value, sums in total.items():
        at = np.flatnonzero(sums[:BUCKETS])
        yield pa.RecordBatch.from_pydict({"lang": pa.array([value] * len(at), pa.string()), "bucket": pa.array(at, pa.int32()), "n": pa.array(sums[at])})


def make_codewords(n: int) -> np.ndarray:
    """Codewords for ``n`` languages: every way to split them in two for up to
    five, else the best of 200 random codes of 8 bits per doubling of ``n``."""
    if n < 2:
        return np.ones((n, 0))
    if n <= 5:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest], float).T
    rng = np.random.default_rng(7)
    bits = 8 * int(np.ceil(np.log2(n)))
    best, apart = None, -1.0
    for _ in range(200):
        code = np.where(rng.permuted(np.tile(np.arange(n) % 2, (bits, 1)), axis=1).T > 0, 1.0, -1.0)
        distance = (bits - code @ code.T) / 2 + bits * np.eye(n)
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best


def learn(labelled: DataFrame) -> LanguageModel:
    """Fit the bit classifiers on all rows of ``labelled`` (text, lang). Rows
    without text or lang teach nothing; without any row the model knows no
    language and calls every text undetermined."""
    rows = labelled.select("text", "lang").dropna()
    counted = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    share = np.zeros((len(languages), BUCKETS))
    share[np.searchsorted(languages, counted["lang"]), counted["bucket"]] = counted["n"]
    share = (share + 0.5) / (share.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    code = make_codewords(len(languages))
    weights, trust = np.zeros((BUCKETS + 1, code.shape[1]), np.float32), np.zeros(code.shape[1])
    for bit in range(code.shape[1]):
        yes, no = share[code[:, bit] > 0].mean(axis=0), share[code[:, bit] < 0].mean(axis=0)
        weights[:BUCKETS, bit] = np.clip(np.log(yes / no), -MOST_ODDS, MOST_ODDS)
        trust[bit] = ((yes - no) * weights[:BUCKETS, bit]).sum()
    return LanguageModel(languages, code, weights, trust / max(trust.sum(), 1e-12))


def _decode(model: LanguageModel, texts: pa.Array, least_margin: float) -> pa.StructArray:
    n, bits = len(texts), model.codewords.shape[1]
    margin, grams = np.zeros((n, bits)), np.ones(n)
    for row, data, offsets in text_blocks(texts):
        size = np.diff(offsets)
        full = np.flatnonzero(size)
        grams[row : row + len(size)] = np.maximum(size - 2, 1)
        for lo, code in _grams(data, offsets):
            begin = np.clip(offsets[full], lo, lo + len(code)) - lo
            end = np.clip(offsets[full + 1], lo, lo + len(code)) - lo
            here = end > begin
            if bits:
                margin[row + full[here]] += np.add.reduceat(model.weights[code], begin[here], axis=0)
    answers = margin / np.sqrt(grams)[:, None]
    loss = np.stack([(np.logaddexp(0, -answers * word) * model.trust).sum(axis=1) for word in model.codewords] or [np.zeros(n)], axis=1)
    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
    chance /= chance.sum(axis=1, keepdims=True)
    best = loss.argmin(axis=1)
    ranked = np.sort(loss, axis=1)
    ambiguous = (ranked[:, 1] - ranked[:, 0] < least_margin) if loss.shape[1] > 1 else np.zeros(n, bool)
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    known = letters & bool(model.languages)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, chance.max(axis=1), 0.0)), pa.array(ambiguous & known)],
        names=["lang_pred", "score", "ambiguous"],
    )


def identify(model: LanguageModel, text: Column | str, least_margin: float = 0.02) -> Column:
    """A struct (lang_pred, score, ambiguous) for each text. Null texts and texts
    without a letter are undetermined with score 0. A text too short for a
    trigram fits all languages alike: it gets the first one, flagged."""

    @F.arrow_udf(RESULT)
    def decode(texts: pa.Array) -> pa.Array:
        return _decode(model, texts, least_margin)

    return decode(text)


def training_rows(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.filter(~held_out).select("text", "lang")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of them, by the checksum of
    the id, is held out from learning, so accuracy can be read off the result."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(training_rows(docs, held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(model, "text").alias("found")).select("doc_id", "held_out", "found.*")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a determinable language; the rest stays unchanged.
    Ambiguous ones stay: a text in two languages is no reason to lose it."""
    return docs.filter(identify(learn(docs), "text")["lang_pred"] != UNDETERMINED)
