from __future__ import annotations

import re
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from cohortwise.llm.language_model import DISCOUNT, document_scores, score_texts


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), None]


def test_pairs_predict_held_out_text(spark, sf_mid):
    held = document_scores(spark, sf_mid).filter("held_out")
    score, base, tokens = held.selectExpr("sum(score)", "sum(base_score)", "sum(n_tokens)").first()
    assert score / tokens > base / tokens + 0.1


@pytest.mark.parametrize("segment_bytes", [1 << 20, 12])
def test_probabilities_of_next_words_sum_to_one(spark, segment_bytes):
    """From any state, all words together have probability 1, however the texts
    are dealt out."""
    trained = ["a b a c a b b a d a b"] * 5 + ["d c e"]
    seen = Counter(t for text in trained for t in _tokens(text))
    total = sum(seen.values())
    words = [w for w in seen if w]
    asked = ["", *words, *(f"{a} {b}" for a in words for b in [*words, "new"])]
    docs = spark.createDataFrame([*enumerate(trained), *enumerate(asked, 100)], "doc_id long, text string")
    rows = score_texts(docs, F.col("doc_id") >= 100, segment_bytes).filter("held_out").collect()
    score = {asked[r.doc_id - 100]: r.score for r in rows}
    root = {w: log10((n - DISCOUNT) / total) for w, n in seen.items()}
    end = {w: score[w] - root[w] for w in words} | {"new": root[None]}
    for a in words:
        steps = [end[a], *(score[f"{a} {b}"] - root[a] - end[b] for b in [*words, "new"])]
        assert sum(10**step for step in steps) == pytest.approx(1)


def test_rare_pairs_keep_their_arcs_in_a_large_corpus(spark):
    """A pair seen twice counts as context, however much other text there is."""
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(3000))) for i in range(100)] + [(200, "left right"), (201, "left right"), (300, "left right")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = score_texts(docs, F.col("doc_id") == 300).filter("held_out").first()
    start = log10((2 - DISCOUNT) / held.train_tokens)
    assert held.score == pytest.approx(start + 2 * log10((2 - DISCOUNT) / 2))
