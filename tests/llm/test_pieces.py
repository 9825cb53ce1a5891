from __future__ import annotations

import os

import numpy as np
from sentencepiece import SentencePieceProcessor

from cohortwise.llm.pieces import decode_ids, document_pieces, encode_documents, load_model


def _public():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_any_ids_decode(spark):
    """Ids picked at random, so that many byte pieces form no valid character."""
    rng = np.random.default_rng(2)
    lists = [rng.integers(3, n, size).tolist() for n in (260, 32000) for size in (0, 1, 5, 400)] + [None, [], [29871]]
    model = load_model()
    got = spark.createDataFrame([(x,) for x in lists], "ids array<int>").coalesce(1).select(decode_ids("ids", model)).collect()
    want = [None if x is None else b"".join(model.texts[i] for i in x).removeprefix(b" ").decode("utf-8", "replace") for x in lists]
    assert [r[0] for r in got] == want


def test_chunks_join_without_a_seam(spark):
    """Texts many chunks long: words, runs of one letter, of spaces, mixed scripts."""
    rng = np.random.default_rng(4)
    words = np.array("the of internationalization straße 12345 ,,, ... éé 日本 \n   a aa aaa -- == (x)".split(" "))
    texts = [" ".join(rng.choice(words, 400)), "".join(rng.choice(list("ab e\n."), 900)), "a" * 700, " " * 500, "=" * 333 + " x" * 200, "日" * 300]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, k int")
    coded = encode_documents(docs, load_model(), chunk=100)
    coder = _public()
    rows = coded.collect()
    assert len(rows) == 7
    for r in rows:
        assert r.ids == coder.encode(r.text)
